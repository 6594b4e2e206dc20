"""Scalar column functions.

Every function here returns a ``Column`` built only from Spark's built-in
expressions, so it stays inside whole-stage code generation and never
leaves the JVM.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelcast.schemas import (
    BANNER_PREFIX,
    FUEL_CODES,
    LIVE_FUEL_LABELS,
    MISSING_PRICE_ARCHIVE,
)

_MICROS_PER_DAY = 86_400_000_000


def col(c: Column | str) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp(value) -> Column:
    """A timestamp literal read as UTC, independent of the session time zone.

    Accepts a ``datetime`` (naive values are taken as UTC) or an ISO text such
    as ``'2024-04-21 12:00:00'``.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def read_utc_time(text: Column | str) -> Column:
    """An ISO date and time as an instant; without a zone it is UTC, whatever the session's. Null if it is neither."""
    c = F.trim(col(text))
    zoned = c.rlike(r"(?i):.*(z|[a-z]|[+-]\d{1,2}(:?\d{2}){0,2})$")
    return F.try_to_timestamp(F.when(zoned, c).when(c.contains(":"), F.concat(c, F.lit("Z"))).otherwise(
        F.concat(c, F.lit("T00:00:00Z"))))


def snapshot_date_from_name(file_name: Column | str) -> Column:
    """The snapshot date written in an archive file name ``prezzi_YYYY-MM-DD_…``."""
    text = F.regexp_extract(col(file_name), r"prezzi_(\d{4}-\d{2}-\d{2})", 1)
    return F.nullif(text, F.lit("")).try_cast("date")


def first_line(body: Column | str) -> Column:
    """Text before the first ``\\n`` (the whole text when there is none)."""
    return F.substring_index(col(body), "\n", 1)


def banner_date(body: Column | str) -> Column:
    """Date of a banner first line ``Estrazione del YYYY-MM-DD``, else null."""
    line = F.regexp_replace(first_line(body), r"\r\z", "")
    text = F.regexp_extract(line, r"^" + BANNER_PREFIX + r" del (\d{4}-\d{2}-\d{2})\z", 1)
    return F.nullif(text, F.lit("")).try_cast("date")


def is_banner(text: Column | str, prefix: str = BANNER_PREFIX) -> Column:
    """True when a line starts with the extraction banner (case-sensitive, untrimmed)."""
    return F.coalesce(col(text).startswith(prefix), F.lit(False))


def encode_fuel(fuel_name: Column | str) -> Column:
    """Fuel label to code: ``Benzina`` → 0, ``Gasolio`` → 1, anything else null."""
    c = col(fuel_name)
    expr = None
    for name, code in FUEL_CODES.items():
        expr = (F.when(c == name, F.lit(code)) if expr is None
                else expr.when(c == name, F.lit(code)))
    return expr.cast("int")


def decode_fuel(fuel: Column | str) -> Column:
    """Fuel code to label: 0 → ``Benzina``, anything else → ``Gasolio``."""
    zero_label, other_label = LIVE_FUEL_LABELS
    return F.when(col(fuel) == 0, F.lit(zero_label)).otherwise(F.lit(other_label))


def fill_missing_price(price: Column | str, sentinel: float = MISSING_PRICE_ARCHIVE) -> Column:
    """Substitute the sentinel for an absent price."""
    return F.coalesce(col(price), F.lit(float(sentinel)))


def format_ts(ts: Column | str | None = None) -> Column:
    """An instant as UTC text to the second, defaulting to the current time."""
    c = F.current_timestamp() if ts is None else col(ts)
    seconds = F.floor(F.unix_micros(c) / F.lit(1_000_000)).cast("decimal(18,6)")
    return (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).cast("string")


def geo_point(lon: Column | str, lat: Column | str) -> Column:
    """Longitude-first position array, as map layers expect."""
    return F.array(col(lon).cast("double"), col(lat).cast("double"))


def sha256_hex(payload: Column | str) -> Column:
    """Lower-case hex SHA-256 of the payload's UTF-8 bytes."""
    return F.sha2(col(payload).cast("binary"), 256)


def hmac_sha256_hex(payload: Column | str, key: str | bytes) -> Column:
    """Lower-case hex HMAC-SHA-256 (RFC 2104) of the payload's UTF-8 bytes.

    The key is known when the plan is built, so its padded inner and outer
    blocks are constants; the per-row work is two built-in ``sha2`` calls.
    """
    block = 64
    k = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(k) > block:
        k = hashlib.sha256(k).digest()
    k = k.ljust(block, b"\x00")
    inner_pad = bytes(b ^ 0x36 for b in k)
    outer_pad = bytes(b ^ 0x5C for b in k)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), col(payload).cast("binary")), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)


def fingerprint(payload: Column | str, key: str | bytes | None = None) -> Column:
    """Plain SHA-256 of the payload, or its keyed HMAC when a key is given."""
    return sha256_hex(payload) if key is None else hmac_sha256_hex(payload, key)


MAX_MERCATOR_LAT = 85.0511287798


def tile_x(lon: Column | str, lat: Column | str, zoom: int) -> Column:
    """Web Mercator tile column at ``zoom``; null off the projection."""
    n = float(2 ** zoom)
    ok = col(lon).isNotNull() & col(lat).isNotNull() & (F.abs(col(lat)) <= MAX_MERCATOR_LAT)
    return F.when(ok, F.floor((col(lon) + 180.0) / 360.0 * n).cast("int"))


def tile_y(lon: Column | str, lat: Column | str, zoom: int) -> Column:
    """Web Mercator tile row at ``zoom``; null off the projection."""
    n = float(2 ** zoom)
    phi = F.radians(col(lat))
    ok = col(lon).isNotNull() & col(lat).isNotNull() & (F.abs(col(lat)) <= MAX_MERCATOR_LAT)
    merc = F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi))
    return F.when(ok, F.floor((F.lit(1.0) - merc / F.lit(3.141592653589793)) / 2.0 * n).cast("int"))
