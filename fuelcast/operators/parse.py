"""Streamed snapshot bodies → price lines → typed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.parsing import field_count, parse_price_line
from fuelcast.schemas import PRICE_FIELDS

PREAMBLE_LINES = 2


def strip_preamble(decoded: DataFrame, lines: int = PREAMBLE_LINES) -> DataFrame:
    """Cut the first ``lines`` lines (banner and header) of each body, unconditionally.

    ``rest`` is the text after the second ``\\n``, unchanged (any ``\\r`` and
    the trailing line break stay); null when the body has fewer line breaks.
    """
    rest = F.get(F.split("body", "\n", lines + 1), F.lit(lines))
    return decoded.select("partition", "offset", "hash", rest.alias("rest"))


def snapshot_lines(snapshots: DataFrame, skip: int = PREAMBLE_LINES) -> DataFrame:
    """One row per line of each snapshot body from line ``skip`` on.

    The body is split at ``\\n`` and each piece loses one trailing ``\\r``.
    ``line_no`` counts from 0 at the body's first line, so the banner is 0 and
    the header 1. Empty pieces are kept, including the one after a final line
    break. The other columns of ``snapshots`` are carried along.
    """
    return (snapshots
            .select("*", F.posexplode(F.split("body", "\n")).alias("_pos", "_piece"))
            .filter(F.col("_pos") >= skip)
            .withColumn("line_no", F.col("_pos").cast("int"))
            .withColumn("line", F.regexp_replace("_piece", r"\r\z", ""))
            .drop("_pos", "_piece", "body"))


def parse_price_lines(lines: DataFrame, on_bad: str = "null") -> DataFrame:
    """Parse non-empty lines into the five typed fields plus a ``corrupt`` flag.

    ``on_bad="null"`` keeps every line, with null for fields that do not
    parse; ``on_bad="skip"`` also drops lines with more than five fields, as
    a CSV reader that skips bad lines does.
    """
    if on_bad not in ("null", "skip"):
        raise ValueError(f"on_bad must be 'null' or 'skip', not {on_bad!r}")
    kept = lines.filter(F.col("line") != "")
    if on_bad == "skip":
        kept = kept.filter(field_count("line") <= PRICE_FIELDS)
    return (kept
            .withColumn("_p", parse_price_line("line"))
            .select(*[c for c in lines.columns if c != "line"],
                    "_p.station_id", "_p.fuel_name", "_p.price", "_p.is_self",
                    "_p.reported_at", "_p.corrupt"))
