"""Scalar column functions of the fuel-price model."""

from fuelcast.functions.columns import (
    banner_date,
    decode_fuel,
    encode_fuel,
    fill_missing_price,
    fingerprint,
    first_line,
    format_ts,
    geo_point,
    hmac_sha256_hex,
    is_banner,
    read_utc_time,
    sha256_hex,
    snapshot_date_from_name,
    tile_x,
    tile_y,
    utc_date,
    utc_timestamp,
)
from fuelcast.functions.parsing import field_count, parse_price_line, split_fields

__all__ = [
    "banner_date", "decode_fuel", "encode_fuel", "fill_missing_price", "fingerprint",
    "first_line", "format_ts", "geo_point", "hmac_sha256_hex", "is_banner", "read_utc_time", "sha256_hex",
    "snapshot_date_from_name", "tile_x", "tile_y", "utc_date", "utc_timestamp",
    "field_count", "parse_price_line", "split_fields",
]
