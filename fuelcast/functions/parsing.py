"""Parsing of ``;``-separated price lines with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelcast.functions.columns import col
from fuelcast.schemas import FIELD_SEPARATOR, PRICE_FIELDS


def split_fields(line: Column | str) -> Column:
    """The ``;`` fields of a line; no quoting, empty fields kept."""
    return F.split(col(line), FIELD_SEPARATOR, -1)


# Decimal notation; a cast alone would also accept NaN, Infinity, 1.8d or 0x1p3.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def field_count(line: Column | str) -> Column:
    """Number of ``;`` fields of a line."""
    return F.size(split_fields(line))


def parse_price_line(line: Column | str) -> Column:
    """Parse a line into ``station_id, fuel_name, price, is_self, reported_at, corrupt``.

    A field that is not a valid value of its type becomes null, missing fields
    are null and fields after the fifth are ignored. ``corrupt`` is true when
    the line has other than five fields or any field failed to parse.
    """
    parts = split_fields(line)

    def field(i: int) -> Column:
        return F.get(parts, F.lit(i))

    station_id = field(0).try_cast("bigint")
    number = field(2).try_cast("double")
    # A number too large for a double is no valid one.
    price = F.when(field(2).rlike(DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)
    is_self = field(3).try_cast("int")
    corrupt = (
        (F.size(parts) != PRICE_FIELDS)
        | (field(0).isNotNull() & station_id.isNull())
        | (field(2).isNotNull() & price.isNull())
        | (field(3).isNotNull() & is_self.isNull())
    )
    return F.struct(
        station_id.alias("station_id"),
        field(1).alias("fuel_name"),
        price.alias("price"),
        is_self.alias("is_self"),
        field(4).alias("reported_at"),
        corrupt.alias("corrupt"),
    )
