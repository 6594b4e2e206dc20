"""Cleaning of price rows: self-service petrol and diesel at registered stations.

The archive path keeps every station type; the live path keeps ordinary road
stations only. The registry join is an inner equi-join on ``station_id``:
Spark broadcasts the registry when its measured size is under the broadcast
threshold (statically or, with adaptive execution, at run time) and falls
back to a sort-merge join otherwise, with skew splitting for a hot station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.columns import encode_fuel
from fuelcast.operators.parse import parse_price_lines, snapshot_lines
from fuelcast.schemas import FUEL_CODES, REGISTRY_ATTRIBUTES, ROAD_STATION_TYPE

CLEAN_ARCHIVE_COLUMNS = (
    "snapshot_date", "file_name", "line_no", "station_id", "fuel", "price",
) + REGISTRY_ATTRIBUTES

CLEAN_LIVE_COLUMNS = (
    "hash", "partition", "received_at", "snapshot_date", "line_no", "station_id",
    "fuel", "price",
) + REGISTRY_ATTRIBUTES


def kept_fuel() -> F.Column:
    """Exactly ``Benzina`` or ``Gasolio``: case and white space count."""
    return F.col("fuel_name").isin(*FUEL_CODES)


def self_service() -> F.Column:
    """Rows reported for self-service."""
    return F.col("is_self") == 1


def filter_self_service(df: DataFrame) -> DataFrame:
    """Keep self-service rows."""
    return df.filter(self_service())


def filter_fuels(df: DataFrame) -> DataFrame:
    """Keep petrol and diesel rows."""
    return df.filter(kept_fuel())


def road_stations(stations: DataFrame, kind: str = ROAD_STATION_TYPE) -> DataFrame:
    """Registry rows whose type is exactly ``kind`` (untrimmed, case-sensitive)."""
    return stations.filter(F.col("station_type") == kind)


def distinct_stations(stations: DataFrame) -> DataFrame:
    """The distinct station ids of the registry (never collected to the driver)."""
    return stations.select("station_id").distinct()


def enrich_stations(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join to the registry; prices of unknown stations vanish."""
    attrs = stations.select("station_id", *REGISTRY_ATTRIBUTES)
    return prices.join(attrs, "station_id", "inner")


def candidate_prices(rows: DataFrame) -> DataFrame:
    """Self-service petrol and diesel rows, with the fuel encoded 0/1."""
    return (rows.filter(self_service() & kept_fuel())
            .withColumn("fuel", encode_fuel("fuel_name")))


def clean_archive_prices(archive_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Archive rows as the bootstrap uses them, registry attributes attached.

    ``archive_rows`` are the typed rows of ``read_price_archive``. Prices may
    be null (a malformed price field) and repeated series stay.
    """
    return (enrich_stations(candidate_prices(archive_rows), stations)
            .select(*CLEAN_ARCHIVE_COLUMNS))


def clean_live_prices(archive_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """As ``clean_archive_prices`` but only at ordinary road stations."""
    return clean_archive_prices(archive_rows, road_stations(stations))


def clean_envelopes(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean, enriched price rows of distinct live snapshots.

    ``snapshots`` holds one decoded message per distinct hash (deduplicated
    before the bodies are exploded, so repeats never reach the parser). The
    two preamble lines are dropped, empty lines are dropped, and the rest are
    parsed, filtered and joined to the road stations of the registry.
    """
    lines = snapshot_lines(snapshots.select("hash", "partition", "received_at",
                                            "snapshot_date", "body"))
    parsed = parse_price_lines(lines)
    return (enrich_stations(candidate_prices(parsed), road_stations(stations))
            .select(*CLEAN_LIVE_COLUMNS))
