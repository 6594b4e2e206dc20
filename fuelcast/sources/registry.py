"""The station registry: the static dimension that defines which stations are in scope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.schemas import STATION_SCHEMA

REGISTRY_COLUMNS = tuple(f.name for f in STATION_SCHEMA.fields)


def validate_registry(stations: DataFrame) -> DataFrame:
    """Fail the job if a station id is null or repeated.

    The check is part of the plan rather than a separate action: one scalar
    subquery counts the rows that are not a distinct non-null id (``count(*)
    - count(distinct station_id)``, which is positive exactly when an id is
    null or repeated), and the station id column is recomputed through
    ``raise_error`` on it, so every query that uses the registry enforces the
    check. Spark evaluates an identical subquery once per query, and the
    registry itself stays a plain scan the planner can broadcast.
    """
    invalid = stations.select(
        (F.count(F.lit(1)) - F.count_distinct("station_id")).alias("_invalid")).scalar()
    checked_id = (F.when(invalid > 0,
                         F.raise_error(F.lit("station registry: null or repeated station_id")))
                  .otherwise(F.col("station_id"))
                  .cast("bigint"))
    return stations.select(checked_id.alias("station_id"),
                           *[c for c in stations.columns if c != "station_id"])


def load_station_registry(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Read the registry with its declared columns; the exporter's index column is dropped.

    Text and coordinates are kept exactly as stored.
    """
    raw = spark.read.parquet(path)
    stations = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in STATION_SCHEMA.fields])
    return validate_registry(stations) if validate else stations
