"""Forecast documents: the published shape of a scored live price row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.columns import decode_fuel, geo_point
from fuelcast.schemas import DOCUMENT_COLUMNS


def forecast_documents(scored: DataFrame, ts: F.Column | None = None) -> DataFrame:
    """Typed documents: fuel label, a time stamp cut to the second, a ``[lon, lat]`` position.

    ``scored`` holds clean live rows with their ``prediction``. The stamp is
    the envelope's ``received_at`` unless another ``ts`` (for example the
    processing time, ``F.current_timestamp()``) is given. Columns are bound by
    name and prices stay doubles.
    """
    stamp = F.col("received_at") if ts is None else ts
    return scored.select(
        "hash", "line_no", "snapshot_date",
        F.date_trunc("second", stamp).alias("ts"),
        "station_id",
        decode_fuel("fuel").alias("fuel_name"),
        F.col("price").cast("double").alias("price"),
        F.col("prediction").cast("double").alias("prediction"),
        "operator", "brand", "station_name", "address", "municipality",
        geo_point("lon", "lat").alias("location"),
    ).select(*DOCUMENT_COLUMNS)


def document_id() -> F.Column:
    """A stable id per document, for sinks that upsert by id."""
    return F.sha2(F.concat_ws(":", F.col("hash"), F.col("line_no").cast("string")), 256)
