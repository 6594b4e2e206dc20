"""Brand figures over sliding windows, from daily summaries of fixed size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.columns import utc_date

WINDOWS = (1, 7, 30)
#: Buckets of the distinct-count sketches (2 to this power; error about 0.8%) and size of the quantile sketches (0.7% in rank).
STATION_BITS = 14
PRICE_ITEMS = 400


def daily_brand_summaries(docs: DataFrame) -> DataFrame:
    """Per day, brand and fuel: the number of documents, a sketch of their stations and one of their prices.

    Sketches of different days and batches can be merged, and their size does
    not grow with the number of documents. The price sketch is null without
    prices.
    """
    rows = docs.where(F.col("brand").isNotNull() & F.col("ts").isNotNull())
    price = F.when(~F.isnan("price"), F.col("price"))
    return rows.groupBy(utc_date("ts").alias("day"), "brand", "fuel_name").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count(price).alias("n_prices"),
        F.hll_sketch_agg("station_id", F.lit(STATION_BITS)).alias("stations"),
        F.kll_sketch_agg_double(price, F.lit(PRICE_ITEMS)).alias("prices"))


def brand_trends(summaries: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Per window of days up to each date, brand and fuel: documents, distinct stations and the median price.

    Reads only the summaries, one row per day and group, each of which goes to
    every window that includes its day.
    """
    last = summaries.select(F.max("day")).scalar()

    def windows_with(days: int):
        """The windows of ``days`` days that include ``day``."""
        return F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.struct(
            F.date_add("day", k).alias("end_date"), F.lit(days).alias("days")))

    ends = F.explode(F.flatten(F.array(*map(windows_with, windows))))
    spread = summaries.select("*", ends.alias("w")).withColumn("last", last).where("w.end_date <= last")
    merged = spread.groupBy("w.end_date", "w.days", "brand", "fuel_name").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_prices").alias("n_prices"), F.hll_union_agg("stations").alias("stations"),
        F.kll_merge_agg_double("prices").alias("prices"))
    return merged.select(
        "end_date", "days", "brand", "fuel_name", "n_docs", F.hll_sketch_estimate("stations").alias("n_stations"),
        F.when(F.col("n_prices") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5))).alias("median_price"))
