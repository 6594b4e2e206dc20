"""Price comparisons between stations, and prices that are stale or cannot be right."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelcast.operators.clean import candidate_prices, enrich_stations, road_stations
from fuelcast.operators.parse import parse_price_lines, snapshot_lines

SERIES_DAY = ("snapshot_date", "station_id", "fuel")
REPORT_FORMS = ("dd/MM/yyyy HH:mm:ss", "yyyy-MM-dd HH:mm:ss")
IMPLAUSIBLE_FACTOR = 2.0


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Each text in Unicode normal form NFC (null stays null)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def station_price_rank(archive_first: DataFrame, live_first: DataFrame, stations: DataFrame) -> DataFrame:
    """Each station's rank by price among those of its municipality, per day and fuel.

    Takes the first prices per day and series; the archive's win over the live
    feed's. Prices of 0 or less do not rank. Municipalities are compared
    without outer spaces, letter case and encoding of accents, and equal
    prices share a rank.
    """
    both = archive_first.select(*SERIES_DAY, F.col("price").alias("_a")).join(
        live_first.select(*SERIES_DAY, F.col("price").alias("_l")), list(SERIES_DAY), "full")
    priced = both.select(*SERIES_DAY, F.coalesce("_a", "_l").alias("price")).where("price > 0")
    towns = stations.select("station_id", composed(F.upper(F.trim("municipality"))).alias("municipality"))
    rivals = Window.partitionBy("snapshot_date", "fuel", "municipality")
    return priced.join(towns, "station_id").select(
        "snapshot_date", "fuel", "municipality", "station_id", "price",
        F.rank().over(rivals.orderBy("price")).alias("rank"), F.count(F.lit(1)).over(rivals).alias("n_stations"))


def report_time(text: Column) -> Column:
    """When a station reported its price, as UTC in either of the feed's forms; null if it is neither."""
    return F.coalesce(*(F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(form + "X")) for form in REPORT_FORMS))


def forecast_staleness(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, how old its prices are when they are forecast.

    Ages are hours from the station's own report to the document's stamp,
    negative if the report is later. Rows without a readable report time count
    in ``n_undated`` only.
    """
    lines = snapshot_lines(snapshots.select("hash", "received_at", "body"))
    rows = enrich_stations(candidate_prices(parse_price_lines(lines)), road_stations(stations))
    stamp = F.date_trunc("second", "received_at")
    age = (F.unix_micros(stamp) - F.unix_micros(report_time(F.col("reported_at")))) / 3.6e9
    return rows.select("station_id", age.alias("age")).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col("age").isNull()).alias("n_undated"),
        F.avg("age").alias("mean_hours"), F.max("age").alias("max_hours"))


def implausible_prices(rows: DataFrame, first_prices: DataFrame, source: str,
                       factor: float = IMPLAUSIBLE_FACTOR) -> DataFrame:
    """Clean rows whose price is not positive, or off the day's typical price by more than ``factor``.

    ``first_prices`` has one price per station, day and fuel; their median is
    typical. ``source`` names the column that says where a row comes from.
    """
    typical = first_prices.groupBy("snapshot_date", "fuel").agg(F.median("price").alias("typical"))
    price = F.col("price")
    reason = F.when(price <= 0, "not_positive").when(price > factor * F.col("typical"), "too_high").when(
        price * factor < F.col("typical"), "too_low")
    return rows.where(price.isNotNull()).join(typical, ["snapshot_date", "fuel"]).select(
        F.col(source).alias("source"), "line_no", "snapshot_date", "station_id", "fuel", "price", "typical",
        reason.alias("reason")).where("reason is not null")
