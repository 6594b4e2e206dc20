"""Forecast evaluation: actual next-day prices, error summaries and walk-forward scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import encode_fuel
from fuelcast.operators.history import live_dates, live_day_prices, roll_history_through_live
from fuelcast.operators.models import walk_forward_models


def forecast_vs_actual(docs: DataFrame, clean_live: DataFrame) -> DataFrame:
    """Pair each forecast with the price its series actually had on the next live snapshot date.

    The live calendar has one row per date (bounded by days) and is
    broadcast; the actual prices are one row per series and date.
    """
    dates = F.broadcast(live_dates(clean_live).withColumn(
        "next_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))))
    actual = live_day_prices(clean_live).select(
        F.col("snapshot_date").alias("next_date"), "station_id", "fuel", F.col("price").alias("actual"))
    return (docs.withColumn("fuel", encode_fuel("fuel_name"))
            .join(dates, "snapshot_date", "left")
            .join(actual, ["station_id", "fuel", "next_date"], "left")
            .select("hash", "line_no", "snapshot_date", "station_id", "fuel", "price", "prediction",
                    "next_date", "actual", (F.col("prediction") - F.col("actual")).alias("error")))


def forecast_error_by_fuel(pairs: DataFrame) -> DataFrame:
    """Per fuel: MAE, RMSE and bias of the forecasts, beside the naive 'tomorrow = today' MAE."""
    err = F.col("error")
    return (pairs.filter(err.isNotNull())
            .groupBy("fuel")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(err).alias("bias"),
                 F.avg(F.abs(F.col("price") - F.col("actual"))).alias("naive_mae")))


def walk_forward_forecasts(bootstrap: DataFrame, clean_live: DataFrame) -> DataFrame:
    """Score each live row with models trained on all history dated before its snapshot date."""
    rolled = roll_history_through_live(bootstrap, clean_live)
    models = walk_forward_models(bootstrap, rolled)
    return (clean_live.join(models, ["station_id", "fuel", "snapshot_date"], "left")
            .select("hash", "line_no", "snapshot_date", "station_id", "fuel", "price",
                    (F.col("intercept") + F.col("slope") * F.col("price")).alias("prediction")))
