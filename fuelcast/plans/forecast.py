"""Forecasting jobs: score, document, evaluate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.operators import evaluation, shared_model
from fuelcast.operators.documents import forecast_documents as _documents
from fuelcast.operators.models import score_prices
from fuelcast.plans.inputs import inputs
from fuelcast.session import run_folder
from fuelcast.sinks.tables import stored


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow's price for every clean row of the newest live snapshot.

    Models are trained on the archive history only; the newest date is a
    scalar subquery over the clean live rows, so no row reaches the driver.
    """
    src = inputs(spark, data_dir)
    live = src.clean_live()
    newest = live.select(F.max("snapshot_date")).scalar()
    today = live.filter(F.col("snapshot_date") == newest)
    return (score_prices(today, src.models())
            .select("hash", "line_no", "snapshot_date", "station_id", "fuel", "price",
                    "prediction"))


def scored_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean live rows with the prediction of the archive-trained models."""
    src = inputs(spark, data_dir)
    return score_prices(src.clean_live(), src.models())


def score_live_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean live row scored with the archive-trained models, repeated rows included."""
    return scored_live(spark, data_dir).select(
        "hash", "line_no", "station_id", "fuel", "price", "prediction")


def forecast_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean live row as a published forecast document."""
    return _documents(scored_live(spark, data_dir))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast beside the price its series had on the next live date."""
    src = inputs(spark, data_dir)
    live = src.clean_live()
    return evaluation.forecast_vs_actual(_documents(score_prices(live, src.models())), live)


def forecast_error_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fuel: forecast error against next-day prices, beside the naive forecast."""
    return evaluation.forecast_error_by_fuel(forecast_vs_actual(spark, data_dir))


def walk_forward_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows scored with models trained on all history dated before their snapshot."""
    src = inputs(spark, data_dir)
    return evaluation.walk_forward_forecasts(src.history(), src.clean_live())


def shared_model_forecast(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Tomorrow's price of every live series from one model learnt from all stations, beside what it then was.

    The model, with its weights as of each day, replaces the one saved at ``path``.
    """
    src = inputs(spark, data_dir)
    days = stored(shared_model.series_days(src.first_prices(), src.clean_live()),
                  run_folder(spark, "series_days"))
    rows = stored(shared_model.model_inputs(days), run_folder(spark, "model_inputs"))
    path = path or run_folder(spark, "shared_model")
    model = shared_model.learn_shared_model(rows)
    model.write.mode("overwrite").parquet(path)
    return shared_model.shared_model_forecast(rows, spark.read.schema(model.schema).parquet(path))
