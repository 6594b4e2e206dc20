"""Choosing the price models' penalty by forecasting the history forward."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.operators.medians import exact_medians
from fuelcast.operators.models import SERIES_KEYS, elastic_net_line

PENALTIES = (0.0, 0.001, 0.003, 0.01, 0.03, 0.1, 0.3)
TIE = 1e-9


def forward_errors(hist: DataFrame, penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """For every real pair but a series' first, the error of a model fitted to the series' earlier pairs.

    One row per pair and penalty: ``fuel, penalty, error`` and ``naive``, the
    error of expecting no change. The moments of the earlier pairs are running
    window aggregates, computed once for all penalties.
    """
    earlier = Window.partitionBy(*SERIES_KEYS).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    moments = hist.where("x > 0 and y > 0").select(
        "fuel", "x", "y", F.count(F.lit(1)).over(earlier).alias("n"),
        F.avg("x").over(earlier).alias("mx"), F.avg("y").over(earlier).alias("my"),
        F.stddev_pop("x").over(earlier).alias("sx"), F.stddev_pop("y").over(earlier).alias("sy"),
        F.covar_pop("x", "y").over(earlier).alias("cov"),
        ((F.min("x").over(earlier) == F.max("x").over(earlier))
         | (F.min("y").over(earlier) == F.max("y").over(earlier))).alias("constant")).where("n > 0")

    def error(penalty: float):
        slope, intercept = elastic_net_line(*map(F.col, ("mx", "my", "sx", "sy", "cov", "constant")), reg=penalty)
        return F.struct(F.lit(float(penalty)).alias("penalty"), F.abs(intercept + slope * F.col("x") - F.col("y")).alias("error"))

    return moments.select("fuel", F.abs(F.col("x") - F.col("y")).alias("naive"), F.inline(F.array(*map(error, penalties))))


def tune_regularisation(hist: DataFrame, keep: Callable[[DataFrame], DataFrame],
                        penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """Per fuel and penalty: the median forward error beside the naive one, and which penalty to choose.

    The greatest penalty whose median error is the fuel's least is ``chosen``.
    ``keep`` stores the errors and reads them back, since medians take several
    passes.
    """
    errors = keep(forward_errors(hist, penalties))
    keys = ["fuel", "penalty"]
    naive = exact_medians(errors.where(F.col("penalty") == float(penalties[0])), ["fuel"], "naive")
    found = errors.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).join(
        exact_medians(errors, keys, "error").withColumnRenamed("median", "median_error"), keys).join(
        naive.withColumnRenamed("median", "naive_median"), "fuel")
    of_fuel = Window.partitionBy("fuel")
    least = F.min("median_error").over(of_fuel)
    best = F.max(F.when(F.col("near_least"), F.col("penalty"))).over(of_fuel)
    return found.withColumn("near_least", F.col("median_error") <= least + TIE).select(
        *keys, "n", "median_error", "naive_median", (F.col("penalty") == best).alias("chosen"))
