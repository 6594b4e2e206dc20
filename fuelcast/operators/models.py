"""Per-series next-day price regression, fitted for every series in one aggregation.

The model regresses tomorrow's price ``y`` on today's ``x`` with an elastic
net (regularisation λ = 0.3, mixing α = 0.8, an unpenalised intercept, and
feature and label standardised). With a single feature the optimum has a
closed form (a soft threshold of the standardised covariance; Friedman,
Hastie and Tibshirani 2010), so it needs only population moments per series,
which one ``groupBy().agg()`` with map-side partial aggregation computes for
all series at once:

    z         = cov(x, y) / sd(x)
    slope     = sign(z) · max(|z| − λα, 0) / (sd(x) · (1 + λ(1 − α) / sd(y)))
    slope     = 0 when all x are equal or all y are equal
    intercept = mean(y) − slope · mean(x)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.schemas import ELASTIC_NET_PARAM, MODEL_COLUMNS, REG_PARAM

SERIES_KEYS = ("station_id", "fuel")


def elastic_net_line(mean_x, mean_y, sd_x, sd_y, cov_xy, constant,
                     reg: float = REG_PARAM, l1_ratio: float = ELASTIC_NET_PARAM):
    """Slope and intercept columns from population moments (see the module notes)."""
    z = cov_xy / sd_x
    shrunk = F.greatest(F.abs(z) - F.lit(reg * l1_ratio), F.lit(0.0))
    raw = F.signum(z) * shrunk / (sd_x * (F.lit(1.0) + F.lit(reg * (1.0 - l1_ratio)) / sd_y))
    slope = F.when(constant, F.lit(0.0)).otherwise(raw)
    return slope, mean_y - slope * mean_x


def fit_series_models(hist: DataFrame, keys=SERIES_KEYS, reg: float = REG_PARAM,
                      l1_ratio: float = ELASTIC_NET_PARAM,
                      ignore_missing: bool = False) -> DataFrame:
    """One model row per series with history: ``n_pairs, slope, intercept``.

    Sentinel prices (-1, 0.0) count as prices unless ``ignore_missing``, which
    fits only on pairs where both prices are positive.
    """
    rows = hist.filter((F.col("x") > 0) & (F.col("y") > 0)) if ignore_missing else hist
    moments = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("x").alias("_mx"), F.avg("y").alias("_my"),
        F.stddev_pop("x").alias("_sx"), F.stddev_pop("y").alias("_sy"),
        F.covar_pop("x", "y").alias("_cov"),
        F.min("x").alias("_x0"), F.max("x").alias("_x1"),
        F.min("y").alias("_y0"), F.max("y").alias("_y1"),
    )
    constant = (F.col("_x0") == F.col("_x1")) | (F.col("_y0") == F.col("_y1"))
    slope, intercept = elastic_net_line(F.col("_mx"), F.col("_my"), F.col("_sx"), F.col("_sy"),
                                        F.col("_cov"), constant, reg, l1_ratio)
    return moments.select(*keys, "n_pairs", slope.alias("slope"), intercept.alias("intercept"))


def score_prices(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``prediction = intercept + slope · price`` for every row, rows without a model kept.

    The model table has one row per series; the planner broadcasts it when
    its measured size allows and shuffles both sides on the series key
    otherwise.
    """
    coef = models.select(*SERIES_KEYS, "slope", "intercept")
    return (rows.join(coef, list(SERIES_KEYS), "left")
            .withColumn("prediction", F.col("intercept") + F.col("slope") * F.col("price"))
            .drop("slope", "intercept"))


def model_slope_summary(models: DataFrame, hist: DataFrame, sentinel: float = -1.0) -> DataFrame:
    """Per fuel: models, flat models, models trained on sentinel history, mean flat intercept."""
    s = F.lit(float(sentinel))
    polluted = (hist.groupBy(*SERIES_KEYS)
                .agg(F.max((F.col("x") == s) | (F.col("y") == s)).alias("_sentinel")))
    return (models.join(polluted, list(SERIES_KEYS), "left")
            .groupBy("fuel")
            .agg(F.count(F.lit(1)).alias("n_models"),
                 F.count_if(F.col("slope") == 0).alias("n_zero_slope"),
                 F.count_if(F.coalesce("_sentinel", F.lit(False))).alias("n_sentinel"),
                 F.avg(F.when(F.col("slope") == 0, F.col("intercept"))).alias("mean_intercept")))


MOMENT_NAMES = ("n", "sx", "sy", "sxx", "syy", "sxy", "x0", "x1", "y0", "y1")


def moment_sums(named: bool = True) -> list:
    """Additive summaries of a series' pairs: count, sums, sums of squares and products, ranges."""
    x, y = F.col("x"), F.col("y")
    exprs = [F.count(F.lit(1)), F.sum(x), F.sum(y), F.sum(x * x), F.sum(y * y), F.sum(x * y),
             F.min(x), F.max(x), F.min(y), F.max(y)]
    return [e.alias(n) for e, n in zip(exprs, MOMENT_NAMES)] if named else exprs


def add_moments(a: str, b: str) -> list:
    """Columns combining two moment summaries prefixed ``a`` and ``b`` (either may be null)."""
    out = []
    for n in MOMENT_NAMES:
        left, right = F.col(a + n), F.col(b + n)
        if n in ("x0", "y0"):
            out.append(F.least(left, right).alias(n))
        elif n in ("x1", "y1"):
            out.append(F.greatest(left, right).alias(n))
        else:
            out.append((F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))).alias(n))
    return out


def line_from_moments(reg: float = REG_PARAM, l1_ratio: float = ELASTIC_NET_PARAM):
    """Slope and intercept (null without pairs) from the summary columns ``n, sx, ...``."""
    n = F.col("n").cast("double")
    mx, my = F.col("sx") / n, F.col("sy") / n
    var_x = F.greatest(F.col("sxx") / n - mx * mx, F.lit(0.0))
    var_y = F.greatest(F.col("syy") / n - my * my, F.lit(0.0))
    cov = F.col("sxy") / n - mx * my
    constant = (F.col("x0") == F.col("x1")) | (F.col("y0") == F.col("y1"))
    slope, intercept = elastic_net_line(mx, my, F.sqrt(var_x), F.sqrt(var_y), cov, constant,
                                        reg, l1_ratio)
    trained = F.coalesce(F.col("n"), F.lit(0)) > 0
    return F.when(trained, slope), F.when(trained, intercept)


def models_from_moments(moments: DataFrame, reg: float = REG_PARAM,
                        l1_ratio: float = ELASTIC_NET_PARAM) -> DataFrame:
    """The model table from per-series moment summaries (series without pairs are dropped)."""
    slope, intercept = line_from_moments(reg, l1_ratio)
    return (moments.filter(F.col("n") > 0)
            .select(*SERIES_KEYS, F.col("n").alias("n_pairs"), slope.alias("slope"),
                    intercept.alias("intercept")))


def walk_forward_models(bootstrap: DataFrame, rolled: DataFrame, reg: float = REG_PARAM,
                        l1_ratio: float = ELASTIC_NET_PARAM) -> DataFrame:
    """Models per series and live date, each trained on history dated before that date.

    Moments are additive, so the training set of date D (bootstrap plus rolled
    rows dated before D) is summarised by the bootstrap sums plus a running
    sum over the series' rolled rows, one window frame per series that ends
    just before the current row. Rolled rows exist for every live date from a
    series' start, so each (series, date) that can be scored gets a row.
    Result: ``station_id, fuel, snapshot_date, slope, intercept`` (null when
    the series has no training rows yet).
    """
    base = bootstrap.groupBy(*SERIES_KEYS).agg(*moment_sums())
    base = base.select(*SERIES_KEYS, *[F.col(n).alias("b_" + n) for n in MOMENT_NAMES])
    before = (Window.partitionBy(*SERIES_KEYS).orderBy("snapshot_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    running = rolled.select(
        *SERIES_KEYS, "snapshot_date",
        *[e.over(before).alias("r_" + n) for e, n in zip(moment_sums(named=False), MOMENT_NAMES)])
    both = running.join(base, list(SERIES_KEYS), "left").select(
        *SERIES_KEYS, "snapshot_date", *add_moments("b_", "r_"))
    slope, intercept = line_from_moments(reg, l1_ratio)
    return both.select(*SERIES_KEYS, "snapshot_date", slope.alias("slope"),
                       intercept.alias("intercept"))


__all__ = ["elastic_net_line", "fit_series_models", "score_prices", "model_slope_summary",
           "moment_sums", "add_moments", "models_from_moments", "walk_forward_models",
           "MODEL_COLUMNS"]
