"""Next-day prices from one linear model learnt from all stations together.

A station's forecast starts from its last plausible price, moved along with
the market since that day; a station without one starts from the market's
typical price. The model adds what all series together have shown about the
next step: how much of a price's distance from its own week's mean, and from
the market, is made up by the next day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelcast.operators.history import live_order

SERIES = ("station_id", "fuel")
FACTOR = 2.0
WEEK_DAYS = 7
#: Inputs of the model beside the start price: a constant and two distances in euros.
INPUTS = ("one", "from_week", "from_market")
#: Penalty on squared weights, in squared euros: little against thousands of pairs, much against a handful.
PENALTY = 1e-3


def series_days(archive_first: DataFrame, clean_live: DataFrame) -> DataFrame:
    """One row per day and series with the archive's first price and the feed's.

    ``is_live`` marks rows that the feed reports, with or without a price.
    """
    keys = ["snapshot_date", *SERIES]
    order = F.when(F.col("price").isNotNull(), live_order(F.col("line_no")))
    live = clean_live.groupBy(*keys).agg(F.min_by("price", order).alias("live_price")).withColumn("is_live", F.lit(True))
    return archive_first.select(*keys, F.col("price").alias("archive_price")).join(live, keys, "full").withColumn(
        "is_live", F.coalesce("is_live", F.lit(False)))


def model_inputs(days: DataFrame, factor: float = FACTOR) -> DataFrame:
    """The days with each series' ``start`` price and the model's inputs, from that day and earlier ones only.

    ``plausible`` is the day's price if it is above 0 and within ``factor`` of
    the fuel's median on that day, else null.
    """
    typical = F.coalesce(F.median("live_price"), F.median("archive_price"))
    market = days.groupBy("snapshot_date", "fuel").agg(typical.alias("_typical")).select(
        "snapshot_date", "fuel", F.last("_typical", ignorenulls=True).over(
            Window.partitionBy("fuel").orderBy("snapshot_date")).alias("typical"))

    def plausible(price: str):
        return F.when((F.col(price) > 0) & F.col(price).between(F.col("typical") / factor, F.col("typical") * factor), F.col(price))

    by_day = Window.partitionBy(*SERIES).orderBy(F.unix_date("snapshot_date"))
    week = by_day.rangeBetween(1 - WEEK_DAYS, 0)
    # The market has one row per day and fuel.
    priced = days.join(F.broadcast(market), ["snapshot_date", "fuel"]).withColumn(
        "plausible", F.coalesce(plausible("live_price"), plausible("archive_price")))
    since = F.last(F.when(F.col("plausible").isNotNull(), F.col("plausible") - F.col("typical")), ignorenulls=True).over(by_day)
    start = F.coalesce(since + F.col("typical"), F.col("typical"), F.lit(0.0))
    return priced.withColumn("start", start).withColumns({
        "one": F.lit(1.0), "from_week": F.coalesce(F.avg("plausible").over(week) - F.col("start"), F.lit(0.0)),
        "from_market": F.coalesce(F.col("typical") - F.col("start"), F.lit(0.0))})


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _weights(products: pd.Series) -> pd.Series:
    """Solve each day's normal equations, given row by row with the target's products last."""
    def solve(flat):
        table = np.asarray(flat, dtype=float).reshape(len(INPUTS), len(INPUTS) + 1)
        return np.linalg.solve(table[:, :-1] + PENALTY * np.eye(len(INPUTS)), table[:, -1])

    return products.map(solve)


def learn_shared_model(rows: DataFrame) -> DataFrame:
    """Per day, the weights of the ``INPUTS`` as learnt from all series' steps up to that day.

    ``rows`` come from ``model_inputs``. Each step leads from a series' row to
    its next one, if that has a plausible price. Steps are summed up per day,
    and the sums, one row a day, are added up along the days.
    """
    by_day = Window.partitionBy(*SERIES).orderBy("snapshot_date")
    steps = rows.select("snapshot_date", (F.col("plausible") - F.lag("start").over(by_day)).alias("target"),
                        *(F.lag(c).over(by_day).alias(c) for c in INPUTS))
    pairs = [(a, b) for a in INPUTS for b in (*INPUTS, "target")]
    known = F.col("target").isNotNull()
    sums = steps.groupBy("snapshot_date").agg(
        *(F.coalesce(F.sum(F.when(known, F.col(a) * F.col(b))), F.lit(0.0)).alias(f"{a}_{b}") for a, b in pairs))
    so_far = Window.orderBy("snapshot_date")
    return sums.select("snapshot_date", F.array(*(F.sum(f"{a}_{b}").over(so_far) for a, b in pairs)).alias("_products")).select(
        "snapshot_date", _weights("_products").alias("weights"))


def shared_model_forecast(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Each live day and series with its price, the next day's forecast, and what the price then was."""
    live = rows.where("is_live")
    by_day = Window.partitionBy(*SERIES).orderBy("snapshot_date")
    dates = live.select("snapshot_date").distinct().select(
        "snapshot_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("_next"))
    actual = F.when(F.col("_follows") == F.col("_next"), F.col("_then"))
    moved = sum((F.col(c) * F.get("weights", F.lit(i)) for i, c in enumerate(INPUTS)), F.col("start"))
    # Dates and model have one row per day.
    return live.withColumns({
        "_follows": F.lead("snapshot_date").over(by_day), "_then": F.lead("live_price").over(by_day)}).join(
        F.broadcast(dates), "snapshot_date").join(F.broadcast(model), "snapshot_date").select(
        "snapshot_date", *SERIES, F.col("live_price").alias("price"), moved.alias("prediction"), actual.alias("actual"))
