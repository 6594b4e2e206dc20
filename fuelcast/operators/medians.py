"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS_PER_OCTAVE = 64
#: Above any step's distance from zero, so that steps of positive and negative values never mix.
FAR = 1 << 20


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and the ``median`` of the non-null ``value`` of each group.

    For an even count it is the mean of the middle two. The built-in median
    holds all distinct values of a group in one task. Here values are first
    counted in steps of a logarithmic scale, whose number the groups' size
    doesn't change; only values of the steps that hold the middle are then
    ordered. ``rows`` are read twice.
    """
    size = F.floor(F.log2(F.abs(value)) * STEPS_PER_OCTAVE) + FAR
    step = F.when(F.col(value) > 0, size).when(F.col(value) < 0, -size).otherwise(F.lit(0))
    valued = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"), step.alias("_step"))
    by_step = Window.partitionBy(*keys).orderBy("_step")
    counts = valued.groupBy(*keys, "_step").agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_step", F.sum("_n").over(by_step).alias("_upto"), "_n", F.sum("_n").over(Window.partitionBy(*keys)).alias("_all"))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    before = F.col("_upto") - F.col("_n")
    middle = counts.where((before < high) & (F.col("_upto") >= low)).select(*keys, "_step", before.alias("_before"), "_all")
    distinct = valued.join(middle, [*keys, "_step"]).groupBy(*keys, "_step", "_before", "_all", "_value").agg(
        F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys, "_step").orderBy("_value")) + F.col("_before")
    placed = distinct.withColumn("_last", upto).withColumn("_first", F.col("_last") - F.col("_n") + 1)
    return placed.groupBy(*keys).agg(
        ((F.max(F.when(low.between(F.col("_first"), F.col("_last")), F.col("_value")))
          + F.max(F.when(high.between(F.col("_first"), F.col("_last")), F.col("_value")))) / 2).alias("median"))
