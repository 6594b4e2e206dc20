"""Daily prices kept as periods during which a price held.

A period is a run of successive snapshot dates on which a station's fuel has
the same price, so a day without changes adds no rows. New and late days are
worked into the kept periods: these are cut where a day comes in, and what then
touches with equal prices is joined again. Periods that ended before the
earliest new day are copied as they are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.sinks.tables import table_exists

SERIES = ("station_id", "fuel")
PERIOD_SCHEMA = "station_id long, fuel int, valid_from date, valid_to date, price double, n_days int"
PERIOD_COLUMNS = ("station_id", "fuel", "valid_from", "valid_to", "price", "n_days")


def add_days(periods: DataFrame, known: DataFrame, prices: DataFrame, days: DataFrame) -> DataFrame:
    """``periods`` after taking in ``days``, in any order; a day that they hold already is replaced.

    ``known`` and ``days`` have one ``snapshot_date`` per date. ``prices`` has
    ``snapshot_date, station_id, fuel, price`` for the new days. A date on
    which a series has no price ends its period.
    """
    new = days.select("snapshot_date", F.lit(True).alias("new"))
    dates = known.select("snapshot_date").union(days.select("snapshot_date")).where("snapshot_date is not null").distinct().join(
        F.broadcast(new), "snapshot_date", "left")
    in_order = Window.orderBy("snapshot_date")
    calendar = dates.select("snapshot_date", "new", F.row_number().over(in_order).alias("at"))
    first_new = calendar.where("new").select(F.min("at")).scalar()
    added = calendar.where("new").select(F.sort_array(F.collect_list("at"))).scalar()
    numbered = F.broadcast(calendar.select("snapshot_date", "at"))

    def placed(rows: DataFrame, day: str, at: str) -> DataFrame:
        return rows.join(numbered.withColumnsRenamed({"snapshot_date": day, "at": at}), day)

    kept = placed(placed(periods.select(*PERIOD_COLUMNS), "valid_from", "low"), "valid_to", "high").withColumn("first_new", first_new)
    settled = kept.where("high < first_new - 1").select(*PERIOD_COLUMNS)
    # The pieces of a period between the new days that fall into it.
    cut = kept.where("high >= first_new - 1").withColumn("added", added).withColumn(
        "cuts", F.expr("concat(array(low - 1), filter(added, a -> a between low and high), array(high + 1))"))
    pieces = cut.select(*SERIES, "price", F.inline(F.expr(
        "transform(sequence(1, size(cuts) - 1), i -> struct(cuts[i - 1] + 1 as low, cuts[i] - 1 as high))"))).where("low <= high")
    todays = prices.where("price is not null").join(numbered, "snapshot_date").select(
        *SERIES, "price", F.col("at").alias("low"), F.col("at").alias("high"))

    by_series = Window.partitionBy(*SERIES).orderBy("low")
    goes_on = (F.lag("high").over(by_series) == F.col("low") - 1) & (F.lag("price").over(by_series) == F.col("price"))
    # Of each run only its first piece stays. It ends where the piece before the next run does, or with the series.
    whole = by_series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = pieces.unionByName(todays).select(
        *SERIES, "price", "low", F.coalesce(goes_on, F.lit(False)).alias("goes_on"), F.lag("high").over(by_series).alias("before"),
        F.max("high").over(whole).alias("end")).where("not goes_on")
    joined = starts.select(*SERIES, "price", "low", F.coalesce(F.lead("before").over(by_series), "end").alias("high"))

    def dated(rows: DataFrame, at: str, day: str) -> DataFrame:
        return rows.join(numbered.withColumnsRenamed({"at": at, "snapshot_date": day}), at)

    changed = dated(dated(joined.withColumn("n_days", (F.col("high") - F.col("low") + 1).cast("int")), "low", "valid_from"),
                    "high", "valid_to")
    return settled.union(changed.select(*PERIOD_COLUMNS))


def _newest(spark: SparkSession, path: str) -> int | None:
    """The newest complete version of the table at ``path``."""
    if not table_exists(spark, f"{path}/days"):
        return None
    return spark.read.parquet(f"{path}/days").agg(F.max("version")).first()[0]


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    """The periods kept at ``path``."""
    version = _newest(spark, path)
    if version is None:
        return spark.createDataFrame([], PERIOD_SCHEMA)
    return spark.read.schema(PERIOD_SCHEMA).parquet(f"{path}/periods/{version % 2}")


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The dates that the periods at ``path`` cover."""
    version = _newest(spark, path)
    if version is None:
        return spark.createDataFrame([], "snapshot_date date")
    return spark.read.parquet(f"{path}/days").where(F.col("version") == version).select("snapshot_date")


def keep_days(spark: SparkSession, path: str, prices: DataFrame, days: DataFrame) -> None:
    """Take new or late ``days`` into the periods kept at ``path``.

    The new periods replace the version before the current one, and the list
    of dates, written last, makes them current. A run that is stopped half-way
    therefore leaves the current version as it was.
    """
    version = _newest(spark, path)
    known = read_days(spark, path)
    after = 0 if version is None else version + 1
    add_days(read_periods(spark, path), known, prices, days).write.mode("overwrite").parquet(f"{path}/periods/{after % 2}")
    covered = known.union(days.select("snapshot_date")).where("snapshot_date is not null").distinct()
    (covered.withColumns({"version": F.lit(after), "slot": F.lit(after % 2)}).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(f"{path}/days"))


def prices_on(periods: DataFrame, day: date) -> DataFrame:
    """Every series' price on one date, from the periods alone."""
    return periods.where(F.lit(day).between(F.col("valid_from"), F.col("valid_to"))).select(*SERIES, "price")
