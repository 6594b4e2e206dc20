"""All dashboard panels at once, from one pass over the forecast documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import format_ts, utc_timestamp
from fuelcast.operators.dashboard import DEFAULT_LAT_RANGE, DEFAULT_LOOKBACK, DEFAULT_LON_RANGE, DEFAULT_NOW
from fuelcast.schemas import FUEL_CODES

#: How many items the panels show that don't show all.
MOST_ITEMS = {"municipalities": 59, "brands": 30, "stations": 5, "fuels": 5}
#: Panels whose items with the most documents come first; the others show the first items in order.
BY_COUNT = ("stations", "fuels")


def bucket_start(ts: Column, interval: str) -> Column:
    """The start of the time bucket that holds ``ts``; buckets follow one another from a midnight UTC on."""
    width = F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {interval}"))
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / width) * width)


def dashboard_refresh(docs: DataFrame, now=DEFAULT_NOW, lookback: str = DEFAULT_LOOKBACK, station_id: int | None = None,
                      fuel_name: str | None = None, interval: str = "10 minutes", lon_range=DEFAULT_LON_RANGE,
                      lat_range=DEFAULT_LAT_RANGE) -> DataFrame:
    """Every panel's items with up to two values, under one choice of window, station, fuel and map bounds.

    Returns ``panel, item, value, value2``. Each document is tagged with the
    panels and items that it belongs to, and one aggregation over these tags
    takes the counts and last values of all panels. So the documents are read
    once, however many panels there are. The pickers ``stations`` and ``fuels``
    count all documents, whatever the filters; the others those in the window.
    """
    end = utc_timestamp(now)
    start = end - F.expr(f"INTERVAL {lookback}")
    chosen = F.col("ts").between(start, end)
    if station_id is not None:
        chosen = chosen & (F.col("station_id") == station_id)
    if fuel_name is not None:
        chosen = chosen & (F.col("fuel_name") == fuel_name)
    lon, lat = F.col("location")[0], F.col("location")[1]
    in_view = lon.between(*lon_range) & lat.between(*lat_range)
    bucket = format_ts(F.col("bucket"))

    def tag(panel: str, item: Column, when: Column) -> Column:
        return F.when(when & item.isNotNull(), F.struct(F.lit(panel).alias("panel"), item.alias("item")))

    tags = [tag(fuel, bucket, chosen & (F.col("fuel_name") == fuel)) for fuel in FUEL_CODES]
    tags += [
        tag("records", bucket, chosen), tag("municipalities", F.col("municipality"), chosen), tag("brands", F.col("brand"), chosen),
        tag("map", F.concat_ws(":", "hash", "line_no"), chosen & in_view),
        tag("stations", F.col("station_id").cast("string"), F.lit(True))]
    if station_id is not None:
        tags.append(tag("fuels", F.col("fuel_name"), F.col("station_id") == station_id))
    values = ("ts", "station_id", "line_no", "hash", "price", "prediction")
    tagged = docs.select("*", bucket_start(F.col("ts"), interval).alias("bucket")).select(
        *values, F.inline(F.array_compact(F.array(*tags))), F.lit(1).alias("n"))

    # Every bucket that holds a moment of the window has its bar, also without documents.
    buckets = F.sequence(bucket_start(start, interval), bucket_start(end, interval), F.expr(f"INTERVAL {interval}"))
    axis = docs.sparkSession.range(1).select(F.explode(buckets).alias("bucket")).select(
        F.lit("records").alias("panel"), bucket.alias("item"), F.lit(0).alias("n"))

    order = F.struct("ts", "station_id", "line_no", "hash")
    last = [F.max_by(v, F.when(F.col(v).isNotNull(), order)).alias(v) for v in ("price", "prediction")]
    items = tagged.unionByName(axis, allowMissingColumns=True).groupBy("panel", "item").agg(F.sum("n").alias("n"), *last)

    # Items of panels that show all of them are groups of their own, so that none is sorted.
    panel = F.col("panel")
    group = ["panel", F.when(~panel.isin(*MOST_ITEMS), F.col("item"))]
    top = Window.partitionBy(*group).orderBy(
        F.when(panel.isin(*BY_COUNT), -F.col("n")), F.when(panel == "stations", F.col("item").try_cast("bigint")), "item")
    most = F.lit(max(MOST_ITEMS.values()))
    shown = items.withColumn("place", F.row_number().over(top)).where(F.col("place") <= most)
    for name, n in MOST_ITEMS.items():
        shown = shown.where((panel != name) | (F.col("place") <= n))
    count = F.col("n").cast("double")
    share = F.round(100.0 * F.col("n") / F.sum("n").over(Window.partitionBy(*group)), 2)
    by_value = panel.isin(*FUEL_CODES, "map")
    return shown.select(
        "panel", "item",
        F.when(by_value, F.col("price")).when(panel == "brands", F.lit(1.0)).otherwise(F.nullif(count, F.lit(0.0))).alias("value"),
        F.when(by_value, F.col("prediction")).when(panel == "municipalities", share).alias("value2"))
