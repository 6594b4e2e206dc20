"""Dashboard queries over forecast documents.

The dashboard's panels (a global filter, pickers, two line charts, a bar
chart, a map layer, a pie and a tag cloud) expressed as DataFrame queries.
Every top-k is a distributed ``orderBy().limit()`` (each task keeps its own
top k before one small merge) and ranks are numbered on those k rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import tile_x, tile_y, utc_timestamp

DEFAULT_NOW = "2024-04-21 12:00:00"
DEFAULT_LOOKBACK = "2 hours"
DEFAULT_WINDOW = ("2024-04-01 00:00:00", "2024-04-22 00:00:00")
DEFAULT_LON_RANGE = (14.9, 15.2)
DEFAULT_LAT_RANGE = (37.4, 37.7)


def _interval(text: str) -> F.Column:
    return F.expr(f"INTERVAL {text}")


def _ranked(top: DataFrame, order: list) -> DataFrame:
    """Number the rows of an already-limited top-k table 1..k in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def filter_dashboard(docs: DataFrame, now=DEFAULT_NOW, lookback: str = DEFAULT_LOOKBACK,
                     station_id: int | None = None, fuel_name: str | None = None) -> DataFrame:
    """Documents with ``now - lookback <= ts <= now``, optionally one station and one fuel."""
    end = utc_timestamp(now)
    cond = F.col("ts").between(end - _interval(lookback), end)
    if station_id is not None:
        cond = cond & (F.col("station_id") == F.lit(station_id))
    if fuel_name is not None:
        cond = cond & (F.col("fuel_name") == F.lit(fuel_name))
    return docs.filter(cond)


def station_options(docs: DataFrame, k: int = 5, prefix: str | None = None) -> DataFrame:
    """The k stations with the most documents, narrowed to ids starting with ``prefix``."""
    rows = docs if prefix is None else docs.filter(
        F.col("station_id").cast("string").startswith(prefix))
    order = [F.desc("n_docs"), F.asc("station_id")]
    top = (rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_docs"))
           .orderBy(*order).limit(k))
    return _ranked(top, order)


def fuel_options(docs: DataFrame, station_id: int = 7, k: int = 5) -> DataFrame:
    """The chosen station's k fuels with the most documents."""
    order = [F.desc("n_docs"), F.asc("fuel_name")]
    top = (docs.filter(F.col("station_id") == F.lit(station_id))
           .groupBy("fuel_name").agg(F.count(F.lit(1)).alias("n_docs"))
           .orderBy(*order).limit(k))
    return _ranked(top, order)


def price_vs_forecast(docs: DataFrame, fuel_name: str = "Benzina", start=DEFAULT_WINDOW[0],
                      end=DEFAULT_WINDOW[1], interval: str = "1 day") -> DataFrame:
    """Per time bucket, the last price and the last forecast; empty buckets omitted.

    "Last" is the greatest (ts, station_id, line_no, hash) among the bucket's
    documents with a non-null value. Buckets are aligned to the epoch, so
    day buckets are UTC days. One aggregation takes both values.
    """
    order = F.struct("ts", "station_id", "line_no", "hash")

    def last(value: str) -> F.Column:
        return F.max_by(value, F.when(F.col(value).isNotNull(), order))

    return (docs.filter((F.col("fuel_name") == fuel_name)
                        & (F.col("ts") >= utc_timestamp(start)) & (F.col("ts") < utc_timestamp(end)))
            .groupBy(F.window("ts", interval).start.alias("bucket_start"))
            .agg(last("price").alias("last_price"), last("prediction").alias("last_prediction")))


def record_histogram(docs: DataFrame, start=DEFAULT_WINDOW[0], end=DEFAULT_WINDOW[1],
                     interval: str = "1 hour") -> DataFrame:
    """Documents per bucket [b, b + interval) from ``start`` while b < ``end``; null when empty.

    The bucket axis is generated from the parameters (its length is fixed by
    them, not by the data) and left-joined to the per-bucket counts.
    """
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    step = _interval(interval)
    axis = (docs.sparkSession.range(1)
            .select(F.explode(F.sequence(lo, hi, step)).alias("bucket_start"))
            .filter(F.col("bucket_start") < hi))
    width = F.unix_micros(lo + step) - F.unix_micros(lo)
    offset = F.floor((F.unix_micros("ts") - F.unix_micros(lo)) / width)
    counts = (docs.filter((F.col("ts") >= lo) & (F.col("ts") < hi))
              .groupBy(F.timestamp_micros(F.unix_micros(lo) + offset * width).alias("bucket_start"))
              .agg(F.count(F.lit(1)).alias("n_docs")))
    return axis.join(counts, "bucket_start", "left").select("bucket_start", "n_docs")


def stations_in_view(docs: DataFrame, lon_range=DEFAULT_LON_RANGE, lat_range=DEFAULT_LAT_RANGE) -> DataFrame:
    """Documents inside the map bounds with the seven tooltip fields, newest first."""
    lon, lat = F.col("location")[0], F.col("location")[1]
    inside = (lon.isNotNull() & lat.isNotNull() & lon.between(*lon_range) & lat.between(*lat_range))
    return (docs.filter(inside)
            .select("hash", "line_no", "station_id", "fuel_name", "brand", "station_name",
                    "price", "prediction", "ts")
            .orderBy(F.desc("ts"), F.asc("hash"), F.asc("line_no")))


def _share(top: DataFrame) -> DataFrame:
    total = F.sum("n_docs").over(Window.partitionBy())
    return top.withColumn("percent", F.round(F.lit(100.0) * F.col("n_docs") / total, 2))


def municipality_share(docs: DataFrame, k: int = 59, order: str = "cardinality") -> DataFrame:
    """Up to k municipalities with their document count and share of the kept rows.

    ``order="cardinality"`` orders by each group's distinct count of the key
    itself, which is always 1, so the key order breaks the tie; ``"count"``
    orders by document count.
    """
    groups = (docs.filter(F.col("municipality").isNotNull())
              .groupBy("municipality")
              .agg(F.count(F.lit(1)).alias("n_docs"),
                   F.count_distinct("municipality").alias("_card")))
    keys = ([F.desc("_card"), F.asc("municipality")] if order == "cardinality"
            else [F.desc("n_docs"), F.asc("municipality")])
    top = groups.orderBy(*keys).limit(k)
    return _share(top).select("municipality", "n_docs", "percent")


def brand_cloud(docs: DataFrame, k: int = 30, distinct_of: str = "brand",
                approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Top k brands weighted by a distinct count.

    ``distinct_of="brand"`` counts the brand itself within its own group
    (always 1, ties broken by brand); ``"station_id"`` counts the stations
    that published documents. ``approximate`` uses HyperLogLog++ with
    relative standard deviation ``rsd`` for very large document sets.
    """
    counter = (F.approx_count_distinct(distinct_of, rsd) if approximate
               else F.count_distinct(distinct_of))
    order = [F.desc("weight"), F.asc("brand")]
    top = (docs.filter(F.col("brand").isNotNull())
           .groupBy("brand").agg(counter.cast("bigint").alias("weight"))
           .orderBy(*order).limit(k))
    return _ranked(top, order)


def map_tiles(docs: DataFrame, zoom: int = 11) -> DataFrame:
    """The Web Mercator tile of every document at ``zoom``."""
    lon, lat = F.col("location")[0], F.col("location")[1]
    return docs.select("hash", "line_no", "station_id",
                       tile_x(lon, lat, zoom).alias("tile_x"), tile_y(lon, lat, zoom).alias("tile_y"))


def tile_point_counts(docs: DataFrame, zoom: int = 11) -> DataFrame:
    """Per tile: documents, distinct stations and mean price."""
    lon, lat = F.col("location")[0], F.col("location")[1]
    return (docs.select("station_id", "price",
                        tile_x(lon, lat, zoom).alias("tile_x"), tile_y(lon, lat, zoom).alias("tile_y"))
            .filter(F.col("tile_x").isNotNull() & F.col("tile_y").isNotNull())
            .groupBy("tile_x", "tile_y")
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.count_distinct("station_id").alias("n_stations"),
                 F.avg("price").alias("avg_price")))


def price_scale(docs: DataFrame, sigma: float = 3.0) -> DataFrame:
    """Scale prices to [0, 1] on a range clamped to ``sigma`` standard deviations.

    The range comes from global aggregates evaluated as scalar subqueries
    (Spark merges subqueries over the same plan into one aggregation).
    """
    mean, sd = F.avg("price"), F.stddev_pop("price")
    lo = docs.select(F.greatest(F.min("price"), mean - sigma * sd)).scalar()
    hi = docs.select(F.least(F.max("price"), mean + sigma * sd)).scalar()
    raw = (F.col("price") - F.col("lo")) / (F.col("hi") - F.col("lo"))
    scaled = (F.when(F.col("price").isNull(), F.lit(None).cast("double"))
              .when(F.col("hi") == F.col("lo"), F.lit(0.0))
              .otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))))
    return (docs.select("hash", "line_no", "price", lo.alias("lo"), hi.alias("hi"))
            .withColumn("scaled", scaled))


def latest_per_station(docs: DataFrame, n: int = 1) -> DataFrame:
    """The newest ``n`` documents of every station (ts descending, then hash, line_no).

    For one document per station this is a grouped ``min_by`` whose partial
    aggregation keeps a busy station to one row per task before the shuffle;
    for larger ``n`` the row-number filter is planned as a per-task group
    limit ahead of the shuffle.
    """
    cols = ["station_id", "hash", "line_no", "ts", "fuel_name", "price", "prediction"]
    if n == 1:
        order = F.struct(F.col("ts").isNull(), -F.unix_micros("ts"), "hash", "line_no")
        best = F.min_by(F.struct(*cols[1:]), order)
        return (docs.groupBy("station_id").agg(best.alias("_d"))
                .select("station_id", *[f"_d.{c}" for c in cols[1:]]))
    w = Window.partitionBy("station_id").orderBy(F.desc_nulls_last("ts"), "hash", "line_no")
    return (docs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
            .select(*cols))
