"""Weekly price report: the typical price of every fuel, for the whole area, its provinces and municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.operators.history import first_archive_prices, first_prices, live_order, number_files
from fuelcast.operators.repair import area_name

SERIES = ("station_id", "product", "is_self")
AREA = ("product", "is_self", "level", "area")
PRICE_DIGITS = 4
#: White space of any kind around product names; no-break spaces occur.
OUTER_SPACE = r"(?U)\A\s+|\s+\z"


def product_prices(rows: DataFrame) -> DataFrame:
    """Price rows of every product, self-service or served, with the product's name in upper case."""
    return rows.where((F.col("price") > 0) & F.col("is_self").isin(0, 1) & F.col("fuel_name").isNotNull()
                      & F.col("station_id").isNotNull()).withColumn(
        "product", F.upper(F.regexp_replace("fuel_name", OUTER_SPACE, "")))


def weekly_price_report(archive_rows: DataFrame, live_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Per week, product, service mode and area: stations, median price and its change from the week before.

    Each station has one price a day and product, the first reported; the
    archive's wins over the live feed's. Every price counts for the whole area
    (``all``), its province and its municipality.
    """
    day = ["snapshot_date", *SERIES]
    archive = first_archive_prices(product_prices(archive_rows), day, number_files(archive_rows))
    live = first_prices(product_prices(live_rows), day, ["partition", "hash"], live_order)
    both = archive.withColumn("_source", F.lit(0)).unionByName(live.withColumn("_source", F.lit(1)))
    daily = both.groupBy(*day).agg(F.min_by("price", "_source").alias("price")).withColumn(
        "week_start", F.trunc("snapshot_date", "week"))
    # One price of each station's week is marked, so that stations are counted by adding up.
    in_week = Window.partitionBy("week_start", *SERIES).orderBy("snapshot_date")
    places = stations.select("station_id", area_name("province").alias("_province"), area_name("municipality").alias("_municipality"))
    marked = daily.withColumn("_opens", F.row_number().over(in_week) == 1).join(places, "station_id")
    levels = F.inline(F.array(*(F.struct(F.lit(level).alias("level"), area.alias("area")) for level, area in (
        ("all", F.lit("")), ("province", F.col("_province")), ("municipality", F.col("_municipality"))))))
    # The median counts distinct prices, which are few whatever the number of stations.
    found = marked.select("week_start", "product", "is_self", "price", "_opens", levels).groupBy("week_start", *AREA).agg(
        F.count_if("_opens").alias("n_stations"), F.median("price").alias("median"))
    by_area = Window.partitionBy(*AREA).orderBy("week_start")
    before = F.when(F.lag("week_start").over(by_area) == F.date_sub("week_start", 7), F.lag("median").over(by_area))
    return found.select("week_start", *AREA, "n_stations", F.round("median", PRICE_DIGITS).alias("median_price"),
                        F.round(F.col("median") - before, PRICE_DIGITS).alias("change"))
