"""Price ranks, stale and implausible prices on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fuelcast.operators import market

DAY = dt.date(2024, 4, 1)
FIRST = "snapshot_date date, station_id long, fuel int, price double"


def test_stations_rank_within_their_municipality(spark):
    archive = spark.createDataFrame([(DAY, 1, 0, 1.8), (DAY, 2, 0, 1.7), (DAY, 3, 0, 0.0), (DAY, 5, 0, 1.9)], FIRST)
    live = spark.createDataFrame([(DAY, 1, 0, 9.9), (DAY, 4, 0, 1.7)], FIRST)
    towns = [(1, "Forlì "), (2, "FORLÌ"), (3, "Forlì"), (4, "forlì"), (5, "Enna")]
    found = market.station_price_rank(archive, live, spark.createDataFrame(towns, "station_id long, municipality string"))
    assert {(r.station_id, r.municipality, r.price, r["rank"], r.n_stations) for r in found.collect()} == {
        (1, "FORLÌ", 1.8, 3, 3), (2, "FORLÌ", 1.7, 1, 3), (4, "FORLÌ", 1.7, 1, 3), (5, "ENNA", 1.9, 1, 1)}


def test_report_times_in_both_forms(spark):
    texts = ["01/04/2024 07:05:09", "2024-04-01 07:05:09", "31/02/2024 00:00:00", "soon", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(market.report_time(F.col("t")).alias("t"))
    assert [r.t for r in rows.collect()] == [dt.datetime(2024, 4, 1, 7, 5, 9)] * 2 + [None] * 3


def test_staleness_is_the_same_in_any_time_zone(spark):
    body = ("Estrazione del 2024-04-02\nheader\n1;Benzina;1.8;1;01/04/2024 12:00:00\n1;Gasolio;1.7;1;2024-04-02 00:00:00\n"
            "1;Benzina;1e999;1;never\n2;Benzina;1.8;1;01/04/2024 12:00:00")
    attributes = ("operator", "brand", "station_name", "address", "municipality")
    stations = spark.createDataFrame([(1, "Stradale"), (2, "Altro")], "station_id long, station_type string").select(
        "*", *[F.lit("x").alias(c) for c in attributes], F.lit(1.0).alias("lat"), F.lit(1.0).alias("lon"))
    snapshots = spark.createDataFrame([("h", body)], "hash string, body string").withColumn(
        "received_at", F.timestamp_seconds(F.lit(1712016000)))  # 2024-04-02 00:00 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for own in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", own)
            assert [tuple(r) for r in market.forecast_staleness(snapshots, stations).collect()] == [(1, 3, 1, 6.0, 12.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_implausible_prices_against_the_days_median(spark):
    prices = [1.8, 1.9, 1.7, 18.0, 0.0, 0.5, None]
    rows = spark.createDataFrame([("f", i, DAY, i, 0, p) for i, p in enumerate(prices)], "file_name string, line_no int, " + FIRST)
    first = rows.where("price is not null").select("snapshot_date", "station_id", "fuel", "price")
    found = {r.line_no: (r.typical, r.reason) for r in market.implausible_prices(rows, first, "file_name").collect()}
    assert found == {3: (1.75, "too_high"), 4: (1.75, "not_positive"), 5: (1.75, "too_low")}
