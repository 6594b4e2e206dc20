"""Registry repair, weekly prices and the shared forecast model on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fuelcast.operators import repair, shared_model, weekly
from fuelcast.operators.medians import exact_medians
from fuelcast.plans import archive, forecast
from fuelcast.sources.registry import load_station_registry

MONDAY = dt.date(2024, 4, 1)
STATIONS = "station_id long, station_type string, municipality string, province string, lat double, lon double, extra string"


def test_medians_of_negative_values(spark):
    values = [-3.5, -2.0, -2.0, 0.0, 1e-9, 7.0, None]
    found = exact_medians(spark.createDataFrame([(v,) for v in values], "v double"), [], "v").collect()
    assert [r.median for r in found] == [-1.0]


def test_registry_repair(spark):
    rows = [
        (1, "stradale ", " Forlì", "fc ", 44.2, 12.0, "a"), (2, "STRADALE", "FORLÌ", "FC", 44.4, 12.2, None),
        (3, "Altro", "forlì", "FC", None, 12.0, "b"), (4, "Altro", "Forlì", "FC", 0.0, 0.0, "b"),
        (5, "Autostradale", "Enna", "en", 14.0, 37.0, ""), (6, "x y", "ENNA ", "EN", 37.2, None, ""),
        (7, "", "Nowhere", "", None, None, ""), (8, "Altro", "Rimini", "RN", 44.0, 12.6, "")]
    found = repair.repair_registry(spark.createDataFrame(rows, STATIONS), lambda df: df)
    assert found.columns[-2:] == ["extra", "position_source"]
    assert {r.station_id: (r.station_type, r.municipality, r.province, r.lat, r.lon, r.position_source) for r in found.collect()} == {
        1: ("Stradale", "FORLÌ", "FC", 44.2, 12.0, "given"), 2: ("Stradale", "FORLÌ", "FC", 44.4, 12.2, "given"),
        3: ("Altro", "FORLÌ", "FC", pytest.approx(44.3), pytest.approx(12.1), "estimated"),
        4: ("Altro", "FORLÌ", "FC", pytest.approx(44.3), pytest.approx(12.1), "estimated"),
        5: ("Autostradale", "ENNA", "EN", 37.0, 14.0, "swapped"), 6: ("X y", "ENNA", "EN", 37.0, 14.0, "estimated"),
        7: ("", "NOWHERE", "", None, None, "none"), 8: ("Altro", "RIMINI", "RN", 44.0, 12.6, "given")}


def test_repair_of_an_empty_registry(spark):
    assert repair.repair_registry(spark.createDataFrame([], STATIONS), lambda df: df).count() == 0


def test_the_repaired_registry_replaces_the_original(spark, sf0001, tmp_path):
    path = str(tmp_path / "stations")
    found = archive.repair_registry(spark, sf0001, path)
    original = spark.read.parquet(f"{sf0001}/fuel_stations.parquet")
    again = spark.read.parquet(path)
    assert again.columns == [*original.columns, "position_source"]
    kept = ["station_id", "operator", "brand", "station_name", "address", "pandas_index"]
    assert not again.select(kept).exceptAll(original.select(kept)).count()
    assert load_station_registry(spark, path).count() == found.count() == original.count()


def test_weekly_prices(spark):
    def day(n):
        return MONDAY + dt.timedelta(days=n)

    archive_rows = [
        (day(0), "f", 3, 1, "Benzina ", 1.9, 1), (day(0), "f", 2, 1, " benzina", 1.8, 1), (day(0), "f", 1, 1, "Benzina", 0.0, 1),
        (day(6), "f", 1, 2, "BENZINA", 1.7, 1), (day(6), "f", 1, 2, "BENZINA", 1.7, 1), (day(6), "f", 4, 9, "Benzina", 5.0, 1),
        (day(0), "f", 5, 1, None, 1.0, 1), (day(0), "f", 6, 1, "Benzina", 1.0, 2), (day(21), "f", 1, 1, "Benzina", 2.0, 1)]
    live_rows = [(day(0), 0, "h", 2, 1, "Benzina", 9.0, 1), (day(7), 0, "h", 2, 1, "Benzina", 1.85, 1)]
    fields = "line_no int, station_id long, fuel_name string, price double, is_self int"
    places = spark.createDataFrame([(1, "Enna", "EN"), (2, "Forlì", "FC")], "station_id long, municipality string, province string")
    found = weekly.weekly_price_report(
        spark.createDataFrame(archive_rows, "snapshot_date date, file_name string, " + fields),
        spark.createDataFrame(live_rows, "snapshot_date date, partition int, hash string, " + fields), places).collect()
    assert all((r["product"], r.is_self) == ("BENZINA", 1) for r in found)
    assert sorted((r.week_start, r.level, r.area, r.n_stations, r.median_price, r.change) for r in found if r.level != "province") == [
        (day(0), "all", "", 2, 1.75, None), (day(0), "municipality", "ENNA", 1, 1.8, None),
        (day(0), "municipality", "FORLÌ", 1, 1.7, None), (day(7), "all", "", 1, 1.85, 0.1),
        (day(7), "municipality", "ENNA", 1, 1.85, 0.05), (day(21), "all", "", 1, 2.0, None),
        (day(21), "municipality", "ENNA", 1, 2.0, None)]


def made_up_days(n_stations: int = 12, n_days: int = 12):
    """Prices that drift with the market; station 3's decimal point gets lost on the last day, station 99 is new then."""
    rows = [(MONDAY + dt.timedelta(days=d), s, 0, None, round(1.8 + 0.01 * s + 0.002 * d + 0.001 * ((s * d) % 3), 3), True)
            for d in range(n_days) for s in range(n_stations)]
    last = MONDAY + dt.timedelta(days=n_days - 1)
    return [(*r[:4], r[4] * 10, True) if r[:2] == (last, 3) else r for r in rows] + [(last, 99, 0, None, None, True)]


DAYS = "snapshot_date date, station_id long, fuel int, archive_price double, live_price double, is_live boolean"


def forecasts(spark, days):
    rows = shared_model.model_inputs(spark.createDataFrame(days, DAYS))
    found = shared_model.shared_model_forecast(rows, shared_model.learn_shared_model(rows)).collect()
    return {(r.snapshot_date, r.station_id): r for r in found}


def test_every_series_gets_a_plausible_forecast(spark):
    days = made_up_days()
    found = forecasts(spark, days)
    last = max(d[0] for d in days)
    assert len(found) == len(days)
    assert found[last, 3].price > 10 and found[last, 3].prediction == pytest.approx(1.8 + 0.03 + 0.022, abs=0.03)
    assert found[last, 99].price is None and found[last, 99].prediction == pytest.approx(1.88, abs=0.03)
    assert found[MONDAY, 5].actual == found[MONDAY + dt.timedelta(days=1), 5].price
    assert all(r.actual is None for (d, _), r in found.items() if d == last)


def test_later_snapshots_leave_earlier_forecasts_alone(spark):
    days = made_up_days()
    cut = MONDAY + dt.timedelta(days=7)
    whole, early = forecasts(spark, days), forecasts(spark, [d for d in days if d[0] <= cut])
    assert all(whole[k].prediction == pytest.approx(r.prediction, abs=1e-9) for k, r in early.items())


def test_series_without_any_price(spark):
    found = forecasts(spark, [(MONDAY, 1, 0, None, None, True), (MONDAY, 2, 1, None, 0.0, True)])
    assert {k[1]: r.prediction for k, r in found.items()} == {1: 0.0, 2: 0.0}


def test_shared_model_beats_broken_prices_and_is_saved(spark, sf0001, tmp_path):
    path = str(tmp_path / "model")
    first = forecast.shared_model_forecast(spark, sf0001, path).where("prediction is null").count()
    found = forecast.shared_model_forecast(spark, sf0001, path).where("price between 1 and 3 and actual between 1 and 3")
    ours, naive = found.select(F.avg(F.abs(F.col("prediction") - F.col("actual"))), F.avg(F.abs(F.col("price") - F.col("actual")))).first()
    model = spark.read.parquet(path)
    assert first == 0 and ours <= 1.1 * naive
    assert model.count() == model.select("snapshot_date").distinct().count() > 21
