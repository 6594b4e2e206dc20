"""Nearby prices, tiles, penalties, panels and brand figures against plain computations on small rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelcast.operators import brands, dashboard, nearby, panels, tuning
from fuelcast.operators.medians import exact_medians
from fuelcast.plans.forecast import forecast_documents
from fuelcast.session import run_folder
from fuelcast.sinks.tables import stored, write_batch_partition

PRICES = "station_id long, fuel int, price double, lat double, lon double"


def distance(a, b):
    """Great-circle distance from the angle between two position vectors."""
    (x1, y1, z1), (x2, y2, z2) = (
        (math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la))
        for la, lo in ((math.radians(p[3]), math.radians(p[4])) for p in (a, b)))
    cross = math.hypot(y1 * z2 - z1 * y2, z1 * x2 - x1 * z2, x1 * y2 - y1 * x2)
    return 6371 * math.atan2(cross, x1 * x2 + y1 * y2 + z1 * z2)


@pytest.mark.parametrize("lat, lon, spread", [(37.5, 15.0, 0.1), (89.98, 0.0, 180.0), (0.0, 180.0, 0.1), (-60.0, -179.99, 0.2)])
def test_cheapest_nearby_equals_all_pairs(spark, lat, lon, spread):
    pick = random.Random(int(spread * 10))
    rows = []
    for i in range(60):
        east = (lon + pick.uniform(-spread, spread) + 180) % 360 - 180
        rows.append((i, i % 2, pick.choice([1.5, 1.6, 1.7]), lat + pick.uniform(-0.1, 0.02 if lat > 80 else 0.1), east))
    rows += [(100, 0, 1.4, 10.0, 10.0), (101, 0, 1.5, rows[0][3], rows[0][4])]
    found = {r.station_id: r for r in nearby.cheapest_nearby(spark.createDataFrame(rows, PRICES), 5.0).collect()}
    assert len(found) == len(rows)
    for row in rows:
        near = [(o[2], o[0] != row[0], o[0], distance(row, o)) for o in rows if o[1] == row[1] and (o is row or distance(row, o) <= 5)]
        best, got = min(near), found[row[0]]
        assert (got.n_near, got.best_station_id, got.best_price) == (len(near) - 1, best[2], best[0])
        assert got.distance_km == pytest.approx(best[3], abs=1e-6) and got.saving == pytest.approx(row[2] - best[0])


def test_crowded_stations_are_not_paired(spark):
    """Many stations within reach of each other, some at one spot: right figures without a row per pair."""
    pick = np.random.default_rng(4)
    at = np.round(pick.normal((37.5, 15.0), 0.03, (1500, 2)), 3)
    at[:300] = at[0]
    price = pick.choice([1.5, 1.6, 1.7, 1.8], len(at), p=[0.002, 0.098, 0.4, 0.5])
    found = nearby.cheapest_nearby(spark.createDataFrame([(i, 0, float(price[i]), *map(float, at[i])) for i in range(len(at))], PRICES), 2.0)
    assert "Join Inner" not in found._jdf.queryExecution().optimizedPlan().toString()
    up, east = np.radians(at).T
    half = np.sin((up[:, None] - up) / 2) ** 2 + np.cos(up)[:, None] * np.cos(up) * np.sin((east[:, None] - east) / 2) ** 2
    near = 2 * 6371 * np.arcsin(np.sqrt(half)) <= 2
    got = {r.station_id: (r.n_near, r.best_station_id, r.best_price) for r in found.collect()}
    for i in range(len(at)):
        best = min((price[j], j != i, j) for j in np.flatnonzero(near[i]))
        assert got[i] == (near[i].sum() - 1, best[2], best[0])


def test_every_zoom_equals_a_direct_count(spark):
    pick = random.Random(9)
    rows = [(i, 0, pick.choice([1.5, 1.6]), pick.uniform(-85, 85), pick.uniform(-180, 179.9)) for i in range(80)]
    rows += [(90, 1, 1.7, 89.0, 0.0), (91, 1, 1.7, 0.0, 180.0), (92, 0, 1.4, 0.0, -180.0)]
    prices = spark.createDataFrame(rows, PRICES)
    found = nearby.tile_pyramid(prices, (0, 12)).collect()
    for zoom in (0, 5, 12):
        docs = prices.where("lon < 180").select("station_id", "price", F.array("lon", "lat").alias("location"))
        want = {(r.tile_x, r.tile_y): (r.n_stations, pytest.approx(r.avg_price)) for r in dashboard.tile_point_counts(docs, zoom).collect()}
        assert {(r.tile_x, r.tile_y): (r.n_stations, r.avg_price) for r in found if r.zoom == zoom} == want
    top = [r for r in found if r.zoom == 0]
    assert [(r.n_stations, r.min_price, r.best_station_id) for r in top] == [(81, 1.4, 92)]


def test_medians_of_groups(spark):
    pick = random.Random(5)
    rows = [(k, pick.choice([0.0, 1e-9, 0.25, 0.2500001, pick.expovariate(1), 1e6])) for k in "abcde" for _ in range(pick.randrange(1, 200))]
    rows += [("one", 0.5), ("two", 0.0), ("two", 3.0), ("none", None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    found = exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()
    assert {r.k: r.median for r in found} == {k: pytest.approx(statistics.median(v)) for k, v in groups.items()}


def test_penalties_are_judged_by_refitting_earlier_pairs(spark):
    from fuelcast.operators.models import fit_series_models

    pick = random.Random(7)
    hist, price = [], 1.8
    for station in (1, 2, 3):
        for seq in range(9):
            nxt = round(price + pick.choice([-0.05, 0, 0.02, 0.1]), 3)
            hist.append((station, station % 2, seq, -1.0 if seq == 4 else price, nxt))
            price = nxt
    table = spark.createDataFrame(hist, "station_id long, fuel int, seq int, x double, y double")
    penalties = (0.0, 0.01, 0.3)
    found = {(r.fuel, r.penalty): r for r in tuning.tune_regularisation(
        table, lambda df: stored(df, run_folder(spark, "errors")), penalties).collect()}
    real = [r for r in hist if r[3] > 0]
    errors, naive = defaultdict(list), defaultdict(list)
    # One group of earlier pairs for every pair but the first of its series; all groups are refitted together.
    later = [r for r in real if any(e[0] == r[0] and e[2] < r[2] for e in real)]
    earlier = [(k, *e[1:]) for k, r in enumerate(later) for e in real if e[0] == r[0] and e[2] < r[2]]
    groups = spark.createDataFrame(earlier, table.schema)
    for penalty in penalties:
        models = {m.station_id: m for m in fit_series_models(groups, reg=penalty).collect()}
        for k, (_, fuel, _, x, y) in enumerate(later):
            errors[fuel, penalty].append(abs(models[k].intercept + models[k].slope * x - y))
            naive[fuel].append(abs(x - y))
    medians = {key: statistics.median(v) for key, v in errors.items()}
    assert found.keys() == medians.keys()
    for (fuel, penalty), row in found.items():
        least = min(m for (f, _), m in medians.items() if f == fuel)
        chosen = max(p for (f, p), m in medians.items() if f == fuel and m <= least + 1e-9)
        assert row.n == len(errors[fuel, penalty]) and row.chosen == (penalty == chosen)
        assert (row.median_error, row.naive_median) == pytest.approx((medians[fuel, penalty], statistics.median(naive[fuel])), abs=1e-9)


@pytest.mark.parametrize("choice", [{}, {"lookback": "20 days", "station_id": 7}, {"lookback": "20 days", "fuel_name": "Gasolio"}])
def test_refresh_equals_the_single_panels(spark, sf0001, choice):
    docs = stored(forecast_documents(spark, sf0001), run_folder(spark, "documents"))
    refreshed = panels.dashboard_refresh(docs, **choice)
    found = defaultdict(dict)
    for r in refreshed.collect():
        found[r.panel][r.item] = (r.value, r.value2)
    kept = dashboard.filter_dashboard(docs, **choice)
    for fuel in ("Benzina", "Gasolio"):
        assert found.get(fuel, {}) == {str(r.bucket_start): (r.last_price, r.last_prediction) for r in dashboard.price_vs_forecast(
            kept, fuel, interval="10 minutes").collect()}
    assert found.get("municipalities", {}) == {r.municipality: (r.n_docs, r.percent) for r in dashboard.municipality_share(kept).collect()}
    assert found.get("brands", {}) == {r.brand: (r.weight, None) for r in dashboard.brand_cloud(kept).collect()}
    assert found.get("map", {}) == {f"{r.hash}:{r.line_no}": (r.price, r.prediction) for r in dashboard.stations_in_view(kept).collect()}
    assert found["stations"] == {str(r.station_id): (r.n_docs, None) for r in dashboard.station_options(docs).collect()}
    fuels = {r.fuel_name: (r.n_docs, None) for r in dashboard.fuel_options(docs).collect()}
    assert found.get("fuels", {}) == (fuels if "station_id" in choice else {})
    buckets = Counter(r.ts.replace(minute=r.ts.minute // 10 * 10, second=0) for r in kept.select("ts").collect())
    n = 13 if not choice else 20 * 144 + 1
    axis = [dt.datetime(2024, 4, 21, 12) - dt.timedelta(minutes=10 * k) for k in range(n)]
    assert found["records"] == {str(t): (buckets.get(t), None) for t in axis}

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        refreshed.explain()
    assert text.getvalue().split("== Initial Plan ==")[-1].count("FileScan") == 1


def test_brand_figures_survive_late_and_repeated_batches(spark, sf0001):
    docs = forecast_documents(spark, sf0001)
    path = run_folder(spark, "brands")
    late, rest = docs.where("hash < '5'"), docs.where("hash >= '5'")
    for batch, part in ((0, rest), (1, late), (0, rest)):
        write_batch_partition(brands.daily_brand_summaries(part), path, batch)
    found = brands.brand_trends(spark.read.parquet(path), (1, 7)).collect()
    rows = [r for r in docs.collect() if r.brand is not None]
    groups = defaultdict(list)
    for r in rows:
        for days in (1, 7):
            for k in range(days):
                groups[r.ts.date() + dt.timedelta(days=k), days, r.brand, r.fuel_name].append(r)
    last = max(r.ts.date() for r in rows)
    groups = {k: v for k, v in groups.items() if k[0] <= last}
    assert {tuple(r)[:4] for r in found} == groups.keys() and len(found) == len(groups)
    for row in found:
        own = groups[tuple(row)[:4]]
        stations, prices = len({r.station_id for r in own}), [r.price for r in own if r.price is not None]
        assert row.n_docs == len(own) and abs(row.n_stations - stations) <= 0.05 * stations
        assert (row.median_price is None) == (not prices)
        if prices:
            assert min(sum(p <= row.median_price for p in prices), sum(p >= row.median_price for p in prices)) >= 0.48 * len(prices)
