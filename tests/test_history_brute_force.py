"""Live rolling and walk-forward scoring checked against step-by-step brute force.

The jobs compute every live step at once (closed forms over windows and
per-series maps); here the same rules are applied one snapshot date at a
time in plain Python on the sf0.001 tables.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

from fuelcast.operators import history as ops
from fuelcast.plans import archive, forecast, history
from fuelcast.plans.reference_sql import BUILD_HISTORY_SQL, CLEAN_ENVELOPES_SQL
from tests.frames import duckdb_rows, same_rows, spark_rows

HIST_COLS = ["station_id", "fuel", "seq", "x", "y", "snapshot_date"]
LIVE_COLS = ["hash", "partition", "line_no", "station_id", "fuel", "price", "snapshot_date"]


def _inputs(data_dir):
    hist = duckdb_rows(BUILD_HISTORY_SQL, data_dir, HIST_COLS)
    live = duckdb_rows(CLEAN_ENVELOPES_SQL, data_dir, LIVE_COLS)
    return hist, live


def _day_prices(live):
    """First non-null price per (date, series) by (partition, line_no, hash)."""
    best = {}
    for h, part, line_no, sid, fuel, price, d in live:
        if price is None:
            continue
        key = (d, sid, fuel)
        order = (part, line_no, h)
        if key not in best or order < best[key][0]:
            best[key] = (order, price)
    return {k: v[1] for k, v in best.items()}


def brute_roll(hist, live):
    state = {}
    for sid, fuel, seq, x, y, d in hist:
        if (sid, fuel) not in state or seq > state[(sid, fuel)][0]:
            state[(sid, fuel)] = (seq, y)
    prices = _day_prices(live)
    dates = sorted({r[-1] for r in live})
    added = []
    for d in dates:
        today = {(s, f): p for (dd, s, f), p in prices.items() if dd == d}
        nxt = {}
        for key, (seq, y) in state.items():
            new_y = today.get(key, 0.0)
            added.append((key[0], key[1], seq + 1, y, new_y, d))
            nxt[key] = (seq + 1, new_y)
        for key, p in today.items():
            if key not in state:
                added.append((key[0], key[1], 0, 0.0, p, d))
                nxt[key] = (0, p)
        state = nxt
    return added


def _fit(pairs):
    n = len(pairs)
    xs = [p[0] for p in pairs]
    ys = [p[1] for p in pairs]
    mx, my = sum(xs) / n, sum(ys) / n
    if min(xs) == max(xs) or min(ys) == max(ys):
        return 0.0, my
    sx = math.sqrt(sum((x - mx) ** 2 for x in xs) / n)
    sy = math.sqrt(sum((y - my) ** 2 for y in ys) / n)
    cov = sum((x - mx) * (y - my) for x, y in pairs) / n
    z = cov / sx
    slope = math.copysign(max(abs(z) - 0.24, 0.0), z) / (sx * (1 + 0.06 / sy))
    return slope, my - slope * mx


def test_roll_history_through_live_matches_step_by_step(spark, sf0001):
    hist, live = _inputs(sf0001)
    want = sorted(brute_roll(hist, live))
    cols, got = spark_rows(history.roll_history_through_live(spark, sf0001))
    assert cols == HIST_COLS
    got_keyed = sorted((r[0], r[1], r[2], r[3], r[4], r[5]) for r in got)
    want_keyed = sorted((r[0], r[1], r[2], r[3], r[4], r[5]) for r in want)
    assert same_rows(got_keyed, want_keyed)


def test_roll_history_is_the_first_step(spark, sf0001):
    hist, live = _inputs(sf0001)
    first = min(r[-1] for r in live)
    want = sorted((r[0], r[1], r[2], r[3], r[4], r[5])
                  for r in brute_roll(hist, [r for r in live if r[-1] == first]))
    _, got = spark_rows(history.roll_history(spark, sf0001))
    assert same_rows(sorted(got), want)


def test_history_invariants_hold_after_rolling(spark, sf0001):
    rows = history.history_invariants(spark, sf0001).collect()
    assert rows, "no series"
    assert all(r.seq_gaps == 0 and r.roll_breaks == 0 for r in rows)


def test_walk_forward_matches_refits(spark, sf0001):
    hist, live = _inputs(sf0001)
    rolled = brute_roll(hist, live)
    training = defaultdict(list)
    for sid, fuel, seq, x, y, d in hist:
        training[(sid, fuel)].append((None, x, y))
    for sid, fuel, seq, x, y, d in rolled:
        training[(sid, fuel)].append((d, x, y))
    want = []
    for h, part, line_no, sid, fuel, price, d in live:
        pairs = [(x, y) for dd, x, y in training[(sid, fuel)] if dd is None or dd < d]
        pred = None
        if pairs and price is not None:
            slope, icpt = _fit(pairs)
            pred = icpt + slope * price
        want.append((h, line_no, d, sid, fuel, price, pred))
    _, got = spark_rows(forecast.walk_forward_forecasts(spark, sf0001))
    assert same_rows(sorted(got, key=str), sorted(want, key=str), tol=1e-6)


def test_roll_forward_hand_sized(spark):
    """Two series in the history, one new series, one date without a price."""
    import datetime as dt
    d = dt.date
    hist = spark.createDataFrame(
        [(1, 0, 0, 1.80, 1.82, d(2024, 1, 2)), (1, 0, 1, 1.82, 1.84, d(2024, 1, 4)),
         (1, 1, 0, 1.70, -1.0, d(2024, 1, 2))],
        "station_id bigint, fuel int, seq int, x double, y double, snapshot_date date")
    prices = spark.createDataFrame(
        [(d(2024, 1, 5), 1, 0, 1.86), (d(2024, 1, 5), 2, 0, 1.88), (d(2024, 1, 6), 2, 0, 1.90)],
        "snapshot_date date, station_id bigint, fuel int, price double")
    dates = spark.createDataFrame([(d(2024, 1, 5),), (d(2024, 1, 6),), (None,)], "snapshot_date date")
    got = sorted(tuple(r) for r in ops.roll_forward(hist, prices, dates).collect())
    assert got == sorted([
        (1, 0, 2, 1.84, 1.86, d(2024, 1, 5)), (1, 0, 3, 1.86, 0.0, d(2024, 1, 6)),
        (1, 1, 1, -1.0, 0.0, d(2024, 1, 5)), (1, 1, 2, 0.0, 0.0, d(2024, 1, 6)),
        (2, 0, 0, 0.0, 1.88, d(2024, 1, 5)), (2, 0, 1, 1.88, 1.90, d(2024, 1, 6)),
    ])


def test_first_archive_price_goes_by_file_then_line_without_sorting(spark):
    """Two files a day, in an order that neither line numbers nor input order give away."""
    import datetime as dt
    day, a, b = dt.date(2024, 1, 1), "prezzi_2024-01-01_shard000.csv", "prezzi_2024-01-01_shard001.csv"
    rows = spark.createDataFrame(
        [(day, b, 2, 1, 0, 1.5), (day, a, 9, 1, 0, 1.7), (day, a, 8, 1, 0, 1.6), (day, a, 3, 1, 0, None), (day, b, 4, 2, 0, 1.8)],
        "snapshot_date date, file_name string, line_no int, station_id bigint, fuel int, price double")
    first = ops.daily_first_prices(rows, ops.number_files(rows))
    assert sorted(tuple(r) for r in first.collect()) == [(day, 1, 0, 1.6, 3), (day, 2, 0, 1.8, 1)]
    assert "SortAggregate" not in first._jdf.queryExecution().executedPlan().toString()


def test_invariants_count_each_seq_once_and_keep_one_copy_of_the_rows(spark):
    """A repeated seq, a missing one, and a rolled row that does not carry on."""
    schema = "station_id bigint, fuel int, seq int, x double, y double"
    boot = spark.createDataFrame([(1, 0, 0, 1.0, 1.1), (1, 0, 1, 1.1, 1.2), (1, 0, 1, 1.1, 1.2), (2, 0, 0, 1.5, 1.6)], schema)
    rolled = spark.createDataFrame([(1, 0, 3, 1.2, 1.3), (1, 0, 4, 9.9, 1.4), (2, 0, 1, 1.6, 1.7)], schema)
    found = ops.history_invariants(boot, rolled)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 0, 5, 1, 1), (2, 0, 2, 0, 0)]
    assert "distinct" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_daily_stats_do_not_sort_the_archive(spark, sf0001):
    assert "SortAggregate" not in archive.daily_price_stats(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def test_price_changes_do_not_sort_the_archive_by_file(spark, sf0001):
    assert "SortAggregate" not in archive.price_change_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def _two_fuel_days(spark):
    """Station 1 sells both fuels; on the second day its diesel line has no price."""
    import datetime as dt
    one, two, three = (dt.date(2024, 1, n) for n in (1, 2, 3))
    lines = [(one, 2, 1, 0, 1.8), (one, 3, 1, 1, 1.7), (one, 4, 1, 1, 1.6), (two, 2, 1, 0, 1.8), (two, 3, 1, 1, None),
             (three, 2, 1, 0, 1.8), (three, 3, 1, 1, 1.5), (three, 4, 2, 1, 1.9)]
    rows = spark.createDataFrame(
        [(day, f"prezzi_{day}_shard000.csv", *rest) for day, *rest in lines],
        "snapshot_date date, file_name string, line_no int, station_id bigint, fuel int, price double")
    return (one, two, three), ops.daily_first_prices(rows, ops.number_files(rows))


def _keys_held_per_fuel(frame) -> list[str]:
    """Grouping keys of aggregations that hold a row for each fuel of each station."""
    keys = re.findall(r"Aggregate \[([^\]]*)\]", frame._jdf.queryExecution().optimizedPlan().toString())
    assert any("station_id" in k for k in keys)
    return [k for k in keys if "station_id" in k and "fuel" in k]


def test_daily_stats_hold_one_row_for_both_fuels_of_a_station(spark):
    (one, two, three), first = _two_fuel_days(spark)
    assert sorted(tuple(r) for r in first.collect()) == [
        (one, 1, 0, 1.8, 1), (one, 1, 1, 1.7, 2), (two, 1, 0, 1.8, 1), (three, 1, 0, 1.8, 1), (three, 1, 1, 1.5, 1), (three, 2, 1, 1.9, 1)]
    stats = ops.daily_price_stats(first)
    assert sorted(tuple(r)[:5] for r in stats.collect()) == [
        (one, 0, 1, 1.8, 1.8), (one, 1, 1, 1.7, 1.7), (two, 0, 1, 1.8, 1.8), (three, 0, 1, 1.8, 1.8), (three, 1, 2, 1.5, 1.9)]
    assert _keys_held_per_fuel(stats) == []


def test_price_changes_hold_one_row_for_both_fuels_of_a_station(spark):
    (one, _, three), first = _two_fuel_days(spark)
    changes = ops.price_changes(first)
    assert [(r.station_id, r.fuel, r.snapshot_date, r.prev_date, r.prev_price, r.price, r.days_between) for r in changes.collect()] == [
        (1, 1, three, one, 1.7, 1.5, 2)]
    assert _keys_held_per_fuel(changes) == []


def test_price_changes_look_up_stations_after_reducing_the_prices(spark, sf0001):
    """A registry too large to broadcast then sorts one row per station and day, not every price row."""
    plan = archive.price_change_report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    lookup = next(i for i, line in enumerate(plan) if re.search(r"Join Inner, \(station_id#\d+L? = station_id#\d+L?\)", line))
    reduction = next(i for i, line in enumerate(plan) if re.search(r"Aggregate \[station_id#\d+L?, snapshot_date#", line))
    assert lookup < reduction


def test_first_prices_keep_registered_stations_only(spark):
    """Station 2 is not registered; station 3 is listed twice, so each of its rows counts twice."""
    import datetime as dt
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame(
        [(day, "prezzi_2024-01-01_shard000.csv", line, station, fuel, price) for line, station, fuel, price in
         [(2, 1, 0, 1.8), (3, 1, 0, 1.7), (4, 2, 0, 1.6), (5, 3, 1, 1.5), (6, None, 1, 1.4)]],
        "snapshot_date date, file_name string, line_no int, station_id bigint, fuel int, price double")
    stations = spark.createDataFrame([(1,), (3,), (3,), (None,)], "station_id bigint")
    first = ops.daily_first_prices(rows, ops.number_files(rows), stations)
    assert sorted(tuple(r) for r in first.collect()) == [(day, 1, 0, 1.8, 2), (day, 3, 1, 1.5, 2)]
