"""Price periods, silences and price levels against plain computations."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from fuelcast.operators import periods, regimes
from fuelcast.session import run_folder
from fuelcast.streaming import silence

DAY = dt.date(2024, 4, 1)
PRICES = "snapshot_date date, station_id long, fuel int, price double"


def plain_periods(prices, calendar):
    out = set()
    for series in {k[1:] for k in prices}:
        run = None
        for day in [*sorted(calendar), None]:
            price = prices.get((day, *series))
            if run and price != run[2]:
                out.add((*series, *run))
                run = None
            if price is not None:
                run = (run[0], day, price, run[3] + 1) if run else (day, day, price, 1)
    return out


@pytest.mark.parametrize("order", ["in order", "backwards", "mixed"])
def test_days_in_any_order_give_the_same_periods(spark, order):
    pick = random.Random(4)
    calendar = [DAY + dt.timedelta(days=k) for k in (0, 1, 2, 4, 5, 7, 8, 9)]
    prices = {(d, i, 0): pick.choice([0.0, 1.5, 1.6]) for d in calendar for i in range(12) if pick.random() < 0.8}
    parts = [calendar[:3], calendar[3:4], calendar[4:]]
    if order == "backwards":
        parts = parts[::-1]
    if order == "mixed":
        parts = [calendar[::3], calendar[1::3], calendar[2::3], calendar[::3]]
    path = run_folder(spark, "periods")
    for part in parts:
        rows = spark.createDataFrame([(*k, v) for k, v in prices.items() if k[0] in part], PRICES)
        periods.keep_days(spark, path, rows, rows.sparkSession.createDataFrame([(d,) for d in part], "snapshot_date date"))
    kept = periods.read_periods(spark, path)
    found = kept.collect()
    assert set(map(tuple, found)) == plain_periods(prices, calendar) and len(found) == len(set(found))
    for day in calendar:
        assert sorted(map(tuple, periods.prices_on(kept, day).collect())) == sorted((i, f, p) for (d, i, f), p in prices.items() if d == day)


def test_periods_come_out_of_the_sorted_rows(spark):
    """The rows that are sorted to find runs of equal prices are not held again to sum the runs up."""
    days = [DAY + dt.timedelta(days=k) for k in range(4)]
    prices = spark.createDataFrame([(d, 1, 0, p) for d, p in zip(days, (1.5, 1.5, 1.6, 1.6))], PRICES)
    calendar = spark.createDataFrame([(d,) for d in days], "snapshot_date date")
    found = periods.add_days(spark.createDataFrame([], periods.PERIOD_SCHEMA), calendar.limit(0), prices, calendar)
    assert sorted(map(tuple, found.collect())) == [(1, 0, days[0], days[1], 1.5, 2), (1, 0, days[2], days[3], 1.6, 2)]
    assert "Aggregate [station_id" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_no_periods(spark):
    assert periods.read_periods(spark, run_folder(spark, "none")).count() == 0


def plain_division(prices, penalty):
    """The cheapest division among all of them."""
    best = None
    for n in range(len(prices)):
        for cuts in itertools.combinations(range(1, len(prices)), n):
            starts = (0, *cuts)
            cost = sum(sum(abs(p - sorted(own)[len(own) // 2]) for p in own) + penalty
                       for own in (prices[a:b] for a, b in zip(starts, [*cuts, len(prices)])))
            best = min(best, (cost, n, starts)) if best else (cost, n, starts)
    return list(best[2])


def test_divisions_equal_enumeration():
    pick = random.Random(8)
    for _ in range(150):
        level, prices = 10, []
        for _ in range(pick.randrange(1, 10)):
            level += pick.choice([0, 0, 0, 5, -5])
            prices.append(level + pick.choice([0, 0, 1, -1]))
        penalty = pick.choice([0, 1, 3, 6])
        assert regimes.best_starts(prices, penalty) == plain_division(prices, penalty)


def test_price_levels_of_a_series(spark):
    days = [DAY + dt.timedelta(days=k) for k in range(9)]
    prices = [1.8, 1.801, 1.8, 18.0, 1.9, 1.902, 1.9, 1.9, 1.901]
    rows = [(d, 1, 0, p) for d, p in zip(days, prices)] + [(d, i, 0, 1.85) for d in days for i in (2, 3)]
    found = regimes.price_regimes(spark.createDataFrame(rows, PRICES), "0.1").where("station_id = 1").collect()
    assert [tuple(r)[2:] for r in found] == [(days[0], days[2], 3, 1.8, None), (days[4], days[8], 5, 1.9, 0.1)]
    assert regimes.divide(days[:2], [1800, 1801], Decimal("0.0005"))[1]["change"] == 0.001
    assert len(regimes.divide(days[:2], [1800, 1801], Decimal("0.0015"))) == 1


def _message(spark, rows):
    """Made-up feed messages: arrival hour, snapshot day, hash and listed stations."""
    def value(day, digest, ids):
        lines = "".join(f"{i};Benzina;1.8;1;x\\n" for i in ids)
        return (f'{{"hash": "{digest}", "@timestamp": "2024-05-01T00:00:00Z", "event": {{"original": '
                f'"Estrazione del {DAY + dt.timedelta(days=day)}\\nheader\\n{lines}"}}}}').encode()

    table = [(None, value(day, digest, ids), "prices", 0, n, dt.datetime(2024, 5, 1) + dt.timedelta(hours=n), 0)
             for n, (day, digest, ids) in enumerate(rows)]
    return spark.createDataFrame(table, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                                        "timestampType int")


def test_a_late_snapshot_takes_back_an_alert(spark):
    root = run_folder(spark, "silence")
    stations = spark.createDataFrame([(1,), (2,), (3,)], "station_id long")

    def found():
        presence = silence.run_presence(spark, f"{root}/feed", f"{root}/table", f"{root}/checkpoint")
        return sorted(tuple(r) for r in silence.silences(presence, stations).collect())

    def day(k):
        return DAY + dt.timedelta(days=k)

    # No snapshot on day 1: that is no silence. Station 9 isn't registered.
    first = [(0, "a", [1, 2, 9]), (2, "b", [1]), (3, "c", [1]), (4, "d", [1, 2])]
    _message(spark, first).write.parquet(f"{root}/feed")
    assert found() == [(2, day(0), day(3), day(4), 2)]
    # A second extract of day 2 has station 2 after all, and a repeated one changes nothing; two more days without it follow.
    more = [(2, "e", [2]), (0, "a", [1, 2, 9]), (5, "f", [1]), (6, "g", [1, 3])]
    _message(spark, more).write.mode("append").parquet(f"{root}/feed")
    assert found() == [(2, day(4), day(6), None, 2)]
