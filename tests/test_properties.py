"""Property tests: the history rule on random archives, independent of partitioning.

Archives are generated (made up for the tests) with missing days, repeated and
null prices, unknown stations and fuel names that differ only in case.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fuelcast.operators.history import build_history, with_successor
from fuelcast.operators.models import fit_series_models

DAY0 = dt.date(2024, 1, 1)
FUELS = ["Benzina", "Gasolio", "GPL", "benzina"]
REGISTERED = [1, 2, 3, 4]

row = st.tuples(
    st.integers(0, 2),                                   # file index of the day
    st.sampled_from(REGISTERED + [9]),                   # station (9 is unknown)
    st.sampled_from(FUELS),
    st.one_of(st.none(), st.sampled_from([1.7, 1.8, 1.9, 2.0])),
    st.sampled_from([0, 1, 1, 1]),                       # mostly self-service
)
archive = st.dictionaries(st.integers(0, 9), st.lists(row, max_size=8), min_size=1, max_size=6)


def brute_history(days):
    calendar = sorted(DAY0 + dt.timedelta(d) for d in days)
    nxt = dict(zip(calendar, calendar[1:]))
    present, first = set(), {}
    for d, rows in days.items():
        date = DAY0 + dt.timedelta(d)
        for line_no, (shard, sid, fuel, price, self_) in enumerate(rows):
            if self_ != 1 or fuel not in ("Benzina", "Gasolio") or sid not in REGISTERED:
                continue
            present.add((sid, date))
            code = 0 if fuel == "Benzina" else 1
            order = (f"prezzi_{date}_shard{shard:03d}.csv", line_no)
            key = (sid, code, date)
            if price is not None and (key not in first or order < first[key][0]):
                first[key] = (order, price)
    out = []
    for sid in REGISTERED:
        seq = 0
        for d1 in calendar:
            d2 = nxt.get(d1)
            if d2 is None or (sid, d1) not in present or (sid, d2) not in present:
                continue
            for code in (0, 1):
                x = first.get((sid, code, d1), (None, -1.0))[1]
                y = first.get((sid, code, d2), (None, -1.0))[1]
                out.append((sid, code, seq, x, y, d2))
            seq += 1
    return sorted(out)


def _frames(spark, days):
    rows = []
    for d, items in days.items():
        date = DAY0 + dt.timedelta(d)
        for line_no, (shard, sid, fuel, price, self_) in enumerate(items):
            rows.append((date, f"prezzi_{date}_shard{shard:03d}.csv", line_no, sid, fuel, price, self_))
    archive_rows = spark.createDataFrame(
        rows, "snapshot_date date, file_name string, line_no int, station_id bigint, fuel_name string, "
              "price double, is_self int")
    stations = spark.createDataFrame([(s,) for s in REGISTERED], "station_id bigint")
    calendar = with_successor(spark.createDataFrame([(DAY0 + dt.timedelta(d),) for d in days],
                                                    "snapshot_date date"))
    return archive_rows, stations, calendar


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=archive)
def test_history_matches_rule(spark, days):
    archive_rows, stations, calendar = _frames(spark, days)
    got = sorted(tuple(r) for r in build_history(archive_rows, stations, calendar).collect())
    assert got == brute_history(days)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=archive)
def test_results_do_not_depend_on_partitioning(spark, days):
    archive_rows, stations, calendar = _frames(spark, days)
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            hist = build_history(archive_rows.repartition(int(parts)), stations, calendar)
            results.append((sorted(tuple(r) for r in hist.collect()),
                            sorted(tuple(r) for r in fit_series_models(hist).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    hist_a, models_a = results[0]
    hist_b, models_b = results[1]
    assert hist_a == hist_b
    assert len(models_a) == len(models_b)
    for a, b in zip(models_a, models_b):
        assert a[:3] == b[:3]
        assert abs(a[3] - b[3]) < 1e-9 and abs(a[4] - b[4]) < 1e-9


tails = st.dictionaries(st.tuples(st.integers(1, 4), st.integers(0, 1)),
                        st.tuples(st.integers(0, 5), st.sampled_from([-1.0, 1.7, 1.8])), max_size=6)
day_prices = st.dictionaries(st.tuples(st.integers(0, 4), st.integers(1, 5), st.integers(0, 1)),
                             st.sampled_from([1.75, 1.85, 1.95]), max_size=12)
live_days = st.sets(st.integers(0, 4), min_size=1, max_size=5)


def brute_roll(tail, prices, days):
    state = dict(tail)
    out = []
    for d in sorted(days):
        date = DAY0 + dt.timedelta(d)
        today = {(s, f): p for (dd, s, f), p in prices.items() if dd == d}
        nxt = {}
        for key, (seq, y) in state.items():
            new_y = today.get(key, 0.0)
            out.append((key[0], key[1], seq + 1, y, new_y, date))
            nxt[key] = (seq + 1, new_y)
        for key, p in today.items():
            if key not in state:
                out.append((key[0], key[1], 0, 0.0, p, date))
                nxt[key] = (0, p)
        state = nxt
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tail=tails, prices=day_prices, days=live_days)
def test_roll_forward_matches_step_by_step(spark, tail, prices, days):
    from fuelcast.operators.history import roll_forward_from_tail

    prices = {k: v for k, v in prices.items() if k[0] in days}
    tail_df = spark.createDataFrame([(s, f, seq, y) for (s, f), (seq, y) in tail.items()],
                                    "station_id bigint, fuel int, seq int, y double")
    price_df = spark.createDataFrame(
        [(DAY0 + dt.timedelta(d), s, f, p) for (d, s, f), p in prices.items()],
        "snapshot_date date, station_id bigint, fuel int, price double")
    date_df = spark.createDataFrame([(DAY0 + dt.timedelta(d),) for d in days], "snapshot_date date")
    got = sorted(tuple(r) for r in roll_forward_from_tail(tail_df, price_df, date_df).collect())
    assert got == brute_roll(tail, prices, days)


field = st.one_of(
    st.integers(-5, 20000).map(str), st.sampled_from(["1.859", "1,859", "n.d.", "IT10032", "", "Benzina",
                                                      " Gasolio", "01/04/2024 07:05:09", "1e3", "0",
                                                      "NaN", "Infinity", "1.8d", "0x1p3"]))
price_line = st.lists(field, min_size=1, max_size=7).map(";".join)


def _int(text):
    try:
        return int(text.strip()) if text.strip() and text.strip().lstrip("+-").isdigit() else None
    except ValueError:
        return None


def _float(text):
    t = text.strip()
    if not t or t.lower() in ("nan", "inf", "infinity", "-inf", "+inf", "-infinity", "+infinity"):
        return None
    try:
        return float(t)
    except ValueError:
        return None


def python_parse(line):
    parts = line.split(";")
    def get(i):
        return parts[i] if i < len(parts) else None
    sid = _int(get(0)) if get(0) is not None else None
    price = _float(get(2)) if get(2) is not None else None
    is_self = _int(get(3)) if get(3) is not None else None
    if is_self is not None and not -2**31 <= is_self < 2**31:
        is_self = None
    corrupt = (len(parts) != 5 or (get(0) is not None and sid is None)
               or (get(2) is not None and price is None) or (get(3) is not None and is_self is None))
    return (sid, get(1), price, is_self, get(4), corrupt)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(price_line, min_size=1, max_size=40))
def test_price_line_parser_matches_rule(spark, lines):
    from fuelcast.functions.parsing import parse_price_line

    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = [tuple(r)[1:] for r in df.select("i", parse_price_line("line").alias("p"))
           .select("i", "p.*").orderBy("i").collect()]
    assert got == [python_parse(s) for s in lines]
