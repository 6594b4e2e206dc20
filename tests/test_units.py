"""Hand-sized cases for parsing, fingerprints, tiles, pairing and the regression.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from fuelcast.functions.columns import banner_date, hmac_sha256_hex, sha256_hex, tile_x, tile_y
from fuelcast.functions.parsing import parse_price_line
from fuelcast.operators.history import build_history, with_successor
from fuelcast.operators.models import fit_series_models
from fuelcast.operators.parse import snapshot_lines, strip_preamble
from fuelcast.sources.archive import read_price_archive, strip_banner
from fuelcast.sources.envelopes import broken_envelopes, decode_envelope_stream

D = dt.date


def test_parse_price_line_examples(spark):
    lines = ["1;A;1.8;1;t", "2;A;x;1;t", "3;A;1.7;1", "4;A;1.6;1;t;extra", "a;b;c;d;e",
             "5;Benzina;1,859;1;t", "6;Benzina;n.d.;1;t", "IT7;Gasolio;1.9;1;t"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [tuple(r) for r in df.select(parse_price_line("line").alias("p")).select("p.*").collect()]
    assert got == [
        (1, "A", 1.8, 1, "t", False),
        (2, "A", None, 1, "t", True),
        (3, "A", 1.7, 1, None, True),
        (4, "A", 1.6, 1, "t", True),
        (None, "b", None, None, "e", True),
        (5, "Benzina", None, 1, "t", True),
        (6, "Benzina", None, 1, "t", True),
        (None, "Gasolio", 1.9, 1, "t", True),
    ]


def test_fingerprints_match_python(spark):
    bodies = ["Estrazione del 2024-04-01\nidImpianto;x\n1;Benzina;1.9;1;t\n", "", "àè\r\n"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    for key in ["price-feed-key", "k" * 100]:
        got = [tuple(r) for r in df.select(sha256_hex("body"), hmac_sha256_hex("body", key)).collect()]
        want = [(hashlib.sha256(b.encode()).hexdigest(),
                 hmac.new(key.encode(), b.encode(), hashlib.sha256).hexdigest()) for b in bodies]
        assert got == want


def test_tile_example_and_nulls(spark):
    df = spark.createDataFrame([(15.07764, 37.52748), (None, 37.5), (0.0, 0.0), (10.0, 86.0)],
                               "lon double, lat double")
    got = [tuple(r) for r in df.select(tile_x("lon", "lat", 11), tile_y("lon", "lat", 11)).collect()]
    assert got == [(1109, 793), (None, None), (1024, 1024), (None, None)]


def test_banner_date(spark):
    df = spark.createDataFrame([("Estrazione del 2024-04-07\nx",), ("Estrazione del 2024-04-07\r\nx",),
                                ("Estrazione del 2024-02-30\n",), ("estrazione del 2024-04-07\n",),
                                ("Estrazione del 2024-04-07 extra\n",), (None,)], "body string")
    got = [r[0] for r in df.select(banner_date("body")).collect()]
    assert got == [D(2024, 4, 7), D(2024, 4, 7), None, None, None, None]


def _archive(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, station_id bigint, fuel_name string, "
                                       "price double, is_self int, reported_at string, bad_line string")


def test_banner_header_and_overlong_lines(spark):
    f1, f2 = "prezzi_2024-01-01_shard000.csv", "prezzi_2024-01-02_shard000.csv"
    lines = _archive(spark, [
        (f1, 0, None, None, None, None, None, "Estrazione del 2024-01-01"),
        (f1, 1, None, "descCarburante", None, None, "dtComu", "idImpianto;descCarburante;prezzo;isSelf;dtComu"),
        (f1, 2, 1, "Benzina", 1.8, 1, "t", None),
        (f1, 3, 1, "Benzina", 1.9, 1, "t", "1;Benzina;1.9;1;t;SELF"),
        (f1, 4, 2, "Benzina", None, 1, "t", "2;Benzina;n.d.;1;t"),
        (f1, 5, None, None, None, None, None, None),
        (f2, 0, None, "descCarburante", None, None, "dtComu", "idImpianto;descCarburante;prezzo;isSelf;dtComu"),
        (f2, 1, 1, "Benzina", 1.82, 1, "t", None),
    ])
    got = sorted((r.file_name, r.line_no) for r in read_price_archive(lines).collect())
    assert got == [(f1, 2), (f1, 4), (f2, 1)]
    banners = sorted(tuple(r) for r in strip_banner(lines).collect())
    assert banners == [(f1, True, 2), (f2, False, 1)]


def test_pairs_bridge_missing_files_but_not_absent_stations(spark):
    """Stations 1, 2 and 3; no file for 3 January; station 2 skips 2 January."""
    rows = []
    day = {D(2024, 1, 1): "prezzi_2024-01-01_s.csv", D(2024, 1, 2): "prezzi_2024-01-02_s.csv",
           D(2024, 1, 4): "prezzi_2024-01-04_s.csv"}
    data = {
        D(2024, 1, 1): [(1, "Benzina", 1.80, 1), (1, "Benzina", 1.95, 0), (1, "Gasolio", 1.70, 1),
                        (2, "Benzina", 1.85, 1), (3, "Benzina", 2.00, 1), (9, "Benzina", 1.60, 1)],
        D(2024, 1, 2): [(1, "Benzina", 1.82, 1), (1, "Benzina", 1.83, 1), (1, "Gasolio", 1.71, 1),
                        (3, "Benzina", 2.01, 1)],
        D(2024, 1, 4): [(1, "Benzina", 1.84, 1), (2, "Benzina", 1.87, 1), (3, "Benzina", 2.02, 1)],
    }
    for d_, items in data.items():
        for i, (sid, fuel, price, self_) in enumerate(items):
            rows.append((day[d_], i + 2, sid, fuel, price, self_, "t", None))
    lines = _archive(spark, rows)
    stations = spark.createDataFrame([(1,), (2,), (3,), (4,)], "station_id bigint")
    cal = with_successor(spark.createDataFrame([(d_,) for d_ in day], "snapshot_date date"))
    archive_rows = lines.withColumn("snapshot_date", F.to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1)))
    got = sorted(tuple(r) for r in build_history(archive_rows, stations, cal).collect())
    assert got == sorted([
        (1, 0, 0, 1.80, 1.82, D(2024, 1, 2)), (1, 1, 0, 1.70, 1.71, D(2024, 1, 2)),
        (1, 0, 1, 1.82, 1.84, D(2024, 1, 4)), (1, 1, 1, 1.71, -1.0, D(2024, 1, 4)),
        (3, 0, 0, 2.00, 2.01, D(2024, 1, 2)), (3, 1, 0, -1.0, -1.0, D(2024, 1, 2)),
        (3, 0, 1, 2.01, 2.02, D(2024, 1, 4)), (3, 1, 1, -1.0, -1.0, D(2024, 1, 4)),
    ])


def _series(values):
    return [(a, b) for a, b in zip(values, values[1:])]


REGRESSION_CASES = [
    (_series([1.80, 1.82, 1.81, 1.85, 1.86, 1.88]), 0.0, 1.844),
    (_series([1.80, 1.82, -1, -1, -1, 1.85, 1.86, 1.88]), 0.241327094, 0.480721955),
    (_series([1, 2, 3, 4, 5, 6]), 0.796501669, 1.610494994),
    ([(1, 9), (2, 7), (3, 4), (4, 2)], -2.137702116, 10.844255290),
    ([(1, 2), (2, 2), (3, 2)], 0.0, 2.0),
    ([(2, 1), (2, 2), (2, 4)], 0.0, 2.333333333),
    ([(1.8, 1.9)], 0.0, 1.9),
]


@pytest.mark.parametrize("pairs,slope,intercept", REGRESSION_CASES)
def test_closed_form_regression(spark, pairs, slope, intercept):
    hist = spark.createDataFrame([(1, 0, float(x), float(y)) for x, y in pairs],
                                 "station_id bigint, fuel int, x double, y double")
    row = fit_series_models(hist).collect()[0]
    assert row.n_pairs == len(pairs)
    assert row.slope == pytest.approx(slope, abs=1e-8)
    assert row.intercept == pytest.approx(intercept, abs=1e-8)


def test_closed_form_matches_mllib(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    for pairs, _, _ in REGRESSION_CASES[:4]:
        df = spark.createDataFrame([(1, 0, float(x), float(y)) for x, y in pairs],
                                   "station_id bigint, fuel int, x double, y double")
        lr = LinearRegression(featuresCol="f", labelCol="y", maxIter=100, regParam=0.3,
                              elasticNetParam=0.8)
        model = lr.fit(VectorAssembler(inputCols=["x"], outputCol="f").transform(df))
        row = fit_series_models(df).collect()[0]
        assert row.slope == pytest.approx(model.coefficients[0], abs=1e-6)
        assert row.intercept == pytest.approx(model.intercept, abs=1e-6)


def test_ignore_missing_single_pair(spark):
    hist = spark.createDataFrame([(1, 1, 1.70, 1.71), (1, 1, 1.71, -1.0), (1, 1, 0.0, 1.72)],
                                 "station_id bigint, fuel int, x double, y double")
    row = fit_series_models(hist, ignore_missing=True).collect()[0]
    assert (row.n_pairs, row.slope, row.intercept) == (1, 0.0, 1.71)


def _messages(spark, values):
    return spark.createDataFrame(
        [(None, v, "prices", 0, i, dt.datetime(2024, 4, 1, 11, i), 0) for i, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int")


def test_decode_and_broken_envelopes(spark):
    good = (b'{"@timestamp": "2024-04-02T11:00:07.000Z", "hash": "h1", '
            b'"event": {"original": "Estrazione del 2024-04-01\\nheader\\n1;Benzina;1.9;1;t\\n"}}')
    no_banner = b'{"@timestamp": "2024-04-02T23:30:00.000Z", "hash": "h2", "event": {"original": "x"}}'
    msgs = _messages(spark, [good, no_banner, None, b'{"hash": "h3", "event": {"orig',
                             b'{"hash": 5, "event": {"original": "x"}}', b'\xff\xfe', b'[1, 2]'])
    decoded = sorted((r.offset, r.hash, r.snapshot_date) for r in decode_envelope_stream(msgs).collect())
    assert decoded == [(0, "h1", D(2024, 4, 1)), (1, "h2", D(2024, 4, 2))]
    broken = sorted((r.offset, r.reason) for r in broken_envelopes(msgs).collect())
    assert broken == [(2, "null_value"), (3, "bad_json"), (4, "missing_field"), (5, "bad_json"),
                      (6, "missing_field")]


def test_preamble_and_lines(spark):
    df = spark.createDataFrame([(0, 0, "h", "b\nh\n1;a\r\n\n2;b\n"), (0, 1, "k", "only\n")],
                               "partition int, offset bigint, hash string, body string")
    rest = sorted(tuple(r) for r in strip_preamble(df).collect())
    assert rest == [(0, 0, "h", "1;a\r\n\n2;b\n"), (0, 1, "k", None)]
    lines = sorted((r.hash, r.line_no, r.line) for r in snapshot_lines(df.select("hash", "body")).collect())
    assert lines == [("h", 2, "1;a"), ("h", 3, ""), ("h", 4, "2;b"), ("h", 5, "")]


def _envelope(hash_, banner_date, at):
    body = f"Estrazione del {banner_date}\\nheader\\n1;Benzina;1.9;1;t\\n"
    return (f'{{"@timestamp": "{at}", "hash": "{hash_}", "event": {{"original": "{body}"}}}}').encode()


def test_first_arrival_and_late_snapshots_across_partitions(spark):
    from fuelcast.operators.quality import late_snapshots
    from fuelcast.sources.envelopes import first_arrivals

    t = dt.datetime
    rows = [  # made-up feed: two partitions; hash "b" arrives first on partition 1
        (0, 0, t(2024, 4, 1, 11), _envelope("a", "2024-04-01", "2024-04-01T11:00:00.000Z")),
        (0, 1, t(2024, 4, 2, 11), _envelope("b", "2024-04-02", "2024-04-02T11:00:00.000Z")),
        (1, 0, t(2024, 4, 2, 10), _envelope("b", "2024-04-02", "2024-04-02T10:00:00.000Z")),
        (1, 1, t(2024, 4, 2, 12), _envelope("c", "2024-04-01", "2024-04-02T12:00:00.000Z")),
        (0, 2, t(2024, 4, 2, 12), _envelope("a", "2024-04-01", "2024-04-02T12:00:00.000Z")),
    ]
    msgs = spark.createDataFrame(
        [(None, v, "prices", p, o, ts, 0) for p, o, ts, v in rows],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int")
    decoded = decode_envelope_stream(msgs)
    firsts = sorted((r.hash, r.partition, r.offset) for r in first_arrivals(decoded).collect())
    assert firsts == [("a", 0, 0), ("b", 1, 0), ("c", 1, 1)]
    late = sorted((r.partition, r.offset, r.newest_before) for r in late_snapshots(decoded).collect())
    assert late == [(0, 2, D(2024, 4, 2)), (1, 1, D(2024, 4, 2))]


@pytest.mark.parametrize("ids", [[1, 2, 2], [1, None]])
def test_registry_rejects_null_or_repeated_ids(spark, ids):
    from fuelcast.sources.registry import validate_registry

    stations = spark.createDataFrame([(i, "Stradale") for i in ids], "station_id bigint, station_type string")
    with pytest.raises(Exception, match="station registry"):
        validate_registry(stations).collect()


def test_parse_skip_drops_overlong_lines(spark):
    from fuelcast.operators.parse import parse_price_lines

    lines = spark.createDataFrame([("h", 2, "1;A;1.8;1;t"), ("h", 3, "4;A;1.6;1;t;extra"), ("h", 4, "")],
                                  "hash string, line_no int, line string")
    assert [r.line_no for r in parse_price_lines(lines).collect()] == [2, 3]
    assert [r.line_no for r in parse_price_lines(lines, on_bad="skip").collect()] == [2]


def test_series_grid(spark):
    from fuelcast.operators.history import series_grid

    stations = spark.createDataFrame([(1,), (2,)], "station_id bigint")
    assert sorted(tuple(r) for r in series_grid(stations).collect()) == [(1, 0), (1, 1), (2, 0), (2, 1)]
