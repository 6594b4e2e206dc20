"""The live job over a stream split into many micro-batches.

Every clean live row must be published exactly once; restarting on the same
checkpoint and replaying a batch id must leave the sinks unchanged; the
history must keep gap-free counters with each rolled x equal to the previous y.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fuelcast.operators.history import extend_history, history_invariants, history_tail, roll_history_through_live
from fuelcast.operators.models import fit_series_models
from fuelcast.plans.forecast import forecast_documents
from fuelcast.plans.inputs import inputs
from fuelcast.session import run_folder
from fuelcast.sinks.tables import read_forecasts, read_history
from fuelcast.streaming import live_job
from fuelcast.streaming.live_job import (
    LivePaths, ensure_bootstrap, process_snapshot_batch, read_line_rejects, refit_service, run_forecast_stream, write_bootstrap,
)


def _split_feed(spark, data_dir, parts=6):
    """Write the recorded feed as several files, in arrival order, for a file stream."""
    folder = run_folder(spark, "feed")
    (inputs(spark, data_dir).messages()
     .repartitionByRange(parts, "timestamp", "partition", "offset")
     .write.parquet(folder))
    return folder


def _land_in_arrival_order(spark, data_dir):
    """Land the recorded feed one day per file, written one after another, as a file source sees it."""
    folder = run_folder(spark, "feed-days")
    messages = inputs(spark, data_dir).messages().withColumn("_day", F.to_date("timestamp"))
    days = [r._day for r in messages.select("_day").distinct().orderBy("_day").collect()]
    for day in days:
        (messages.filter(F.col("_day") == day).drop("_day").coalesce(1)
         .write.mode("append").parquet(folder))
    return folder


def test_stream_publishes_each_row_once_and_survives_restart(spark, sf0001):
    src = inputs(spark, sf0001)
    feed = _split_feed(spark, sf0001)
    paths = LivePaths.under(run_folder(spark, "live"))
    write_bootstrap(spark, paths, src.history())

    def run():
        q = run_forecast_stream(spark, src.stations(), paths, feed, available_now=True,
                                source_options={"maxFilesPerTrigger": "1"})
        q.awaitTermination()

    run()
    docs = read_forecasts(spark, paths.forecasts)
    keys = docs.select("hash", "line_no")
    assert keys.count() == keys.distinct().count()
    want = forecast_documents(spark, sf0001).select("hash", "line_no")
    assert keys.exceptAll(want).count() == 0 and want.exceptAll(keys).count() == 0
    n_batches = spark.read.parquet(paths.forecasts).select("batch_id").distinct().count()
    assert n_batches > 1

    before_docs = docs.count()
    before_hist = read_history(spark, paths.history).count()
    run()
    assert read_forecasts(spark, paths.forecasts).count() == before_docs
    assert read_history(spark, paths.history).count() == before_hist

    last = spark.read.parquet(paths.forecasts).agg(F.max("batch_id")).first()[0]
    replay = spark.read.parquet(feed)
    process_snapshot_batch(spark, replay, last, src.stations(), paths)
    assert read_forecasts(spark, paths.forecasts).count() == before_docs
    assert read_history(spark, paths.history).count() == before_hist

    rejects = read_line_rejects(spark, paths).select("hash", "line_no")
    published = read_forecasts(spark, paths.forecasts).select("hash", "line_no")
    assert rejects.count() == rejects.distinct().count() > 0
    assert rejects.join(published, ["hash", "line_no"]).count() == 0

    boot = read_history(spark, paths.history, batch=-1)
    rolled = read_history(spark, paths.history).exceptAll(boot)
    bad = history_invariants(boot, rolled).filter(
        (F.col("seq_gaps") != 0) | (F.col("roll_breaks") != 0))
    assert bad.count() == 0


def test_bucket_counts_follow_the_live_sink(spark, sf0001):
    """Hourly counts maintained over the live job's sink, one file per trigger, equal a batch count."""
    from fuelcast.operators.dashboard import record_histogram
    from fuelcast.streaming.dashboard import run_bucket_counts

    src = inputs(spark, sf0001)
    feed = _land_in_arrival_order(spark, sf0001)
    paths = LivePaths.under(run_folder(spark, "live-histogram"))
    write_bootstrap(spark, paths, src.history())
    q = run_forecast_stream(spark, src.stations(), paths, feed, available_now=True,
                            source_options={"maxFilesPerTrigger": "1"})
    q.awaitTermination()
    root = run_folder(spark, "histogram")
    streamed = run_bucket_counts(spark, paths.forecasts, f"{root}/counts", f"{root}/checkpoint",
                                 max_files_per_trigger=1)
    docs = read_forecasts(spark, paths.forecasts)
    batch = record_histogram(docs).filter(F.col("n_docs").isNotNull())
    assert streamed.count() > 1
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_bucket_counts_after_a_replay_and_a_late_document(spark, sf0001):
    from fuelcast.sinks.tables import write_forecasts
    from fuelcast.streaming.dashboard import run_bucket_counts

    root = run_folder(spark, "histogram-replay")
    docs = forecast_documents(spark, sf0001).cache()
    late = docs.limit(1).withColumn("ts", F.lit("2024-01-02 03:04:05").cast("timestamp"))

    def counts():
        rows = run_bucket_counts(spark, f"{root}/sink", f"{root}/counts", f"{root}/checkpoint").collect()
        return len(rows), sum(r["n_docs"] for r in rows)

    write_forecasts(docs, f"{root}/sink", 0)
    buckets, total = counts()
    assert total == docs.count()
    write_forecasts(docs, f"{root}/sink", 0)
    assert counts() == (buckets, total)
    write_forecasts(late, f"{root}/sink", 1)
    assert counts() == (buckets + 1, total + 1)


def test_empty_batch_writes_nothing(spark, sf0001):
    from fuelcast.sinks.tables import table_exists

    src = inputs(spark, sf0001)
    paths = LivePaths.under(run_folder(spark, "live-empty"))
    write_bootstrap(spark, paths, src.history())
    empty = src.messages().limit(0)
    assert process_snapshot_batch(spark, empty, 0, src.stations(), paths) is False
    for table in (paths.forecasts, paths.snapshots, paths.quarantine, paths.lines, paths.finished, paths.models):
        assert not table_exists(spark, table)
    assert read_history(spark, paths.history).count() == read_history(spark, paths.history, batch=-1).count()


def test_history_does_not_depend_on_how_the_feed_is_split(spark, sf0001):
    """One batch per day's arrivals, a day's extracts apart, and a late day, against the batch job."""
    from fuelcast.plans.history import roll_history_through_live

    src = inputs(spark, sf0001)
    want = roll_history_through_live(spark, sf0001)
    for split in ("one file per trigger", "extracts apart"):
        paths = LivePaths.under(run_folder(spark, "live-split"))
        write_bootstrap(spark, paths, src.history())
        if split == "extracts apart":
            messages = src.messages().where("timestamp < '2024-04-04'")
            for batch, half in enumerate(("offset % 2 = 0", "offset % 2 = 1", "true")):
                process_snapshot_batch(spark, (src.messages() if half == "true" else messages).where(half), batch,
                                       src.stations(), paths)
        else:
            run_forecast_stream(spark, src.stations(), paths, _split_feed(spark, sf0001), available_now=True,
                                source_options={"maxFilesPerTrigger": "1"}).awaitTermination()
        got = read_history(spark, paths.history).exceptAll(read_history(spark, paths.history, batch=-1))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _contents(spark, paths):
    """History and documents, whatever the order of their rows."""
    return (Counter(map(tuple, read_history(spark, paths.history).collect())),
            Counter(map(str, read_forecasts(spark, paths.forecasts).collect())))


def test_replaying_any_batch_changes_nothing(spark, sf0001):
    src = inputs(spark, sf0001)
    paths = LivePaths.under(run_folder(spark, "live-replay"))
    write_bootstrap(spark, paths, src.history())
    batches = [src.messages().where(f"offset % 3 = {k}") for k in range(3)]
    for k, batch in enumerate(batches):
        process_snapshot_batch(spark, batch, k, src.stations(), paths)
    before = _contents(spark, paths)
    for k, batch in enumerate(batches):
        process_snapshot_batch(spark, batch, k, src.stations(), paths)
        assert _contents(spark, paths) == before


def test_a_batch_parses_its_lines_once(spark, sf0001, monkeypatch):
    src = inputs(spark, sf0001)
    paths = LivePaths.under(run_folder(spark, "live-once"))
    write_bootstrap(spark, paths, src.history())
    plans = []
    write = live_job.write_batch_partition

    def watched(df, path, *more):
        plans.append((path, df._jdf.queryExecution().optimizedPlan().toString()))
        write(df, path, *more)

    monkeypatch.setattr(live_job, "write_batch_partition", watched)
    process_snapshot_batch(spark, src.messages(), 0, src.stations(), paths)
    assert [path for path, plan in plans if "posexplode" in plan] == [paths.lines]


def test_service_result_does_not_depend_on_runs_or_crashes(spark, sf0001, monkeypatch):
    """Runs over growing parts of the feed, with repeats and a crash before a batch's mark, against one fit over everything."""
    src = inputs(spark, sf0001)
    paths = LivePaths.under(run_folder(spark, "service"))
    ensure_bootstrap(spark, paths, src.history)
    boot = refit_service(spark, paths)
    assert boot.count() == src.history().select("station_id", "fuel").distinct().count()
    parts = [src.messages().where(c) for c in ("timestamp < '2024-04-06'", "timestamp < '2024-04-12' and offset % 2 = 1", "true")]
    mark = live_job.mark_finished
    for k, part in enumerate(parts):
        if k == 1:
            monkeypatch.setattr(live_job, "mark_finished", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                process_snapshot_batch(spark, part, k, src.stations(), paths)
            monkeypatch.setattr(live_job, "mark_finished", mark)
        process_snapshot_batch(spark, part, k, src.stations(), paths)
        refit_service(spark, paths)
    found = refit_service(spark, paths)
    files = set(found.inputFiles())
    assert process_snapshot_batch(spark, parts[2], 3, src.stations(), paths) is False
    assert set(refit_service(spark, paths).inputFiles()) == files

    whole = extend_history(src.history(), roll_history_through_live(src.history(), src.clean_live())).cache()
    last = {(r.station_id, r.fuel): r.y for r in history_tail(whole).collect()}
    want = {(r.station_id, r.fuel): r for r in fit_series_models(whole).collect()}
    got = {(r.station_id, r.fuel): r for r in found.collect()}
    assert got.keys() == want.keys() and any(r.last_price is None for r in got.values())
    for key, row in got.items():
        assert (row.n_pairs, row.slope, row.intercept) == pytest.approx(
            (want[key].n_pairs, want[key].slope, want[key].intercept), abs=1e-9)
        price = last[key] if last[key] > 0 else None
        assert row.last_price == price
        assert row.next_price == (price and pytest.approx(row.intercept + row.slope * price))


def test_a_feed_of_broken_messages_does_not_stop_the_job(spark, sf0001):
    src = inputs(spark, sf0001)
    paths = LivePaths.under(run_folder(spark, "live-broken"))
    write_bootstrap(spark, paths, src.history())
    broken = src.messages().withColumn("value", F.lit("{").cast("binary"))
    assert process_snapshot_batch(spark, broken, 0, src.stations(), paths) is False
    assert process_snapshot_batch(spark, src.messages(), 1, src.stations(), paths) is True
    assert read_forecasts(spark, paths.forecasts).count() > 0


def test_saved_tables_are_replaced_and_reused(spark, sf0001):
    from fuelcast.plans.history import build_history, get_models

    root = run_folder(spark, "kept")
    first = build_history(spark, sf0001, f"{root}/history").count()
    assert build_history(spark, sf0001, f"{root}/history").count() == first
    models = get_models(spark, sf0001, path=f"{root}/models")
    files = set(models.inputFiles())
    assert set(get_models(spark, sf0001, reuse=True, path=f"{root}/models").inputFiles()) == files


def test_text_after_the_message_makes_it_unusable(spark):
    from fuelcast.sources.envelopes import decode_messages

    good = '{"hash": "a", "@timestamp": "2024-04-01T00:00:00.000Z", "event": {"original": "x"}}'
    # Deliberately broken variants of one made-up message.
    texts = [good, good + " ", good + " more", good + "}", good + "]", good + "," + good, "", "[", "7"]
    rows = spark.createDataFrame([(0, i, None, t.encode()) for i, t in enumerate(texts)],
                                 "partition int, offset long, timestamp timestamp, value binary")
    reasons = [r.reason for r in decode_messages(rows).orderBy("offset").collect()]
    assert reasons == [None, None] + ["bad_json"] * 6 + ["missing_field"]


def test_repeated_keys_and_times_without_a_zone(spark):
    from fuelcast.sources.envelopes import decode_messages

    # Made-up messages: a repeated key at both levels, then with text after it, then with a number as hash.
    twice = '{"hash": "b", "hash": "a", "@timestamp": "2024-04-01T00:00:00.250", "event": {"n": 1, "n": 2, "original": "x"}}'
    texts = [twice, twice + "]", twice + "," + twice, twice.replace('"a"', "5")]
    rows = spark.createDataFrame([(0, i, None, t.encode()) for i, t in enumerate(texts)],
                                 "partition int, offset long, timestamp timestamp, value binary")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = decode_messages(rows).withColumn("ms", F.unix_millis("received_at")).orderBy("offset").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.reason for r in found] == [None, "bad_json", "bad_json", "missing_field"]
    assert (found[0].hash, found[0].body, found[0].ms, str(found[0].snapshot_date)) == ("a", "x", 1711929600250, "2024-04-01")
