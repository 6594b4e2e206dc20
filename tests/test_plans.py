"""Physical plans stay JVM-side, avoid pairwise joins, and push work into the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from fuelcast.operators.quality import live_line_rejects
from fuelcast.plans import archive, history
from fuelcast.plans.inputs import inputs
from fuelcast.session import run_folder
from fuelcast.sinks.tables import read_history, write_history


def _history(spark, data_dir):
    return inputs(spark, data_dir).history()


def _line_rejects(spark, data_dir):
    src = inputs(spark, data_dir)
    return live_line_rejects(src.snapshots(), src.stations())


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_archive_is_scanned_twice(spark, sf0001):
    assert plan_text(archive.read_price_archive(spark, sf0001), "simple").count("FileScan parquet") == 2


def test_calendar_reads_only_file_names(spark, sf0001):
    text = plan_text(archive.snapshot_calendar(spark, sf0001))
    assert "ReadSchema: struct<file_name:string>" in text


def test_history_station_filter_reaches_the_scan(spark, sf0001):
    path = run_folder(spark, "history")
    write_history(inputs(spark, sf0001).history(), path)
    text = plan_text(read_history(spark, path, station=10000, fuel=1))
    assert "PushedFilters: [IsNotNull(station_id), IsNotNull(fuel), EqualTo(station_id,10000), EqualTo(fuel,1)]" in text


def test_registry_quality_uses_the_one_vectorised_udf(spark, sf0001):
    text = plan_text(archive.registry_quality(spark, sf0001))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def _job_count(spark, job, data_dir, tag):
    sc = spark.sparkContext
    sc.setJobGroup(tag, tag)
    try:
        job(spark, data_dir).write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(tag))
