"""History and model jobs: bootstrap pairs, live rolling, rebuilds and model fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.operators import history as ops
from fuelcast.operators.models import fit_series_models as _fit, model_slope_summary as _slopes
from fuelcast.operators import periods
from fuelcast.operators.tuning import PENALTIES, tune_regularisation as _tune
from fuelcast.plans.inputs import inputs
from fuelcast.session import run_folder
from fuelcast.sources.archive import parse_snapshot_lines, read_price_archive, read_snapshot_lines
from fuelcast.sinks.tables import append_history, read_history, stored, write_history
from fuelcast.streaming.live_job import get_models as _get_models

LIVE_BATCH = 0


def build_history(spark: SparkSession, data_dir: str, path: str | None = None,
                  files: str | None = None) -> DataFrame:
    """Bootstrap the history table from the archive and read it back.

    ``path`` is where the table is kept, replacing the one there; without it
    the run gets a folder of its own. ``files`` (a folder or glob of daily
    price files) takes the place of the archive table.
    """
    path = path or run_folder(spark, "history")
    src = inputs(spark, data_dir)
    if files:
        lines = _file_lines(spark, files)
        hist = ops.build_history(read_price_archive(lines), src.stations(), ops.snapshot_calendar(lines))
    else:
        hist = src.history()
    write_history(hist, path)
    return read_history(spark, path)


def _file_lines(spark: SparkSession, files: str) -> DataFrame:
    """The lines of daily price files in the shape of the archive table."""
    return parse_snapshot_lines(read_snapshot_lines(spark, files))


def history_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last history row of every series."""
    return ops.history_tail(inputs(spark, data_dir).history())


def roll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One live update of every series from the earliest live snapshot date."""
    src = inputs(spark, data_dir)
    return ops.roll_history(src.history(), src.clean_live())


def roll_history_through_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bootstrap, append every live date's rolled rows, and return the added rows."""
    src = inputs(spark, data_dir)
    path = run_folder(spark, "history")
    write_history(src.history(), path)
    bootstrap = read_history(spark, path)
    append_history(ops.roll_history_through_live(bootstrap, src.stored_live_prices()), path, LIVE_BATCH)
    return read_history(spark, path, batch=LIVE_BATCH)


def rebuild_history_with_live(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild the history table over archive and live snapshots, replacing the one at ``path``."""
    src = inputs(spark, data_dir)
    rebuilt = ops.rebuild_history_with_live(
        src.archive_rows(), src.stations(), ops.archive_dates(src.archive_lines()),
        src.snapshots().select("snapshot_date").distinct(), src.clean_live())
    path = path or run_folder(spark, "history")
    write_history(rebuilt, path)
    return read_history(spark, path)


def history_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series after live rolling: rows, gaps in the counter, and broken roll links."""
    src = inputs(spark, data_dir)
    boot = src.history()
    return ops.history_invariants(boot, ops.roll_history_through_live(boot, src.clean_live()))


def history_sentinel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fuel: history rows and the share with a -1 stand-in price."""
    return ops.history_sentinel_share(inputs(spark, data_dir).history())


def fit_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One next-day regression per series over the bootstrap history."""
    return _fit(inputs(spark, data_dir).history())


def fit_series_models_ignore_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regression per series over pairs where both prices are real."""
    return _fit(inputs(spark, data_dir).history(), ignore_missing=True)


def model_slope_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fuel: models, flat models, and models trained on stand-in prices."""
    hist = inputs(spark, data_dir).history()
    return _slopes(_fit(hist), hist)


def get_models(spark: SparkSession, data_dir: str, reuse: bool = False,
               path: str | None = None) -> DataFrame:
    """Fit and save the model table at ``path``, or load the one there when ``reuse`` is asked."""
    path = path or run_folder(spark, "models")
    return _get_models(spark, inputs(spark, data_dir).history(), path, reuse=reuse)


def tune_regularisation(spark: SparkSession, data_dir: str, penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """Per fuel, the penalty whose models forecast the archive best, beside the others' errors."""
    return _tune(inputs(spark, data_dir).history(), lambda errors: stored(errors, run_folder(spark, "forward_errors")), penalties)


def price_intervals(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Keep all daily prices as periods during which a price held.

    The archive's days go into the table at ``path`` first, then those of the
    live feed. A day in both has the archive's prices, and the feed's where
    the archive has none.
    """
    src = inputs(spark, data_dir)
    path = path or run_folder(spark, "price_periods")
    day = ["snapshot_date", "station_id", "fuel"]
    # Written first, so that no task holds the archive's prices both for finding the first and for joining.
    archive = stored(src.first_prices().select(*day, F.col("price").alias("_a")),
                     run_folder(spark, "archive_day_prices"))
    live = ops.live_day_prices(src.clean_live()).select(*day, F.col("price").alias("_l"))
    prices = stored(archive.join(live, day, "full").select(*day, F.coalesce("_a", "_l").alias("price")), run_folder(spark, "day_prices"))
    live_days = src.snapshots().select("snapshot_date").distinct()
    archive_days = ops.archive_dates(src.archive_lines()).select("snapshot_date")
    for days in (archive_days, live_days):
        periods.keep_days(spark, path, prices.join(F.broadcast(days), "snapshot_date", "left_semi"), days)
    return periods.read_periods(spark, path)
