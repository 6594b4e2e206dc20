"""The live forecasting job: envelope stream → forecasts → history it trains on.

Each micro-batch runs a fixed number of Spark jobs, whatever the number of
stations or rows, and its cost grows with the number of series, not with
the length of the history:

1. keep the first message of every snapshot hash in the batch and drop
   hashes an earlier batch already processed (the processed snapshots are a
   table partitioned by batch id, so this holds across restarts and replays);
2. parse the lines of these snapshots once and store them, with the reason for
   those that are no clean rows; everything below reads this table;
3. take the series state before the batch's earliest snapshot date: per series,
   the additive moment sums of all its earlier history pairs and its last (seq,
   y, date). Every series' model follows from the sums in closed form, so
   nothing refits on the whole history;
4. score and publish the batch's documents;
5. roll every series forward from that state through all dates from the
   earliest one on, with every snapshot accepted for them so far, and replace
   these dates in the history. A date thus stays open: when a day's extracts
   arrive in several batches, or a day arrives late, the history is the same as
   if all had come at once;
6. keep the state before the newest date for the next batch. Only a snapshot
   older than that date makes a batch sum up the history itself;
7. mark the batch as finished. A batch that was stopped before its mark runs
   again and replaces what it left behind; one that has its mark is never run
   again, so replaying it changes nothing, however many batches came after.

The stream's progress lives in its checkpoint; restarting with the same
checkpoint resumes after the last committed batch. ``refit_service`` then gives
every series its model over the whole history and its next price.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from fuelcast.operators.documents import forecast_documents
from fuelcast.operators.history import (
    last_row_columns, live_dates, live_day_prices, roll_forward_from_tail,
)
from fuelcast.operators.quality import judged_lines
from fuelcast.operators.models import (
    MOMENT_NAMES, add_moments, fit_series_models, models_from_moments, moment_sums, score_prices,
)
from fuelcast.sinks.tables import (
    BOOTSTRAP_BATCH, batch_schema, load_models, read_history, read_live_history, replace_history_dates, save_models,
    table_exists, write_batch_partition, write_forecasts, write_history, write_quarantine,
)
from fuelcast.sources.envelopes import DECODED_COLUMNS, decode_messages, first_arrivals, read_messages

SERIES_KEYS = ("station_id", "fuel")
SERIES_FORECAST_SCHEMA = ("station_id long, fuel int, n_pairs long, slope double, intercept double, last_price double, "
                          "next_price double, batch_id int")
SERIES_FORECAST_COLUMNS = ("station_id", "fuel", "n_pairs", "slope", "intercept", "last_price", "next_price")
STATE_COLUMNS = SERIES_KEYS + MOMENT_NAMES + ("seq", "y", "snapshot_date")


@dataclass(frozen=True)
class LivePaths:
    """Where the live job keeps its tables and its stream checkpoint (shared storage)."""

    history: str
    state: str
    forecasts: str
    snapshots: str
    models: str
    checkpoint: str
    lines: str
    finished: str
    series: str
    quarantine: str | None = None

    @staticmethod
    def under(root: str) -> "LivePaths":
        root = root.rstrip("/")
        return LivePaths(history=f"{root}/history", state=f"{root}/series_state",
                         forecasts=f"{root}/forecasts", snapshots=f"{root}/snapshots",
                         models=f"{root}/models", checkpoint=f"{root}/checkpoint",
                         lines=f"{root}/lines", finished=f"{root}/finished_batches",
                         series=f"{root}/series_forecasts", quarantine=f"{root}/quarantine")


# -- series state -----------------------------------------------------------------

def series_state(hist: DataFrame) -> DataFrame:
    """Per series: moment sums of its pairs and its last row (``seq, y, snapshot_date``)."""
    return (hist.groupBy(*SERIES_KEYS).agg(*moment_sums(), *last_row_columns())
            .select(*STATE_COLUMNS))


def advance_state(state: DataFrame, rows: DataFrame) -> DataFrame:
    """The state after appending new history ``rows``: sums added, tails moved to the new rows."""
    def prefixed(df: DataFrame, p: str) -> DataFrame:
        return df.select(*SERIES_KEYS, *[F.col(c).alias(p + c)
                                         for c in STATE_COLUMNS if c not in SERIES_KEYS])

    both = prefixed(state, "a_").join(prefixed(series_state(rows), "b_"), list(SERIES_KEYS), "full")
    return both.select(*SERIES_KEYS, *add_moments("a_", "b_"),
                       *[F.coalesce(F.col("b_" + c), F.col("a_" + c)).alias(c)
                         for c in ("seq", "y", "snapshot_date")])


def write_state(state: DataFrame, path: str, batch_id: int, open_date: date | None) -> None:
    """Store the series state before ``open_date`` (None: of the whole bootstrap) for batch ``batch_id``."""
    rows = state.select(*STATE_COLUMNS, F.lit(open_date).cast("date").alias("open_date"))
    write_batch_partition(rows, path, batch_id)


def state_before(spark: SparkSession, paths: LivePaths, batch_id: int, day: date) -> DataFrame:
    """The series state from the bootstrap and all live history dated before ``day``."""
    kept = spark.read.parquet(paths.state).filter(F.col("batch_id") < batch_id)
    latest = kept.select(F.max(F.struct("batch_id", "open_date")).alias("s")).first()["s"]
    open_date = latest["open_date"] or date.min
    if day < open_date:
        boot = series_state(read_history(spark, paths.history, batch=BOOTSTRAP_BATCH))
        return advance_state(boot, read_live_history(spark, paths.history, date.min, day))
    state = kept.filter(F.col("batch_id") == latest["batch_id"]).select(*STATE_COLUMNS)
    return state if day == open_date else advance_state(state, read_live_history(spark, paths.history, open_date, day))


def write_bootstrap(spark: SparkSession, paths: LivePaths, hist: DataFrame) -> None:
    """Write the bootstrap history and its series state as batch -1, replacing both tables."""
    write_history(hist, paths.history)
    boot = read_history(spark, paths.history, batch=BOOTSTRAP_BATCH)
    (series_state(boot).select(*STATE_COLUMNS, F.lit(None).cast("date").alias("open_date"))
     .withColumn("batch_id", F.lit(BOOTSTRAP_BATCH)).write.mode("overwrite").partitionBy("batch_id").parquet(paths.state))


def ensure_bootstrap(spark: SparkSession, paths: LivePaths, build) -> None:
    """Write the bootstrap (batch -1) unless both its tables already hold it."""
    if table_exists(spark, paths.history) and table_exists(spark, paths.state):
        have = (spark.read.parquet(paths.state)
                .filter(F.col("batch_id") == BOOTSTRAP_BATCH).limit(1).count())
        if have:
            return
    write_bootstrap(spark, paths, build())


# -- models -------------------------------------------------------------------------

def get_models(spark: SparkSession, hist: DataFrame, path: str, reuse: bool = False) -> DataFrame:
    """The model table for a batch job.

    With ``reuse`` and a saved table, the saved table is returned unchanged;
    otherwise every series is refitted on ``hist`` and the saved table is
    replaced.
    """
    if reuse and table_exists(spark, path):
        return load_models(spark, path)
    save_models(fit_series_models(hist), path)
    return load_models(spark, path)


def batch_models(spark: SparkSession, state: DataFrame, path: str, reuse: bool = False) -> DataFrame:
    """The live batch's models: the saved table when reused, else fitted from the state's sums and saved."""
    if reuse and table_exists(spark, path):
        return load_models(spark, path)
    save_models(models_from_moments(state), path)
    return load_models(spark, path)


# -- one micro-batch ------------------------------------------------------------------

def new_snapshots(spark: SparkSession, decoded: DataFrame, batch_id: int, paths: LivePaths) -> DataFrame:
    """Snapshots of this batch not processed by an earlier batch, stored as batch ``batch_id``.

    The processed-hash table is first narrowed to this batch's hashes (a
    semi-join whose small side is the batch), so the anti-join never
    shuffles the whole table.
    """
    firsts = first_arrivals(decoded.select(*DECODED_COLUMNS))
    if table_exists(spark, paths.snapshots):
        seen = (spark.read.parquet(paths.snapshots)
                .filter(F.col("batch_id") < batch_id).select("hash")
                .join(firsts.select("hash"), "hash", "left_semi"))
        firsts = firsts.join(seen, "hash", "left_anti")
    write_batch_partition(firsts, paths.snapshots, batch_id)
    stored = spark.read.schema(batch_schema(firsts.schema)).parquet(paths.snapshots)
    return stored.filter(F.col("batch_id") == batch_id).drop("batch_id")


def store_lines(spark: SparkSession, snapshots: DataFrame, stations: DataFrame, batch_id: int, paths: LivePaths) -> DataFrame:
    """Parse and judge the lines of a batch's snapshots, store them, and return the lines of all batches so far."""
    lines = judged_lines(snapshots, stations)
    write_batch_partition(lines, paths.lines, batch_id)
    return spark.read.schema(batch_schema(lines.schema)).parquet(paths.lines)


def read_line_rejects(spark: SparkSession, paths: LivePaths) -> DataFrame:
    """The lines of all batches that did not become clean rows, with the reason."""
    return spark.read.parquet(paths.lines).filter(F.col("reason").isNotNull()).select("hash", "line_no", "reason", "corrupt")


def is_finished(spark: SparkSession, batch_id: int, paths: LivePaths) -> bool:
    """Whether a batch has its mark."""
    return table_exists(spark, f"{paths.finished}/batch_id={batch_id}")


def mark_finished(spark: SparkSession, batch_id: int, paths: LivePaths) -> None:
    """Mark a batch as finished; always its last step."""
    write_batch_partition(spark.range(1).select(F.current_timestamp().alias("finished_at")), paths.finished, batch_id)


def process_snapshot_batch(spark: SparkSession, messages: DataFrame, batch_id: int,
                           stations: DataFrame, paths: LivePaths, reuse_models: bool = False,
                           sink_format: str = "parquet",
                           sink_options: dict[str, str] | None = None) -> bool:
    """Run one micro-batch of raw feed messages.

    Returns False, having written no document or history, for a batch without
    new snapshots and for one that is already finished. Requires the bootstrap
    (see ``write_bootstrap``). Rows are scored with models trained on history
    dated before the batch's earliest snapshot.
    """
    if is_finished(spark, batch_id, paths) or messages.isEmpty():
        return False
    decoded_all = decode_messages(messages)
    if paths.quarantine:
        write_quarantine(decoded_all.filter(F.col("reason").isNotNull())
                         .select("partition", "offset", "timestamp", "reason"),
                         paths.quarantine, batch_id)
    snaps = new_snapshots(spark, decoded_all.filter(F.col("reason").isNull()), batch_id, paths)
    if snaps.isEmpty():
        return False
    lines = store_lines(spark, snaps, stations, batch_id, paths)
    clean = lines.filter(F.col("reason").isNull())
    first_day = snaps.agg(F.min("snapshot_date")).first()[0] or date.max
    state = state_before(spark, paths, batch_id, first_day)
    models = batch_models(spark, state, paths.models, reuse=reuse_models)
    write_forecasts(forecast_documents(score_prices(clean.filter(F.col("batch_id") == batch_id), models)), paths.forecasts,
                    batch_id, sink_format, sink_options)
    rows = clean.filter(F.col("snapshot_date") >= F.lit(first_day))
    newest = rows.agg(F.max("snapshot_date")).first()[0]
    if newest is not None:
        replace_history_dates(roll_forward_from_tail(
            state.select(*SERIES_KEYS, "seq", "y"), live_day_prices(rows), live_dates(rows)), paths.history)
        closed = advance_state(state, read_live_history(spark, paths.history, first_day, newest))
        write_state(closed, paths.state, batch_id, newest)
    mark_finished(spark, batch_id, paths)
    return True


# -- the service between batches --------------------------------------------------------

def refit_service(spark: SparkSession, paths: LivePaths) -> DataFrame:
    """Every series' model over the whole history, with its last and next price; replaces the saved table.

    The table names the last finished batch it covers. While no other batch has
    finished since, the saved table is returned unchanged. The next price is
    null when the last one is a stand-in. The sums of the closed dates come from
    the series state, so only the history of the open date is read.
    """
    done = BOOTSTRAP_BATCH
    if table_exists(spark, paths.finished):
        done = spark.read.parquet(paths.finished).agg(F.max("batch_id")).first()[0]
    if not table_exists(spark, f"{paths.series}/batch_id={done}"):
        state = state_before(spark, paths, done + 1, date.max)
        models = models_from_moments(state).join(state.select(*SERIES_KEYS, F.when(F.col("y") > 0, F.col("y")).alias("last_price")),
                                                 list(SERIES_KEYS))
        forecasts = models.withColumn("next_price", F.col("intercept") + F.col("slope") * F.col("last_price"))
        (forecasts.select(*SERIES_FORECAST_COLUMNS).withColumn("batch_id", F.lit(done)).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(paths.series))
    return spark.read.schema(SERIES_FORECAST_SCHEMA).parquet(paths.series).select(*SERIES_FORECAST_COLUMNS)


def run_forecast_stream(spark: SparkSession, stations: DataFrame, paths: LivePaths,
                        source_path: str | None = None, source_format: str = "parquet",
                        source_options: dict[str, str] | None = None,
                        available_now: bool = False, processing_time: str | None = None,
                        reuse_models: bool = False, sink_format: str = "parquet",
                        sink_options: dict[str, str] | None = None) -> StreamingQuery:
    """Start the live job over the message stream; the bootstrap must already be written.

    The registry is static for the life of the stream, so it is validated
    once and persisted (memory, spilling to disk); a lost block is recomputed
    from the registry table, so losing an executor costs a re-read, not the
    job.
    """
    stations = stations.persist(StorageLevel.MEMORY_AND_DISK)
    stream = read_messages(spark, source_path, source_format, source_options, streaming=True)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_snapshot_batch(spark, batch, batch_id, stations, paths, reuse_models,
                               sink_format, sink_options)

    writer = (stream.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", paths.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
