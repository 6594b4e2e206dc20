"""Stations that disappear from the daily price list, followed over the message stream.

The stream's state holds, per snapshot, its first arrival and the stations that
it lists. The state survives restarts with the checkpoint, and whatever it
changes is written to a table. Silences are read off that table, so a snapshot
that comes late counts by its date and takes back an alert that it disproves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.operators.parse import PREAMBLE_LINES
from fuelcast.schemas import FIELD_SEPARATOR
from fuelcast.sinks.tables import write_batch_partition
from fuelcast.sources.envelopes import decode_envelope_stream, read_messages

MIN_DAYS = 2
FIRST = ("timestamp", "partition", "offset", "snapshot_date", "stations")


def listed_stations(body: F.Column) -> F.Column:
    """The distinct station ids in the price lines of a snapshot's body."""
    lines = F.filter(F.split(body, "\n"), lambda line, at: (at >= PREAMBLE_LINES) & (F.regexp_replace(line, r"\r\z", "") != ""))
    ids = F.transform(lines, lambda line: F.substring_index(F.regexp_replace(line, r"\r\z", ""), FIELD_SEPARATOR, 1).try_cast("bigint"))
    return F.array_distinct(F.array_compact(ids))


def run_presence(spark: SparkSession, source_path: str | None, output: str, checkpoint: str, source_format: str = "parquet",
                 source_options: dict[str, str] | None = None) -> DataFrame:
    """Bring the table of snapshots and their stations up to date with every available message, and return it."""
    stream = decode_envelope_stream(read_messages(spark, source_path, source_format, source_options, streaming=True))
    first = F.min(F.struct(*FIRST)).alias("f")
    state = stream.withColumn("stations", listed_stations(F.col("body"))).groupBy("hash").agg(first).select("hash", "f.*")

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, output, batch_id)

    (state.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    stored = spark.read.schema("hash string, timestamp timestamp, partition int, offset long, snapshot_date date, "
                               "stations array<long>").parquet(output)
    return stored.groupBy("hash").agg(first).select("f.snapshot_date", "f.stations")


def silences(presence: DataFrame, stations: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """One row per silence: a registered station missing on at least ``min_days`` successive feed days after a report.

    Days without any snapshot don't count. ``back_on`` is null while the
    silence lasts.
    """
    days = presence.select("snapshot_date").where("snapshot_date is not null").distinct().select(
        "snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("at"))
    last = days.select(F.max("at")).scalar()
    calendar = F.broadcast(days)
    reports = presence.select("snapshot_date", F.explode("stations").alias("station_id")).distinct().join(
        stations.select("station_id"), "station_id", "left_semi").join(calendar, "snapshot_date")
    by_station = Window.partitionBy("station_id").orderBy("at")
    gaps = reports.select(
        "station_id", F.col("snapshot_date").alias("last_report"), "at", F.lead("snapshot_date").over(by_station).alias("back_on"),
        F.lead("at").over(by_station).alias("back_at"), last.alias("last"))
    missing = (F.coalesce("back_at", F.col("last") + 1) - F.col("at") - 1).cast("int")
    alerts = days.select(F.col("at").alias("alert_at"), F.col("snapshot_date").alias("alert_date"))
    return gaps.withColumn("n_days", missing).where(F.col("n_days") >= min_days).withColumn(
        "alert_at", F.col("at") + min_days).join(F.broadcast(alerts), "alert_at").select(
        "station_id", "last_report", "alert_date", "back_on", "n_days")
