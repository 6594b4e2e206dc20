"""The dashboard's bar panel kept up to date from the published forecast documents.

The forecast sink is read as a stream to learn which time buckets changed. A
replayed batch replaces its files in the sink and so arrives again, and late
documents may belong to any earlier bucket. Each micro-batch therefore recounts
the buckets it touches from the sink itself instead of adding to earlier
counts, and stores them in its own partition; a bucket's newest count is the
current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.schemas import FORECAST_SINK_SCHEMA
from fuelcast.sinks.tables import write_batch_partition

def bucket_counts(docs: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Documents per event-time bucket."""
    return (docs.groupBy(F.window("ts", interval).start.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("n_docs")))


def recount(batch: DataFrame, sink: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Current counts in ``sink`` of the buckets from the first to the last that ``batch`` touches."""
    bucket = F.window("ts", interval)
    first, last = batch.select(bucket.alias("w")).agg(
        F.min(F.unix_micros("w.start")), F.max(F.unix_micros("w.end"))).first()
    return bucket_counts(sink.filter((F.col("ts") >= F.timestamp_micros(F.lit(first)))
                                     & (F.col("ts") < F.timestamp_micros(F.lit(last)))), interval)


def read_bucket_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current count of every bucket stored by the stream."""
    return (spark.read.parquet(output).groupBy("bucket_start")
            .agg(F.max_by("n_docs", "batch_id").alias("n_docs")))


def run_bucket_counts(spark: SparkSession, forecasts: str, output: str, checkpoint: str,
                      interval: str = "1 hour", max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the counts up to date with every available file of the forecast sink, and return them."""
    reader = spark.readStream.schema(FORECAST_SINK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        sink = spark.read.schema(FORECAST_SINK_SCHEMA).parquet(forecasts)
        write_batch_partition(recount(batch, sink, interval), output, batch_id)

    query = (reader.parquet(forecasts).writeStream.foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_bucket_counts(spark, output)
