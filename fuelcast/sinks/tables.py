"""Writers and readers of the package's own tables.

Tables that a live job extends are partitioned by ``batch_id``: the bootstrap
is batch -1 and micro-batch N writes only partition N, replacing it
(dynamic partition overwrite). A retried or replayed batch therefore
rewrites the same partition with the same rows, and readers that train on
``batch_id < N`` see the same input on every attempt.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from fuelcast.operators.documents import document_id
from fuelcast.schemas import DOCUMENT_COLUMNS, FORECAST_SINK_SCHEMA, HISTORY_COLUMNS, MODEL_COLUMNS

BOOTSTRAP_BATCH = -1
FILE_FORMATS = ("parquet", "orc", "json")


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                          options: dict[str, str] | None = None) -> None:
    """Replace partition ``batch_id`` of the table at ``path`` with ``df``, leaving the others."""
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.format(fmt).options(**(options or {}))
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").save(path))


def batch_schema(rows: StructType) -> StructType:
    """The stored schema of rows written by ``write_batch_partition``."""
    return StructType([*rows.fields, StructField("batch_id", IntegerType())])


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a readable table is stored at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new table at ``path`` and read it back, for results that several steps need."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# -- history ------------------------------------------------------------------

def write_history(hist: DataFrame, path: str, batch_id: int = BOOTSTRAP_BATCH,
                  replace: bool = True) -> None:
    """Write history rows as batch ``batch_id``.

    ``replace=True`` replaces the whole table (a bootstrap or a rebuild);
    otherwise only the batch's own partition is replaced, so appending is
    idempotent. Rows are clustered by station and sorted by series, so a
    station filter on the table prunes row groups by their statistics.
    """
    rows = (hist.select(*HISTORY_COLUMNS)
            .repartition("station_id")
            .sortWithinPartitions("station_id", "fuel", "seq"))
    if replace:
        (rows.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").partitionBy("batch_id").parquet(path))
    else:
        write_batch_partition(rows, path, batch_id)


def append_history(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add rolled rows as batch ``batch_id``, never touching earlier batches."""
    write_history(rows, path, batch_id, replace=False)


def replace_history_dates(rows: DataFrame, path: str) -> None:
    """Store rolled rows per snapshot date, replacing what the table holds for those dates.

    A date's partition number is the date written as ``yyyyMMdd``, so the
    bootstrap's partition is never touched.
    """
    dated = rows.select(*HISTORY_COLUMNS).withColumn(
        "batch_id", F.date_format("snapshot_date", "yyyyMMdd").cast("int"))
    (dated.repartition("batch_id", "station_id").sortWithinPartitions("batch_id", "station_id", "fuel")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_live_history(spark: SparkSession, path: str, first: date, before: date) -> DataFrame:
    """Rolled rows dated from ``first`` to the day before ``before``, reading only those dates' partitions."""
    def partition(day: date) -> int:
        return day.year * 10000 + day.month * 100 + day.day

    return spark.read.parquet(path).filter(
        (F.col("batch_id") >= partition(first)) & (F.col("batch_id") < partition(before))).select(*HISTORY_COLUMNS)


def read_history(spark: SparkSession, path: str, station: int | None = None,
                 fuel: int | None = None, before_batch: int | None = None,
                 batch: int | None = None) -> DataFrame:
    """History rows, filtered by station, fuel and batch (pushed to the scan)."""
    df = spark.read.parquet(path)
    if before_batch is not None:
        df = df.filter(F.col("batch_id") < before_batch)
    if batch is not None:
        df = df.filter(F.col("batch_id") == batch)
    if station is not None:
        df = df.filter(F.col("station_id") == station)
    if fuel is not None:
        df = df.filter(F.col("fuel") == fuel)
    return df.select(*HISTORY_COLUMNS)


# -- models -------------------------------------------------------------------

def save_models(models: DataFrame, path: str) -> None:
    """Replace the saved model table."""
    models.select(*MODEL_COLUMNS).write.mode("overwrite").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """The saved model table."""
    return spark.read.parquet(path).select(*MODEL_COLUMNS)


# -- forecast documents ---------------------------------------------------------

def write_forecasts(docs: DataFrame, sink: str, batch_id: int, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> None:
    """Publish documents so that retries and restarts neither lose nor duplicate one.

    File formats replace the batch's own partition. Other sinks (a search
    index, for instance) get a stable ``doc_id`` per document and are
    expected to upsert by it, e.g. ``{"es.mapping.id": "doc_id"}``.
    """
    if fmt in FILE_FORMATS:
        write_batch_partition(docs.select(*DOCUMENT_COLUMNS), sink, batch_id, fmt, options)
    else:
        (docs.select(*DOCUMENT_COLUMNS).withColumn("doc_id", document_id())
         .write.format(fmt).options(**(options or {})).mode("append").save(sink))


def read_forecasts(spark: SparkSession, sink: str, batch_id: int | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Published documents, optionally of one batch.

    Formats without types of their own, such as JSON, get those of the documents.
    """
    df = spark.read.schema(FORECAST_SINK_SCHEMA).format(fmt).load(sink)
    if batch_id is not None:
        df = df.filter(F.col("batch_id") == batch_id)
    return df.select(*DOCUMENT_COLUMNS)


# -- quarantine -----------------------------------------------------------------

def write_quarantine(rows: DataFrame, path: str, batch_id: int = BOOTSTRAP_BATCH) -> None:
    """Store rejected rows beside the clean ones, one partition per batch."""
    write_batch_partition(rows, path, batch_id)


def read_quarantine(spark: SparkSession, path: str, batch_id: int | None = None,
                    schema: StructType | None = None) -> DataFrame:
    """Quarantined rows, optionally of one batch.

    Without any rejected row the table has no files to tell its columns from;
    ``schema`` (the rows' own) then gives an empty result instead of an error.
    """
    reader = spark.read if schema is None else spark.read.schema(batch_schema(schema))
    df = reader.parquet(path)
    if batch_id is not None:
        df = df.filter(F.col("batch_id") == batch_id)
    return df.drop("batch_id")
