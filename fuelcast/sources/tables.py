"""Access to the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelcast.schemas import ARCHIVE_TABLE, ENVELOPES_TABLE, STATIONS_TABLE


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def archive_path(data_dir: str) -> str:
    """Path of the archive lines table."""
    return table_path(data_dir, ARCHIVE_TABLE)


def stations_path(data_dir: str) -> str:
    """Path of the station registry table."""
    return table_path(data_dir, STATIONS_TABLE)


def envelopes_path(data_dir: str) -> str:
    """Path of the recorded feed messages table."""
    return table_path(data_dir, ENVELOPES_TABLE)


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file, for file-stream sources.

    A file stream source watches a folder or a glob, not a bare file; turning
    the last character into a one-letter class keeps the match to this file.
    """
    stem = path.rstrip("/")
    return f"{stem[:-1]}[{stem[-1]}]"
