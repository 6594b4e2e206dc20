"""The derived inputs every job builds on, read from one data folder.

A data folder holds the three delivered tables as ``<name>.parquet``:
``archive_prices`` (archive lines), ``fuel_stations`` (registry) and
``price_envelopes`` (feed messages). Each accessor returns a lazy DataFrame;
nothing is computed until a job acts on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fuelcast.operators.clean import candidate_prices, clean_archive_prices, clean_envelopes
from fuelcast.operators.history import build_history, daily_first_prices, number_files, snapshot_calendar
from fuelcast.operators.models import fit_series_models
from fuelcast.session import run_folder
from fuelcast.sinks.tables import stored
from fuelcast.sources.archive import read_archive_lines, read_price_archive
from fuelcast.sources.envelopes import decode_envelope_stream, first_arrivals, read_messages
from fuelcast.sources.registry import load_station_registry
from fuelcast.sources.tables import archive_path, envelopes_path, stations_path

LIVE_PRICE_COLUMNS = ("hash", "partition", "snapshot_date", "line_no", "station_id", "fuel", "price")


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str

    # delivered tables -------------------------------------------------------
    def archive_lines(self) -> DataFrame:
        return read_archive_lines(self.spark, archive_path(self.data_dir))

    def stations(self) -> DataFrame:
        return load_station_registry(self.spark, stations_path(self.data_dir))

    def messages(self) -> DataFrame:
        return read_messages(self.spark, envelopes_path(self.data_dir))

    # archive ----------------------------------------------------------------
    def archive_rows(self) -> DataFrame:
        return read_price_archive(self.archive_lines())

    def archive_files(self) -> DataFrame:
        return number_files(self.archive_lines())

    def calendar(self) -> DataFrame:
        return snapshot_calendar(self.archive_lines())

    def clean_archive(self) -> DataFrame:
        return clean_archive_prices(self.archive_rows(), self.stations())

    def first_prices(self) -> DataFrame:
        """The first price per day, station and fuel of the clean archive rows."""
        return daily_first_prices(candidate_prices(self.archive_rows()), self.archive_files(), self.stations())

    def history(self) -> DataFrame:
        return build_history(self.archive_rows(), self.stations(), self.calendar(), self.archive_files())

    def models(self) -> DataFrame:
        return fit_series_models(self.history())

    # live feed --------------------------------------------------------------
    def decoded(self) -> DataFrame:
        return decode_envelope_stream(self.messages())

    def snapshots(self) -> DataFrame:
        """One decoded message per distinct hash, the first to arrive."""
        return first_arrivals(self.decoded())

    def clean_live(self) -> DataFrame:
        return clean_envelopes(self.snapshots(), self.stations())

    def stored_live_prices(self) -> DataFrame:
        """The clean live rows without registry columns, written once for jobs that pass over them repeatedly."""
        return stored(self.clean_live().select(*LIVE_PRICE_COLUMNS), run_folder(self.spark, "live_prices"))


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """The derived inputs of one data folder."""
    return Inputs(spark, data_dir)
