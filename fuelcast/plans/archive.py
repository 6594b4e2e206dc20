"""Archive jobs: reading, cleaning, calendar, first prices and validation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelcast.operators import quality, repair
from fuelcast.operators.clean import clean_live_prices as _clean_live
from fuelcast.operators.history import (
    daily_price_stats as _daily_stats,
    missing_snapshot_dates as _missing_dates,
    price_changes as _price_changes,
)
from fuelcast.plans.inputs import inputs
from fuelcast.session import run_folder
from fuelcast.sinks.tables import read_quarantine, stored, write_quarantine
from fuelcast.sources.archive import strip_banner as _strip_banner
from fuelcast.sources.registry import REGISTRY_COLUMNS, validate_registry
from fuelcast.sources.tables import stations_path


def read_price_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed archive rows in file and line order, without banners, headers, empty or overlong lines."""
    return inputs(spark, data_dir).archive_rows()


def strip_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive file: banner present, and the first data line."""
    return _strip_banner(inputs(spark, data_dir).archive_lines())


def load_station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated station registry."""
    return inputs(spark, data_dir).stations().select(*REGISTRY_COLUMNS)


def clean_archive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-service petrol and diesel archive rows at registered stations, with registry attributes."""
    return inputs(spark, data_dir).clean_archive()


def clean_live_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live path's cleaning on archive rows: as clean_archive_prices, road stations only."""
    src = inputs(spark, data_dir)
    return _clean_live(src.archive_rows(), src.stations())


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive snapshot dates with successor, gap in days and file count."""
    return inputs(spark, data_dir).calendar()


def missing_snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between the first and last archive date that have no file, with their neighbours."""
    return _missing_dates(inputs(spark, data_dir).archive_lines())


def daily_first_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """First non-null price per day, station and fuel in file order, with the number of priced rows."""
    return inputs(spark, data_dir).first_prices()


def daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and fuel: reporting series and their low, high and mean first price."""
    return _daily_stats(inputs(spark, data_dir).first_prices())


def price_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and fuel, the archive days whose first price changed, with the previous price and gap."""
    return _price_changes(inputs(spark, data_dir).first_prices())


def malformed_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed archive lines into a table beside the clean rows and read it back."""
    path = run_folder(spark, "malformed_price_lines")
    rows = quality.malformed_price_lines(inputs(spark, data_dir).archive_lines())
    write_quarantine(rows, path)
    return read_quarantine(spark, path, schema=rows.schema)


def unknown_station_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids reporting in the archive but absent from the registry."""
    src = inputs(spark, data_dir)
    return quality.unknown_station_reports(src.archive_rows(), src.stations())


def archive_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive file: lines, banner, empty, malformed, unknown-station and clean rows."""
    src = inputs(spark, data_dir)
    return quality.archive_file_report(src.archive_lines(), src.stations())


def registry_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows without a usable position, with an odd type, or with untidy names."""
    return quality.registry_quality(inputs(spark, data_dir).stations())


def duplicate_price_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series reported more than once in one archive file, with the winning first price."""
    return quality.duplicate_price_reports(inputs(spark, data_dir).archive_rows())


def station_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered station: archive days present, gaps within its span, and history pairs."""
    src = inputs(spark, data_dir)
    return quality.station_presence(src.archive_rows(), src.stations(), src.calendar(),
                                    src.history())


def repair_registry(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Repair types, places and positions of the registry, and write it to ``path``, usable in place of the original."""
    stations = validate_registry(spark.read.parquet(stations_path(data_dir)))
    repaired = repair.repair_registry(stations, lambda rows: stored(rows, run_folder(spark, "tidy_stations")))
    return stored(repaired, path or run_folder(spark, "repaired_registry")).select(
        "station_id", "station_type", "municipality", "province", "lat", "lon", "position_source")
