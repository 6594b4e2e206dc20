"""Market jobs: price ranks, weekly prices, the cheapest station nearby, map tiles, stale and implausible prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelcast.operators import market, nearby, regimes, weekly
from fuelcast.operators.history import live_day_prices
from fuelcast.operators.parse import parse_price_lines, snapshot_lines
from fuelcast.plans.inputs import inputs
from fuelcast.session import run_folder
from fuelcast.sinks.tables import read_quarantine, stored, write_quarantine


def station_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, fuel and municipality, each station's rank by first price."""
    src = inputs(spark, data_dir)
    return market.station_price_rank(
        src.first_prices(), live_day_prices(src.clean_live()), src.stations())


def forecast_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, how old its prices are when they are forecast."""
    src = inputs(spark, data_dir)
    return market.forecast_staleness(src.snapshots(), src.stations())


def implausible_prices(spark: SparkSession, data_dir: str, factor: float = market.IMPLAUSIBLE_FACTOR,
                       path: str | None = None) -> DataFrame:
    """Quarantine clean archive and live rows whose price cannot be right, and read them back."""
    src = inputs(spark, data_dir)
    archive, live = src.clean_archive(), src.clean_live()
    rows = market.implausible_prices(archive, src.first_prices(), "file_name", factor).unionByName(
        market.implausible_prices(live, live_day_prices(live), "hash", factor))
    path = path or run_folder(spark, "implausible_prices")
    write_quarantine(rows, path)
    return read_quarantine(spark, path, schema=rows.schema)


def _newest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    src = inputs(spark, data_dir)
    return stored(nearby.newest_prices(src.clean_live(), src.stations()), run_folder(spark, "newest_prices"))


def cheapest_nearby(spark: SparkSession, data_dir: str, radius_km: float = nearby.DEFAULT_RADIUS_KM) -> DataFrame:
    """Per station and fuel, where the fuel is cheapest today within a radius, and the saving."""
    return nearby.cheapest_nearby(_newest_prices(spark, data_dir), radius_km)


def tile_pyramid(spark: SparkSession, data_dir: str, zooms: tuple[int, int] = nearby.DEFAULT_ZOOMS) -> DataFrame:
    """Today's prices per fuel and map tile, for every zoom."""
    return nearby.tile_pyramid(_newest_prices(spark, data_dir), zooms)


def price_regimes(spark: SparkSession, data_dir: str, penalty: str = regimes.PENALTY) -> DataFrame:
    """Per station and fuel, the periods of a steady price level and how far each moved."""
    ranked = station_price_rank(spark, data_dir).select("snapshot_date", "station_id", "fuel", "price")
    return regimes.price_regimes(stored(ranked, run_folder(spark, "ranked_prices")), penalty)


def weekly_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, the typical price of every fuel for the whole area, each province and each municipality."""
    src = inputs(spark, data_dir)
    lines = snapshot_lines(src.snapshots().select("hash", "partition", "snapshot_date", "body"))
    return weekly.weekly_price_report(src.archive_rows(), parse_price_lines(lines), src.stations())
