"""Dashboard jobs over the forecast documents of the live feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fuelcast.operators import dashboard as d
from fuelcast.operators import brands, panels
from fuelcast.plans.forecast import forecast_documents
from fuelcast.session import run_folder
from fuelcast.sinks.tables import write_batch_partition


def filter_dashboard(spark: SparkSession, data_dir: str, now=d.DEFAULT_NOW,
                     lookback: str = d.DEFAULT_LOOKBACK, station_id: int | None = None,
                     fuel_name: str | None = None) -> DataFrame:
    """Documents in the recent time window, optionally for one station and one fuel."""
    docs = d.filter_dashboard(forecast_documents(spark, data_dir), now, lookback, station_id,
                              fuel_name)
    return docs.select("hash", "line_no", "ts", "station_id", "fuel_name", "price", "prediction",
                       "brand", "municipality")


def station_options(spark: SparkSession, data_dir: str, k: int = 5,
                    prefix: str | None = None) -> DataFrame:
    """The stations with the most documents, optionally narrowed by an id prefix."""
    return d.station_options(forecast_documents(spark, data_dir), k, prefix)


def fuel_options(spark: SparkSession, data_dir: str, station_id: int = 7, k: int = 5) -> DataFrame:
    """The chosen station's fuels with the most documents."""
    return d.fuel_options(forecast_documents(spark, data_dir), station_id, k)


def price_vs_forecast(spark: SparkSession, data_dir: str, fuel_name: str = "Benzina", start=d.DEFAULT_WINDOW[0],
                      end=d.DEFAULT_WINDOW[1], interval: str = "1 day") -> DataFrame:
    """Per day, or other interval, the last price and the last forecast of one fuel."""
    return d.price_vs_forecast(forecast_documents(spark, data_dir), fuel_name, start, end, interval)


def record_histogram(spark: SparkSession, data_dir: str, start=d.DEFAULT_WINDOW[0], end=d.DEFAULT_WINDOW[1],
                     interval: str = "1 hour") -> DataFrame:
    """Documents per hour, or other interval, over the window, null for empty ones."""
    return d.record_histogram(forecast_documents(spark, data_dir), start, end, interval)


def stations_in_view(spark: SparkSession, data_dir: str, lon_range=d.DEFAULT_LON_RANGE,
                     lat_range=d.DEFAULT_LAT_RANGE) -> DataFrame:
    """Documents inside the map bounds with their tooltip fields, newest first."""
    return d.stations_in_view(forecast_documents(spark, data_dir), lon_range, lat_range)


def municipality_share(spark: SparkSession, data_dir: str, k: int = 59) -> DataFrame:
    """Up to k municipalities, ordered by the key's own distinct count, with their share."""
    return d.municipality_share(forecast_documents(spark, data_dir), k, order="cardinality")


def municipality_share_by_count(spark: SparkSession, data_dir: str, k: int = 59) -> DataFrame:
    """The k municipalities with the most documents, with their share."""
    return d.municipality_share(forecast_documents(spark, data_dir), k, order="count")


def brand_cloud(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Top brands weighted by the brand's own distinct count (ties by brand)."""
    return d.brand_cloud(forecast_documents(spark, data_dir), k, distinct_of="brand")


def brand_cloud_by_stations(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Top brands weighted by their distinct publishing stations."""
    return d.brand_cloud(forecast_documents(spark, data_dir), k, distinct_of="station_id")


def brand_cloud_approx(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Top brands weighted by an approximate distinct count of stations."""
    return (d.brand_cloud(forecast_documents(spark, data_dir), k, distinct_of="station_id",
                          approximate=True)
            .select("brand", "weight"))


def map_tiles(spark: SparkSession, data_dir: str, zoom: int = 11) -> DataFrame:
    """The Web Mercator tile of every document."""
    return d.map_tiles(forecast_documents(spark, data_dir), zoom)


def tile_point_counts(spark: SparkSession, data_dir: str, zoom: int = 11) -> DataFrame:
    """Per map tile: documents, stations and mean price."""
    return d.tile_point_counts(forecast_documents(spark, data_dir), zoom)


def price_scale(spark: SparkSession, data_dir: str, sigma: float = 3.0) -> DataFrame:
    """Prices of the dashboard's window scaled to a range clamped to three standard deviations."""
    docs = d.filter_dashboard(forecast_documents(spark, data_dir))
    return d.price_scale(docs, sigma)


def latest_per_station(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The newest document of every station."""
    return d.latest_per_station(forecast_documents(spark, data_dir), n)


def dashboard_refresh(spark: SparkSession, data_dir: str, **choice) -> DataFrame:
    """All panels at once; ``choice`` are the parameters of ``panels.dashboard_refresh``."""
    return panels.dashboard_refresh(forecast_documents(spark, data_dir), **choice)


def brand_trends(spark: SparkSession, data_dir: str, windows: Sequence[int] = brands.WINDOWS, batch_id: int = 0,
                 path: str | None = None) -> DataFrame:
    """Stations and typical price of each brand over the last day, week and month.

    The documents' summaries are stored as batch ``batch_id`` of the table at
    ``path``, replacing that batch, and every window is answered from the table.
    """
    path = path or run_folder(spark, "brand_summaries")
    write_batch_partition(brands.daily_brand_summaries(forecast_documents(spark, data_dir)), path, batch_id)
    return brands.brand_trends(spark.read.parquet(path), windows)
