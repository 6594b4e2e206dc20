"""Repair of the station registry: tidy texts, and positions for stations without a usable one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.operators.market import composed
from fuelcast.operators.medians import exact_medians


def area_name(text: str) -> Column:
    """A place's name without outer spaces, in upper case and one encoding of accents."""
    return composed(F.upper(F.trim(text)))


def _median_positions(stations: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``mid_lat`` and ``mid_lon``: the median of each coordinate over the stations' positions."""
    axes = stations.select(*keys, F.inline(F.array(
        *(F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("degrees")) for axis in ("lat", "lon")))))
    return exact_medians(axes, [*keys, "axis"], "degrees").groupBy(*keys).agg(
        *(F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(f"mid_{axis}") for axis in ("lat", "lon")))


def repair_registry(stations: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The registry with tidy types and places, and with positions put right; other columns stay.

    A position is missing if a coordinate is null or both are 0. It is swapped
    if each coordinate is nearer to where the other one lies for most
    stations. A missing position becomes the middle of its municipality's
    other stations, or null if there are none. ``position_source`` says which
    it was: ``given``, ``swapped``, ``estimated`` or ``none``. ``keep`` stores
    the stations and reads them back, since medians take several passes.
    """
    kind = F.trim("station_type")
    missing = F.col("lat").isNull() | F.col("lon").isNull() | ((F.col("lat") == 0) & (F.col("lon") == 0))
    tidy = keep(stations.withColumns({
        "station_type": F.concat(F.upper(F.substring(kind, 1, 1)), F.lower(F.substring(kind, 2, 1 << 30))),
        "municipality": area_name("municipality"), "province": F.upper(F.trim("province")),
        "lat": F.when(~missing, F.col("lat")), "lon": F.when(~missing, F.col("lon"))}))

    middle = _median_positions(tidy, []).select(F.struct("mid_lat", "mid_lon")).scalar()
    lat, lon = F.col("lat"), F.col("lon")
    mid_lat, mid_lon = F.col("_middle.mid_lat"), F.col("_middle.mid_lon")
    turned = (F.abs(lat - mid_lon) < F.abs(lat - mid_lat)) & (F.abs(lon - mid_lat) < F.abs(lon - mid_lon))
    placed = keep(tidy.withColumn("_middle", middle).withColumn("_turned", F.coalesce(turned, F.lit(False))).withColumns({
        "lat": F.when(F.col("_turned"), lon).otherwise(lat), "lon": F.when(F.col("_turned"), lat).otherwise(lon)}).drop("_middle"))

    towns = _median_positions(placed, ["municipality"])
    source = F.when(F.col("_turned"), "swapped").when(lat.isNotNull(), "given").when(
        F.col("mid_lat").isNotNull(), "estimated").otherwise("none")
    return placed.join(towns, "municipality", "left").withColumn("position_source", source).withColumns({
        "lat": F.coalesce("lat", "mid_lat"), "lon": F.coalesce("lon", "mid_lon")}).select(*stations.columns, "position_source")
