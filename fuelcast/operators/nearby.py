"""Today's prices on the map: the cheapest station nearby, and price tiles for every zoom."""

from __future__ import annotations

from math import pi, sin

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.columns import tile_x, tile_y
from fuelcast.operators.history import live_day_prices

EARTH_RADIUS_KM = 6371.0
DEFAULT_RADIUS_KM = 5.0
DEFAULT_ZOOMS = (0, 24)
SEEKERS_AT_ONCE = 512
NEAR_SCHEMA = ("station_id long, fuel int, price double, lat double, lon double, n_near long, "
               "best_station_id long, best_price double, best_lat double, best_lon double")


def has_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Whether a station has a usable position; both 0 stand for a missing one."""
    return F.coalesce(~((F.col(lat) == 0) & (F.col(lon) == 0)), F.lit(False)) & F.col(lat).isNotNull() & F.col(lon).isNotNull()


def newest_prices(clean_live: DataFrame, stations: DataFrame) -> DataFrame:
    """``station_id, fuel, price, lat, lon``: each series' first price of the newest live date.

    Prices of 0 or less and stations without a position are left out.
    """
    newest = clean_live.select(F.max("snapshot_date")).scalar()
    today = live_day_prices(clean_live.where(F.col("snapshot_date") == newest)).where("price > 0")
    placed = stations.where(has_position()).select("station_id", "lat", "lon")
    return today.join(placed, "station_id").select("station_id", "fuel", "price", "lat", "lon")


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _along_curve(points: np.ndarray) -> np.ndarray:
    """An order of 3-d points in which neighbours mostly follow each other (their bits interleaved)."""
    low = points.min(axis=0)
    steps = ((points - low) / max(float((points - low).max()), 1e-12) * 0xFFFF).astype(np.int64)
    code = np.zeros(len(points), np.int64)
    for bit in range(16):
        for axis in range(3):
            code |= ((steps[:, axis] >> bit) & 1) << (3 * bit + axis)
    return np.argsort(code, kind="stable")


def _boxes(points: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Boxes around runs of ``points``, from one around all down to runs of 4 to 8.

    Each level has its boxes' corners, their numbers of points and their least
    rank; box ``i`` holds boxes ``2i`` and ``2i + 1`` of the next level. Also
    returns where the runs of the last level start.
    """
    depth = max((len(points) // 4).bit_length() - 1, 0)
    bounds = (np.arange(2 ** depth + 1) * len(points)) >> depth
    first = bounds[:-1]
    level = (np.minimum.reduceat(points, first), np.maximum.reduceat(points, first), np.diff(bounds), np.minimum.reduceat(ranks, first))
    levels = [level]
    for _ in range(depth):
        low, high, size, least = level
        level = (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), size[::2] + size[1::2], np.minimum(least[::2], least[1::2]))
        levels.append(level)
    return bounds, levels[::-1]


def count_and_least_within(seekers: np.ndarray, points: np.ndarray, ranks: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """For each seeker, how many ``points`` are within ``reach`` (a straight line), and the least rank among them.

    ``points`` and ``ranks`` are in the order of ``_along_curve``. A box wholly
    within reach is counted as one, and one out of reach is left out, so only
    points near the edge of a seeker's circle are looked at one by one.
    """
    bounds, levels = _boxes(points, ranks)
    limit = reach * reach * (1 + 1e-12)
    counts, leasts = np.zeros(len(seekers), np.int64), np.full(len(seekers), len(points), np.int64)
    for start in range(0, len(seekers), SEEKERS_AT_ONCE):
        some = seekers[start:start + SEEKERS_AT_ONCE]
        count, least = counts[start:start + len(some)], leasts[start:start + len(some)]
        who, box = np.arange(len(some)), np.zeros(len(some), np.int64)
        for depth, (low, high, size, best) in enumerate(levels):
            if depth:
                who, box = np.repeat(who, 2), np.stack((2 * box, 2 * box + 1), axis=1).ravel()
            below, above = low[box] - some[who], some[who] - high[box]
            nearest = np.maximum(np.maximum(below, above), 0)
            farthest = np.maximum(np.abs(below), np.abs(above))
            inside = np.einsum("ij,ij->i", farthest, farthest) <= limit
            np.add.at(count, who[inside], size[box[inside]])
            np.minimum.at(least, who[inside], best[box[inside]])
            edge = ~inside & (np.einsum("ij,ij->i", nearest, nearest) <= limit)
            who, box = who[edge], box[edge]
        for k in range(int(np.diff(bounds).max())):
            there = bounds[box] + k < bounds[box + 1]
            one, point = who[there], bounds[box[there]] + k
            gap = some[one] - points[point]
            near = np.einsum("ij,ij->i", gap, gap) <= limit
            np.add.at(count, one[near], 1)
            np.minimum.at(least, one[near], ranks[point[near]])
    return counts, leasts


def cheapest_nearby(prices: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """For every price, the cheapest of the same fuel at most ``radius_km`` away, itself included.

    ``prices`` are ``newest_prices``. Stations lie in cells of a cube grid
    around the globe, whose sides are as long as the straight line between two
    points ``radius_km`` apart. Two stations that near lie in the same or in
    adjacent cells, also at the poles and at the date line, so each price goes
    to its own cell and to those adjacent ones that it can reach. There every
    station of the cell finds its count and its cheapest price without pairing
    it with each neighbour: no row per pair is ever made, and what is shuffled
    grows with the prices, however close together the stations are. On equal
    prices a station prefers itself, then the smaller id.
    """
    reach = 2 * sin(min(radius_km / EARTH_RADIUS_KM, pi) / 2)
    side = max(reach * (1 + 1e-9), 1e-6)
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"cx": F.cos(lat) * F.cos(lon), "cy": F.cos(lat) * F.sin(lon), "cz": F.sin(lat)}
    columns = ["station_id", "fuel", "price", "lat", "lon"]
    on_globe = ~F.isnan(F.col("lat") + F.col("lon"))
    placed = prices.where(on_globe).select(*columns, *[F.floor(axis / side).cast("int").alias(name) for name, axis in axes.items()])
    spread = placed.withColumn("own", F.lit(True))
    for name, axis in axes.items():
        step = F.explode(F.array(*(F.lit(k) for k in (-1, 0, 1)))).alias("step")
        spread = spread.select("*", step).withColumns({name: F.col(name) + F.col("step"), "own": F.col("own") & (F.col("step") == 0)}).drop("step")
    gaps = [F.greatest(F.col(name) * side - axis, axis - (F.col(name) + 1) * side, F.lit(0.0)) for name, axis in axes.items()]
    cell = ["fuel", *axes]
    reached = spread.where(sum(gap * gap for gap in gaps) <= side * side).join(placed.select(*cell).distinct(), cell, "left_semi")

    def cheapest(group: pd.DataFrame) -> pd.DataFrame:
        up, east = np.radians(group["lat"].to_numpy()), np.radians(group["lon"].to_numpy())
        points = np.stack((np.cos(up) * np.cos(east), np.cos(up) * np.sin(east), np.sin(up)), axis=1)
        order = _along_curve(points)
        group, points = group.iloc[order], points[order]
        by_price = np.lexsort((group["station_id"].to_numpy(), group["price"].to_numpy()))
        ranks = np.empty(len(group), np.int64)
        ranks[by_price] = np.arange(len(group))
        own = group["own"].to_numpy()
        count, least = count_and_least_within(points[own], points, ranks, reach)
        best = group.iloc[by_price[least]]
        return group.loc[own, columns].assign(n_near=count - 1, **{f"best_{c}": best[c].to_numpy() for c in ("station_id", "price", "lat", "lon")})

    found = reached.groupBy(*cell).applyInPandas(cheapest, NEAR_SCHEMA)
    alone = prices.where(~on_globe).select(*columns, F.lit(0).cast("bigint").alias("n_near"), *[
        F.col(c).alias(f"best_{c}") for c in ("station_id", "price", "lat", "lon")])
    itself = F.col("price") == F.col("best_price")
    away = distance_km(F.col("lat"), F.col("lon"), F.col("best_lat"), F.col("best_lon"))
    return found.unionByName(alone).select(
        "station_id", "fuel", "price", "n_near", F.when(itself, F.col("station_id")).otherwise(F.col("best_station_id")).alias("best_station_id"),
        "best_price", (F.col("price") - F.col("best_price")).alias("saving"), F.when(itself, F.lit(0.0)).otherwise(away).alias("distance_km"))


def tile_pyramid(prices: DataFrame, zooms: tuple[int, int] = DEFAULT_ZOOMS) -> DataFrame:
    """Per fuel and map tile of every zoom: number of prices, mean, lowest, and the station that has it.

    ``prices`` are ``newest_prices``. A tile's number at one zoom is half of
    its number at the next, so prices are placed and summed up once, at the
    finest zoom, and only these sums are added up for the coarser ones. Positions
    off the map are left out.
    """
    coarsest, finest = zooms
    lon, lat = F.col("lon"), F.col("lat")
    tiles = prices.where((lon >= -180) & (lon < 180)).select(
        "fuel", "price", "station_id", tile_x(lon, lat, finest).alias("tile_x"), tile_y(lon, lat, finest).alias("tile_y"))
    cheapest = F.min(F.struct("price", "station_id"))
    base = tiles.where("tile_x is not null and tile_y is not null").groupBy("fuel", "tile_x", "tile_y").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"), cheapest.alias("best"))
    up = F.explode(F.sequence(F.lit(0), F.lit(finest - coarsest))).alias("up")
    rolled = base.select("*", up).select(
        "fuel", (F.lit(finest) - F.col("up")).alias("zoom"), F.expr("shiftright(tile_x, up)").alias("tile_x"),
        F.expr("shiftright(tile_y, up)").alias("tile_y"), "n", "total", "best")
    return rolled.groupBy("fuel", "zoom", "tile_x", "tile_y").agg(
        F.sum("n").alias("n_stations"), (F.sum("total") / F.sum("n")).alias("avg_price"), F.min("best").alias("best")).select(
        "fuel", "zoom", "tile_x", "tile_y", "n_stations", "avg_price", F.col("best.price").alias("min_price"),
        F.col("best.station_id").alias("best_station_id"))
