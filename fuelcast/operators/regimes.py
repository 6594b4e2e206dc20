"""When a station really moved its price level, beneath the daily jitter.

A series' dates are divided into periods with a price level each. A division
costs how far prices are from their period's median, plus a penalty per period;
the cheapest one counts. It is found exactly, from the last date backwards: the
best division of a series' end is needed by every longer end. All prices are
whole thousandths, so equal costs are recognised as equal.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from heapq import heappush, heappushpop

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.operators.medians import exact_medians

PENALTY = "0.1"
OUTLIER_FACTOR = 2.0
PERIODS = "array<struct<first_date: date, last_date: date, n_days: int, level: double, change: double>>"


def best_starts(prices: list[int], penalty: int, unit: int = 1) -> list[int]:
    """Where the periods of the cheapest division begin.

    ``prices`` are integers whose distances cost ``unit`` each. Of equally
    cheap divisions the one with the fewest periods counts, then the one whose
    second period starts earliest, then the third, and so on.
    """
    size = len(prices)
    best: list[tuple[int, int, int]] = [(0, 0, size)] * (size + 1)
    for start in range(size - 1, -1, -1):
        found = None
        lower: list[int] = []  # negated, so that its greatest comes first
        upper: list[int] = []
        below = above = 0
        for end in range(start + 1, size + 1):
            # Two halves around the median; with an odd count the lower one has it.
            price = prices[end - 1]
            if len(lower) == len(upper):
                moved = heappushpop(upper, price)
                above += price - moved
                below += moved
                heappush(lower, -moved)
            else:
                moved = -heappushpop(lower, -price)
                below += price - moved
                above += moved
                heappush(upper, moved)
            off = above - below - (lower[0] if len(lower) > len(upper) else 0)
            cost = off * unit + penalty
            if found and cost > found[0]:
                break  # longer periods are only further off
            whole = (cost + best[end][0], best[end][1] + 1, end)
            found = min(found, whole) if found else whole
        best[start] = found
    starts, at = [], 0
    while at < size:
        starts.append(at)
        at = best[at][2]
    return starts


def divide(days: list[date], prices: list[int], penalty: Decimal) -> list[dict]:
    """The periods of one series, whose ``prices`` are in thousandths."""
    unit = 10 ** max(-penalty.as_tuple().exponent - 3, 0)
    starts = best_starts(prices, int(penalty * 1000 * unit), unit)
    periods, before = [], None
    for start, end in zip(starts, [*starts[1:], len(prices)]):
        own = sorted(prices[start:end])
        level = own[(len(own) - 1) // 2] + own[len(own) // 2]  # in two-thousandths
        periods.append({"first_date": days[start], "last_date": days[end - 1], "n_days": end - start, "level": level / 2000,
                        "change": None if before is None else round((level - before) / 2000, 4)})
        before = level
    return periods


def price_regimes(prices: DataFrame, penalty: str = PENALTY, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """One row per period of each series: ``first_date, last_date, n_days, level`` and ``change`` from the one before.

    ``prices`` has one positive price per ``snapshot_date, station_id, fuel``;
    it is read several times. Prices off the median of their date and fuel by
    more than ``factor`` are left out. A series has one price a day at most, so
    it always fits a task.
    """
    typical = exact_medians(prices, ["snapshot_date", "fuel"], "price")
    near = prices.join(typical, ["snapshot_date", "fuel"]).where(
        (F.col("price") <= factor * F.col("median")) & (F.col("price") * factor >= F.col("median")))
    series = near.groupBy("station_id", "fuel").agg(F.sort_array(F.collect_list(F.struct(
        "snapshot_date", F.round(F.col("price") * 1000).cast("int").alias("price")))).alias("days"))
    cost = Decimal(str(penalty))

    @F.pandas_udf(PERIODS)
    def periods(dates: pd.Series, prices: pd.Series) -> pd.Series:
        return pd.Series([divide(list(d), [int(x) for x in p], cost) for d, p in zip(dates, prices)])

    return series.select("station_id", "fuel", F.inline(periods(F.col("days.snapshot_date"), F.col("days.price"))))
