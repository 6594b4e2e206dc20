"""Mixing sources to target weights by balanced sampling.

Each source gets a target number of words. A document is taken a whole number
of times, so its source's rate splits into whole copies and a remaining
chance of one more. The cube method (Deville and Tillé, 2004) settles those
chances: within a source it moves them through the null space of the balance
constraints, which keeps the expected number of words and of documents exact
while one document after another reaches zero or one. Groups of documents are
settled side by side, at most two of each group stay open and meet in the
next round, and the last one or two per source are rounded. What then separates
a source from its target is closed by changing single documents, chosen from a
bounded number of every length.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.llm.common import WORD_PATTERN, whole_text, written
from fuelcast.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
GROUP_DOCS = 5000
#: Documents of each length class that may still change in the end, taken and left out ones.
SPARE_DOCS = 50
SETTLED = 1e-9


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with each one's ``target`` size.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share the total. A target stops at ``most`` times its source's size, and
    what that frees goes to the others by weight. Sorted by how soon a source
    reaches its limit, the limited ones come first, so one running sum finds
    the common rate of the rest. The table has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    limit = F.col("source_size") * F.lit(float(most))
    rows = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    by_limit = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    rows = rows.withColumn("rate", left / F.sum("weight").over(onwards)).withColumn("limit", limit)
    free = F.col("rate") * F.col("weight") <= F.col("limit")
    common = F.min(F.when(free, F.struct(F.col("limit") / F.col("weight"), F.col("rate").alias("rate")))).over(
        Window.partitionBy(F.lit(1)))["rate"]
    return rows.select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(common * F.col("weight"), F.col("limit"))).alias("target"))


def balance(sizes: list[int], chances: list[float], seed: int) -> list[float]:
    """Move chances to zero or one, keeping their sum and their size-weighted sum.

    Three open documents always leave one direction that changes neither sum:
    going along it until a chance reaches zero or one settles a document. At
    most two stay open.
    """
    pick = random.Random(seed)
    chances = list(chances)
    window: list[int] = []
    for i in range(len(chances)):
        if not SETTLED < chances[i] < 1 - SETTLED:
            continue
        window.append(i)
        if len(window) < 3:
            continue
        a, b, c = window
        along = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if along == (0, 0, 0):
            along = (1, -1, 0)
        up = min(((1 - chances[w]) if d > 0 else chances[w]) / abs(d) for w, d in zip(window, along) if d)
        down = min((chances[w] if d > 0 else (1 - chances[w])) / abs(d) for w, d in zip(window, along) if d)
        step = up if pick.random() * (up + down) < down else -down
        for w, d in zip(window, along):
            moved = chances[w] + step * d
            chances[w] = 0.0 if moved <= SETTLED else 1.0 if moved >= 1 - SETTLED else moved
        window = [w for w in window if 0 < chances[w] < 1]
    return chances


def close_gap(gap: float, changes: Sequence[int]) -> list[int]:
    """Places of the ``changes`` that, one after the other, bring ``gap`` as near to zero as they can."""
    open_, chosen = dict(enumerate(changes)), []
    while open_:
        i = min(open_, key=lambda i: (abs(gap - open_[i]), i))
        if abs(gap - open_[i]) > abs(gap) - SETTLED:
            break
        gap -= open_.pop(i)
        chosen.append(i)
    return chosen


def settle(units: DataFrame) -> DataFrame:
    """Replace every ``chance`` of ``units`` by zero or one, source by source.

    ``groups`` is how many groups the documents of a source are dealt to. At
    most two of each group go on to the next round, and the one or two that a
    source has left in the end are rounded.
    """
    def fly(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size", "unit"], kind="stable", na_position="first").reset_index(drop=True)
        return rows.assign(chance=balance(rows["size"].tolist(), rows["chance"].tolist(), len(rows)))

    done, most = None, units.agg(F.max("groups")).first()[0] or 1
    while True:
        dealt = units.withColumn("group", F.pmod(F.xxhash64("doc_id", "size"), "groups"))
        flown = written(dealt.repartition("place", "group").groupBy("place", "group").applyInPandas(fly, dealt.schema).drop(
            "group"), "balanced-chances")
        settled = F.col("chance").isin(0.0, 1.0)
        if most == 1:
            flown = flown.withColumn("chance", F.round("chance"))
            return flown if done is None else done.unionByName(flown)
        done = flown.where(settled) if done is None else done.unionByName(flown.where(settled))
        units = flown.where(~settled).withColumn("groups", F.ceil(F.col("groups") * 2 / GROUP_DOCS))
        most = -(-most * 2 // GROUP_DOCS)


def meet_targets(units: DataFrame) -> DataFrame:
    """Change the settled ``chance`` of single documents, so that each source comes as near to its target as it can.

    Every source offers up to ``SPARE_DOCS`` taken and as many left-out
    documents of each length class, a class holding lengths up to twice its
    least. So there is one for a gap of any size, however many documents a
    source has.
    """
    taken = F.col("size") * (F.col("whole") + F.col("chance"))
    gaps = units.where("movable").groupBy("place").agg((F.first("target") - F.sum(taken)).alias("gap"))
    in_class = Window.partitionBy("place", "chance", F.floor(F.log2("size"))).orderBy(F.xxhash64("doc_id", "size"), "unit")
    spare = units.where("movable and size > 0").withColumn("n", F.row_number().over(in_class)).where(
        F.col("n") <= SPARE_DOCS).select("place", "unit", F.when(F.col("chance") == 0, F.col("size")).otherwise(-F.col("size")).alias("change"))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["change", "unit"], kind="stable")
        return rows[["unit"]].iloc[close_gap(rows["gap"].iat[0], rows["change"].tolist())]

    changed = written(spare.join(gaps, "place").groupBy("place").applyInPandas(choose, "unit long"), "changed-documents")
    return units.join(changed.withColumn("changed", F.lit(True)), "unit", "left").withColumn(
        "chance", F.when(F.col("changed"), 1 - F.col("chance")).otherwise(F.col("chance"))).drop("changed")


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (of its source), ``taken`` (``size`` times
    ``copies``) and ``copies`` (0 to ``most``). Reruns agree. A null source is
    a source of its own, a null text has no words, and documents without
    words follow their source's rate without changing its total. Columns
    other than ``doc_id``, ``text`` and ``source`` are not read.
    """
    sizes = written(docs.select(
        "doc_id", "source", word_count(whole_text()).alias("size"), F.monotonically_increasing_id().alias("unit")), "sizes")
    totals = written(sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count(F.lit(1)) / GROUP_DOCS).alias("groups")), "source-sizes")
    sources = source_targets(totals, weights, most).withColumn("place", F.monotonically_increasing_id())
    sources = written(sources.alias("s").join(totals.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.*", "t.groups"), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "doc_id", "size", "unit", "place", "groups", "source_size", "target", F.floor(rate + SETTLED).alias("whole"),
        F.greatest(rate - F.floor(rate + SETTLED), F.lit(0.0)).alias("chance"))
    rated = rated.withColumn("movable", F.col("chance") > SETTLED)
    return meet_targets(settle(rated)).withColumn("copies", (F.col("whole") + F.col("chance")).cast("int")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def take_mix(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: left out, once, or repeated as often as chosen.

    Rows that share a ``doc_id`` are all taken as often as the one taken most,
    and so are rows without one. Null texts and sources count as in ``mix``.
    """
    copies = mix(docs).groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    rows = docs.select(F.struct("*").alias("_row"))
    repeated = rows.join(copies, F.col("_row.doc_id").eqNullSafe(F.col("_mixed_id")))
    return repeated.select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes from it."""
    return mix(read_table(spark, data_dir, "documents"))
