"""How the sources of each language differ in their words.

Texts are split as bytes: one translation table lowers letters and blanks every
other ASCII character, so a plain split yields the terms. Each document's terms
are counted on their own; tasks add up the counts of many documents before
anything is shuffled, and only terms that occur in a source are stored for it.

A source's chance of a term is smoothed and scaled to a whole number. The
divergence of two chances p and q is (p - q)^2 / q, rounded down, so every
figure is exact and independent of how rows are distributed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.llm.common import written
from fuelcast.sources.tables import read_table

#: A term counts if so many documents of its language hold it.
LEAST_DOCUMENTS = 3
CHANCE_SCALE = 1_000_000_000
TOP_TERMS = 200
#: Counted terms that a task holds before it passes them on, and bytes that it splits at once.
HELD_TERMS = 500_000
SPLIT_BYTES = 1 << 20
#: Counts of one language that are compared in one task, and terms at once.
BLOCK_ROWS = 200_000
TERMS_AT_ONCE = 1024

_letters = bytes(range(128, 256)) + (ascii_uppercase + ascii_lowercase).encode()
LOWERED = bytes(c if c in _letters else 32 for c in range(256)).translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode()))


def count_terms(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text, whatever its length."""
    text, counts, start = text.translate(LOWERED), Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + SPLIT_BYTES)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses, documents, held = defaultdict(Counter), defaultdict(Counter), 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in uses.items():
            terms = list(counts)
            yield pa.record_batch({
                "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(terms, pa.binary()), "uses": pa.array(counts.values(), pa.int64()),
                "documents": pa.array([documents[lang, source][t] for t in terms], pa.int64())})

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            own, counts = uses[lang, source], count_terms(text)
            # A source without terms is known by the empty one.
            held -= len(own)
            own.update(counts or {b"": 0})
            documents[lang, source].update(counts.keys())
            held += len(own)
            if held > HELD_TERMS:
                yield from passed_on()
                uses.clear(), documents.clear()
                held = 0
    yield from passed_on()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``uses`` and ``documents``, one row per source and term.

    Null texts, languages and sources count as empty ones. A source in whose
    documents no term occurs has one row with an empty term. Other columns
    are not read.
    """
    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")),
                         F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = filled.mapInArrow(_count_documents, "lang string, source string, term binary, uses long, documents long")
    return counted.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def chance(uses: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, as a whole number from 1 to ``CHANCE_SCALE`` + 1."""
    share = F.lit(CHANCE_SCALE).cast("decimal(10,0)") * (uses + 1).cast("decimal(19,0)")
    return F.call_function("div", share, (total + terms).cast("decimal(19,0)")) + 1


def _compare(groups: pa.Table, rows: pa.Table) -> pa.Table:
    """Divergence of every source from every other, summed over the terms of one block."""
    sources = groups.column("source").to_pylist()
    unseen = groups.column("unseen").to_numpy()
    sums = np.zeros((len(sources), len(sources)), dtype=np.int64)
    if rows.num_rows:
        place = {source: i for i, source in enumerate(sources)}
        columns = np.array([place[s] for s in rows.column("source").to_pylist()])
        names = rows.column("term").combine_chunks().dictionary_encode()
        terms, chances = names.indices.to_numpy(), rows.column("chance").to_numpy()
        order = np.argsort(terms, kind="stable")
        starts = np.searchsorted(terms[order], np.arange(0, len(names.dictionary) + TERMS_AT_ONCE, TERMS_AT_ONCE))
        for k, (start, end) in enumerate(zip(starts, starts[1:])):
            own = order[start:end]
            size = min(TERMS_AT_ONCE, len(names.dictionary) - k * TERMS_AT_ONCE)
            p = np.tile(unseen, (size, 1))
            p[terms[own] - k * TERMS_AT_ONCE, columns[own]] = chances[own]
            for i in range(len(sources)):
                sums[i] += ((p[:, i:i + 1] - p) ** 2 // p).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = np.array(sources, dtype=object)
    lang = groups.column("lang")[0].as_py()
    return pa.table({"lang": pa.array([lang] * len(one), pa.string()), "source": pa.array(names[one], pa.string()),
                     "item": pa.array(names[other], pa.string()), "value": pa.array(sums[one, other], pa.int64())})


def divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source differs from the others of its language, and in which terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part ``pair`` the item is another source and the value the divergence
    from it over all terms kept. In part ``term`` it is a term that the source
    uses more than its language does, with the divergence from the language.
    An empty table gives an empty result.

    Terms are compared in blocks, dealt by a hash of the term, so neither a
    large source nor a large language ends in one task. Each block needs one
    number per source of the language.
    """
    counts = written(term_counts(docs), "term-counts")
    kept = counts.where("term != ''").groupBy("lang", "term").agg(
        F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents")).where(F.col("documents") >= LEAST_DOCUMENTS)
    kept = written(kept.drop("documents"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.sum("lang_uses").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    uses = written(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "uses", "lang_uses"), "kept-counts")
    groups = counts.select("lang", "source").distinct().join(
        uses.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    # A language without any kept term compares nothing; one in the divisor keeps it above zero.
    none = F.lit(0).cast("long")
    groups = written(groups.fillna(0, ["total", "terms", "lang_total"]).withColumn(
        "unseen", chance(none, F.col("total"), F.greatest("terms", F.lit(1)))), "source-totals")

    rows = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", chance(F.col("uses"), F.col("total"), F.col("terms")).alias("chance"),
        chance(F.col("lang_uses"), F.col("lang_total"), F.col("terms")).alias("usual"))
    blocks = max(-(-uses.count() // BLOCK_ROWS), 1)
    spread = groups.select("lang", "source", "unseen", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    dealt = rows.select("lang", "source", "term", "chance", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
    pairs = spread.groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block")).applyInArrow(
        _compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))

    gap = F.col("chance") - F.col("usual")
    terms = rows.where(gap > 0).select("lang", "source", F.col("term").alias("item"), F.call_function("div", gap * gap, F.col("usual")).alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return pairs.withColumns({"part": F.lit("pair"), "rank": ranked}).select(*columns).unionByName(
        terms.withColumn("rank", ranked).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(*columns))


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source of the documents table beside the others of its language."""
    return divergence(read_table(spark, data_dir, "documents"))
