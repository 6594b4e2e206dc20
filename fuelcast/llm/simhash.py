"""Near-duplicate detection with SimHash fingerprints.

Fingerprints of 64 bits link when at most two bits differ. Candidates come
from a segment-popcount embedding: the 16 bit counts of a fingerprint's
four-bit segments form a point on a grid, and the Manhattan distance of two
such points is never more than the number of differing bits. Points at
distance two or less always share a grid cell that is at most one step from
both, so every fingerprint visits its own cell and the neighbouring ones, and
only those that meet another fingerprint in a cell go on.

The survivors are checked on the bits themselves: two fingerprints differ in
at most two bits exactly when flipping at most one bit in each gives the same
value. Of these values, those in the cells where a fingerprint met another act
as meeting points, and each links its visitors to one of them, so a dense group
costs a few rows per member and never a row per pair.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm.common import written
from fuelcast.llm.components import connected_components
from fuelcast.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    total = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        size = min(HASHES_AT_ONCE, total - start)
        digests = b"".join(map(xxhash.xxh64_digest, (next(shingles) for _ in repeat(None, size)), repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(size, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the signed ``bits`` of every row's fingerprint."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of_texts(F.col("text").cast("binary")).alias("bits"))


def segment_counts(bits):
    """The bit counts of the 16 four-bit segments, one hexadecimal digit each."""
    first_bits = F.lit(0x1111111111111111)
    return sum((F.shiftrightunsigned(bits, i).bitwiseAND(first_bits) for i in range(1, 4)), bits.bitwiseAND(first_bits))


def cells_within_one_step(counts):
    """An array of the grid cells at Manhattan distance one or less."""
    cells = [counts]
    for segment in range(16):
        digit = F.shiftrightunsigned(counts, 4 * segment).bitwiseAND(F.lit(15))
        step = F.lit(1 << 4 * segment)
        cells += [F.when(digit < 4, counts + step), F.when(digit > 0, counts - step)]
    return F.array_compact(F.array(*cells))


def near_links(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints with at most two differing bits.

    ``prints`` has distinct ``bits``, each with an id ``first``. Returns ids
    ``a`` and ``b``. Every returned link is a true one, and any two
    fingerprints within two bits are connected through the links.
    """
    visits = prints.select("bits", "first", F.explode(cells_within_one_step(segment_counts(F.col("bits")))).alias("cell"))
    meeting = visits.groupBy("cell").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low <> high")
    close = written(visits.join(meeting.select("cell"), "cell", "left_semi"), "close-prints")
    flips = F.array(F.col("bits"), *[
        F.col("bits").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)])
    here = F.filter(flips, lambda value: segment_counts(value) == F.col("cell"))
    flipped = close.select("bits", "first", F.explode(here).alias("value"))
    hubs = flipped.groupBy("value").agg(
        F.min(F.struct("first", "bits")).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return flipped.join(hubs, "value").where(
        (F.col("first") != F.col("hub.first"))
        & (F.bit_count(F.col("bits").bitwiseXOR(F.col("hub.bits"))) <= MAX_BITS)
    ).select(F.col("first").alias("a"), F.col("hub.first").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest doc_id reachable over links.
    Null and wordless texts have fingerprint zero and link like any other.
    Rows with a null id are grouped but never name a group, unless it has no
    other id. Columns other than ``doc_id`` and ``text`` are not read.
    """
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    prints = rows.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(prints.where("first is not null")))
    named = prints.join(groups, prints["first"] == groups["node"], "left").select(
        "bits", F.coalesce("root", "first").alias("component_id"))
    return rows.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the smallest id, of each near-duplicate group."""
    dropped = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped_id"), "left_anti")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
