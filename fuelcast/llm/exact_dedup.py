"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of a fixed number of characters. The distinct
blocks are sorted within their partitions and numbered, and then adjacent pairs
of numbers are sorted and numbered in turn until each text is down to one number. Two texts get the
same number exactly when they are identical: names come from comparing the
blocks themselves, never from a hash, so there are no collisions.

Only texts that share their length and a 64-bit hash with another row are
named. All others are certainly unique, and their text never needs comparing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm.common import whole_text, written
from fuelcast.sources.tables import read_table

BLOCK_CHARS = 16384


def _named(keys: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Number the distinct rows of ``keys``, as column ``name``.

    Equal rows meet in one partition by hash; sorted there, they get that
    partition's next numbers. No global sort is needed, whose sampling would
    send blocks of text to the driver.
    """
    distinct = keys.select(*columns).distinct().sortWithinPartitions(*columns)
    return written(distinct.withColumn(name, F.monotonically_increasing_id()), "block-names")


def name_texts(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One collision-free integer ``identity`` per row of ``texts``.

    ``texts`` has a unique ``row_id`` and a non-null ``body``. The number of
    passes grows with the logarithm of the longest text.
    """
    starts = F.sequence(F.lit(0), F.floor(F.greatest(F.length("body") - 1, F.lit(0)) / block_chars))
    blocks = texts.select("row_id", F.explode(starts).alias("place"), "body").select(
        "row_id", "place",
        F.col("body").substr(F.col("place").cast("int") * block_chars + 1, F.lit(block_chars)).alias("block"))
    names = _named(blocks, ["block"], "identity")
    parts = written(blocks.join(names, "block").select("row_id", "place", "identity"), "block-ids")
    last = parts.agg(F.max("place")).first()[0] or 0
    while last > 0:
        half = F.col("place") % 2
        pairs = parts.groupBy("row_id", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(half == 0, F.col("identity"))).alias("left"),
            F.coalesce(F.max(F.when(half == 1, F.col("identity"))), F.lit(-1)).alias("right"))
        names = _named(pairs, ["left", "right"], "identity")
        parts = written(pairs.join(names, ["left", "right"]).select("row_id", "place", "identity"), "block-ids")
        last //= 2
    return parts.select("row_id", "identity")


def exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group rows of ``docs`` with identical ``text`` and choose the one that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's
    largest doc_id), ``group_size``, ``kept`` and ``text_sha256``. A null text
    counts as empty. Rows that repeat both id and text are one document seen
    twice and share their decision. A null id stays only if its whole group
    has none. Columns other than ``doc_id`` and ``text`` are not read.
    """
    rows = docs.select("doc_id", whole_text().alias("body"))
    key = {"chars": F.length("body"), "hash": F.xxhash64("body")}
    keyed = written(rows.select("doc_id", F.sha2("body", 256).alias("text_sha256"),
                                *[c.alias(k) for k, c in key.items()]), "text-keys")
    groups = keyed.groupBy("chars", "hash").agg(F.count(F.lit(1)).alias("n"))
    shared = groups.where("n > 1").drop("n")
    alone = keyed.join(groups.where("n = 1").drop("n"), ["chars", "hash"], "left_semi").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    suspects = written(
        rows.withColumns(key).join(shared, ["chars", "hash"], "left_semi")
        .select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "body"), "texts-to-name")
    identified = suspects.select("row_id", "doc_id", F.sha2("body", 256).alias("text_sha256")).join(
        name_texts(suspects, block_chars), "row_id")
    keepers = identified.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return alone.unionByName(
        identified.join(keepers, "identity").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row with a larger id repeats."""
    dropped = exact_copies(docs).where(~F.col("kept")).select(
        F.col("doc_id").alias("_dropped_id"), F.col("text_sha256").alias("_dropped_sha")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("_dropped_id")) & (
        F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == F.col("_dropped_sha"))
    return docs.join(dropped, same, "left_anti")


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_copies(read_table(spark, data_dir, "documents"))
