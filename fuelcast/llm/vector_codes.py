"""Compressing vectors to short codes with exact integer arithmetic.

Vectors are rounded down to integers and cut into parts. Each part position has
a codebook of typical parts, fitted by k-means; a vector's code names the
nearest entry at each position. Distances come from matrix products, which
floating-point hardware computes fast but only up to 2 to the 53rd exactly. So
integers are broken into limbs small enough for their products, and the limbs'
products are put together again as 64-bit integers.

Fitting passes over the vectors once per round. Tasks return sums per codebook
entry, never vectors, so the driver only sees as many numbers as the codebooks
hold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm.common import written
from fuelcast.sources.tables import read_table

SCALE = 256
PARTS = 16
#: Entries of each codebook; a code has one byte per part, so 256 at most.
ENTRIES = 64
ROUNDS = 2
ROWS_AT_ONCE = 4096


def whole_numbers(vector: Column) -> Column:
    """The components times ``SCALE``, rounded down; null if the vector or any component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def limbs(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """``values`` as digits of ``bits`` bits, lowest first; the last one carries the sign."""
    while len(values) and values.size and max(values.max(), -values.min()) > 1 << bits:
        yield (values & ((1 << bits) - 1)).astype(np.float64)
        values = values >> bits
    yield values.astype(np.float64)


def exact_products(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The matrix product of 64-bit integers, exact wherever it fits 64 bits."""
    bits = (53 - rows.shape[1].bit_length()) // 2
    total = np.zeros((rows.shape[0], columns.shape[1]), dtype=np.int64)
    right = list(limbs(columns, bits))
    for i, a in enumerate(limbs(rows, bits)):
        for j, b in enumerate(right):
            if bits * (i + j) < 64:
                total += (a @ b).astype(np.int64) << bits * (i + j)
    return total


def nearest_entries(vectors: np.ndarray, codebooks: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest codebook entry, the first of equal ones, and each vector's summed squared distance."""
    codes = np.zeros((len(vectors), len(codebooks)), dtype=np.uint8)
    errors = np.zeros(len(vectors), dtype=np.int64)
    for p, (part, book) in enumerate(zip(np.array_split(vectors, len(codebooks), axis=1), codebooks)):
        distances = (part * part).sum(axis=1)[:, None] + (book * book).sum(axis=1) - 2 * exact_products(part, book.T)
        codes[:, p] = distances.argmin(axis=1)
        errors += distances[np.arange(len(part)), codes[:, p]]
    return codes, errors


def _matrices(vectors: pa.ListArray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and rows of the vectors with ``width`` components, some at a time."""
    fits = np.flatnonzero(vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == width)
    for start in range(0, len(fits), ROWS_AT_ONCE):
        places = fits[start:start + ROWS_AT_ONCE]
        yield places, vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).reshape(len(places), width)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part position, fitted by k-means on every usable vector.

    ``vectors`` has ``vec_id`` and ``embedding``. The parts of the vectors with
    the smallest ids are the first entries. Each round assigns every part to
    its nearest entry and replaces the entry by the rounded-down mean of its
    parts; entries without any stay. Repeated rows count as often as they
    occur. If vectors differ in length, the most frequent length is fitted.
    A table without usable vectors has empty codebooks.
    """
    rows = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("whole")).where("whole is not null")
    usual = rows.groupBy(F.size("whole").alias("width")).count().sort(F.desc("count"), "width").first()
    if usual is None:
        return [np.zeros((0, 0), dtype=np.int64)] * parts
    width = usual.width
    rows = rows.where(F.size("whole") == width)
    first = np.array([r.whole for r in rows.sort("vec_id", "whole").limit(entries).collect()], dtype=np.int64)
    codebooks = np.array_split(first.reshape(-1, width) if width else first, parts, axis=1)
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # One more column than components: it counts the parts.
            sums = [np.zeros((len(book), book.shape[1] + 1), dtype=np.int64) for book in shared.value]
            for batch in batches:
                for _, own in _matrices(batch.column(0), width):
                    codes, _ = nearest_entries(own, shared.value)
                    for p, part in enumerate(np.array_split(own, len(sums), axis=1)):
                        np.add.at(sums[p], codes[:, p], np.column_stack([part, np.ones(len(part), dtype=np.int64)]))
            flat = np.concatenate([s.ravel() for s in sums])
            used = np.flatnonzero(flat)
            yield pa.record_batch({"slot": pa.array(used), "total": pa.array(flat[used])})

        totals = rows.select("whole").mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(
            F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
        found = {r.slot: int(r.total) for r in totals.collect()}
        codebooks, at = [book.copy() for book in codebooks], 0
        for book in codebooks:
            for entry in book:
                count = found.get(at + len(entry), 0)
                if count:
                    entry[:] = [found.get(at + i, 0) // count for i in range(len(entry))]
                at += len(entry) + 1
        shared.unpersist()
    return codebooks


def with_codes(vectors: DataFrame, codebooks: Sequence[np.ndarray]) -> DataFrame:
    """``vectors`` with ``code`` (a byte per part) and ``error``, the squared distance between vector and code.

    Both are null for vectors that are null, hold null or non-finite components
    or differ in length from the codebooks. Distances are exact while they fit
    a long. Other columns stay; those named ``code`` and ``error`` are replaced.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    @F.arrow_udf("code binary, error long")
    def encode(whole: pa.Array) -> pa.Array:
        codes, errors = np.full(len(whole), None, dtype=object), np.zeros(len(whole), dtype=np.int64)
        if len(shared.value[0]):
            for places, own in _matrices(whole, sum(book.shape[1] for book in shared.value)):
                found, errors[places] = nearest_entries(own, shared.value)
                codes[places] = [row.tobytes() for row in found]
        missing = np.array([c is None for c in codes], dtype=bool)
        return pa.StructArray.from_arrays(
            [pa.array(codes, type=pa.binary()), pa.array(errors, mask=missing)], names=["code", "error"])

    coded = vectors.select(F.struct("*").alias("_row"), encode(whole_numbers(F.col("embedding"))).alias("_coded"))
    kept = [F.col("_row")[c].alias(c) for c in vectors.columns if c not in ("code", "error")]
    return coded.select(*kept, "_coded.code", "_coded.error")


def decode(codes: np.ndarray, codebooks: Sequence[np.ndarray]) -> np.ndarray:
    """The vectors that rows of codes stand for, in the scale of the original components."""
    return np.concatenate([book[codes[:, p]] for p, book in enumerate(codebooks)], axis=1) / SCALE


def code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector's code and error, the error summed per label, and a digest of the codebooks.

    The sums per label are stored before the join, so that Spark knows their
    size: it broadcasts a small table and splits frequent labels otherwise.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    codebooks = fit_codebooks(vectors)
    usable = vectors.where(whole_numbers(F.col("embedding")).isNotNull())
    coded = written(with_codes(usable, codebooks).drop("embedding"), "vector-codes")
    labels = written(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    numbers = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))
