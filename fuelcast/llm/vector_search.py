"""Exact top-k search by inner product, with multi-resolution bounds.

Vectors are rounded down to integers, so scores are exact. Every vector is
summarised by the mean and the deviation of each of its segments. For two
vectors these give a lower bound of their distance, which for known lengths is
an upper bound of their inner product:

    q . c  <=  sum over segments of  n * (mean_q * mean_c + dev_q * dev_c)

Before that, each block's vectors are turned so that their first axes carry most
of what tells them apart; turning changes no distance. The coarsest level takes
the first few axes as segments of their own and all others as one; each finer
level splits more axes off. A query keeps those vectors that can still reach its
k-th best score so far, and only what it keeps after the last level is scored
exactly, on the integers. Queries and vectors meet in blocks of bounded size, and
no step needs more memory than one number per query and vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.llm.common import written
from fuelcast.sources.tables import read_table

SCALE = 256
BEST = 5
QUERY_EVERY = 50
BLOCK_QUERIES = 8192
BLOCK_VECTORS = 16384
#: Segments of each level, as shares of a vector's length.
SEGMENTS = (0.5, 0.75, 0.9)
QUERIES_AT_ONCE = 128


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the components times ``SCALE``, rounded down.

    Leaves out null and empty vectors and those with null or non-finite
    components. Of several vectors with one id, the greatest counts.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).groupBy("vec_id").agg(
        F.max(whole).alias("parts"))


def main_axes(vectors: np.ndarray) -> np.ndarray:
    """An orthogonal matrix that turns ``vectors`` so that the axes with the largest squares come first."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def summaries(turned: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that their dot product is the bound.

    All segments but the last are single axes, whose mean is the component
    itself and whose deviation is zero.
    """
    rest = turned[:, segments - 1:]
    mean = rest.mean(axis=1)
    deviation = np.sqrt(((rest - mean[:, None]) ** 2).sum(axis=1))
    return np.column_stack([turned[:, :segments - 1], mean * np.sqrt(rest.shape[1]), deviation])


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  best: int = BEST, kept: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``best`` highest scores of each query within a block, ties to the smaller id.

    ``kept``, if given, receives the number of pairs before the first level and after each.
    """
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    axes = main_axes(vectors)
    turned = queries @ axes, vectors @ axes
    sizes = sorted({max(1, int(vectors.shape[1] * share)) for share in SEGMENTS})
    levels = [tuple(summaries(side, n) for side in turned) for n in sizes]
    # What rounding may take from a bound, from the longest vectors of the block.
    slack = 1e-9 * (1 + np.sqrt((queries ** 2).sum(axis=1).max() * (vectors ** 2).sum(axis=1).max()))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(start, start + QUERIES_AT_ONCE)
        own = query_ids[part, None] == ids
        bounds = levels[0][0][part] @ levels[0][1].T
        bounds[own] = -np.inf
        first = min(len(ids), 16 * best)
        likely = np.argpartition(-bounds, first - 1, axis=1)[:, :first]
        sure = np.einsum("qd,qcd->qc", queries[part], vectors[likely])
        sure[np.take_along_axis(own, likely, axis=1)] = -np.inf
        floor = np.sort(sure, axis=1)[:, -best] if first >= best else np.full(len(sure), -np.inf)
        open_ = (bounds >= floor[:, None] - slack) & ~own
        counts = [open_.size, int(open_.sum())]
        for of_queries, of_vectors in levels[1:]:
            open_ &= of_queries[part] @ of_vectors.T >= floor[:, None] - slack
            counts.append(int(open_.sum()))
        if kept is not None:
            kept.append(counts)
        for query_id, query, mine in zip(query_ids[part], queries[part], open_):
            left = np.flatnonzero(mine)
            scores = vectors[left] @ query
            top = np.lexsort((left, -scores))[:best]
            found.append((np.full(len(top), query_id), ids[left[top]], scores[top]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    flat = table.column("parts").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(ids), -1).astype(np.float64)


def _search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
    columns = [np.zeros(0, dtype=np.int64)] * 3
    if queries.num_rows and vectors.num_rows:
        columns = best_of_block(*_matrix(queries), *_matrix(vectors))
    return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(("query_id", "vec_id", "score"), columns)})


def top_matches(vectors: DataFrame, is_query, best: int = BEST) -> DataFrame:
    """The highest-scoring other vectors of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``. Only vectors with equally many components are compared. Scores
    are exact while they stay below 2 to the 53rd.
    """
    rows = written(integer_vectors(vectors).withColumn("width", F.size("parts")), "integer-vectors")
    sizes = rows.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    blocks = max(-(-sizes[0] // BLOCK_VECTORS), min(vectors.sparkSession.sparkContext.defaultParallelism, -(-sizes[0] // 1024)), 1)
    query_blocks = max(-(-sizes[1] // BLOCK_QUERIES), 1)

    def one_of(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def all_of(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = rows.where(is_query).select("*", one_of(query_blocks).alias("q"), all_of(blocks).alias("v"))
    spread = rows.select("*", all_of(query_blocks).alias("q"), one_of(blocks).alias("v"))
    keys = ("width", "q", "v")
    found = queries.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(
        _search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best).select(
        "query_id", "rank", "vec_id", "score")


def top_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
