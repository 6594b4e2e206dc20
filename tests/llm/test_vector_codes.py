"""Vector codes against plain integer arithmetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from math import floor, isfinite

import numpy as np

from fuelcast.llm import vector_codes

VECTORS = "vec_id long, label long, embedding array<float>, code string, error string"


def plain_codes(rows, parts, entries, rounds):
    """Codebooks, and each vector's code and error, with loops over Python integers."""
    cut = [[v[i * len(v) // parts:(i + 1) * len(v) // parts] for i in range(parts)] for v in rows]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in cut:
            for p, part in enumerate(v):
                members[p, nearest(p, part)[1]].append(part)
        for (p, k), own in members.items():
            books[p][k] = [sum(xs) // len(own) for xs in zip(*own)]
    found = [[nearest(p, part) for p, part in enumerate(v)] for v in cut]
    return books, [(bytes(k for _, k in f), sum(e for e, _ in f)) for f in found]


def test_products_of_large_integers_are_exact():
    draw = np.random.default_rng(1)
    for size in (10, 10**6, 2**29, 2**31 - 1):
        rows, columns = draw.integers(-size, size, (5, 3)), draw.integers(-size, size, (3, 4))
        exact = rows.astype(object) @ columns.astype(object)
        assert (vector_codes.exact_products(rows, columns).astype(object) - exact == 0).all()


def test_codes_match_plain_arithmetic(spark):
    draw = np.random.default_rng(3)
    table = [(i, i % 3 or None, np.round(draw.normal(size=8) * (10**5 if i % 7 == 0 else 1), 2).tolist()) for i in range(150)]
    table += [(200, 1, table[3][2]), (201, 1, table[3][2])]
    odd = [(300, 1, None), (301, 1, [None] * 8), (302, None, [float("nan")] * 8), (303, 2, [float("inf")] + [0.0] * 7),
           (304, 2, []), (-5, 2, [1.0] * 3)]
    vectors = spark.createDataFrame([(*row, "x", "y") for row in table + odd], VECTORS)
    whole = [[floor(256 * float(np.float32(x))) for x in v] for _, _, v in table]
    books, expected = plain_codes(whole, 4, 16, 2)
    fitted = vector_codes.fit_codebooks(vectors, parts=4, entries=16)
    assert [book.tolist() for book in fitted] == books
    coded = vector_codes.with_codes(vectors, fitted)
    assert sorted(coded.columns) == sorted(vectors.columns)
    found = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    assert found == {r[0]: (bytearray(c), e) for r, (c, e) in zip(table, expected)} | {r[0]: (None, None) for r in odd}


def test_decoding_gives_the_nearest_entries():
    draw = np.random.default_rng(4)
    vectors = draw.integers(-500, 500, (40, 6))
    books = np.array_split(vectors[:30], 3, axis=1)
    codes, errors = vector_codes.nearest_entries(vectors, books)
    back = vector_codes.decode(codes, books) * vector_codes.SCALE
    assert (((back - vectors) ** 2).sum(axis=1) == errors).all() and not errors[:30].any()


def test_no_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert vector_codes.with_codes(empty, vector_codes.fit_codebooks(empty)).count() == 0
    unusable = spark.createDataFrame([(1, 1, None, "", "")], VECTORS)
    assert vector_codes.with_codes(unusable, vector_codes.fit_codebooks(unusable)).first().code is None


def test_report_sums_errors_per_label(spark, tmp_path):
    draw = np.random.default_rng(5)
    rows = [(i, [1, 2, None][i % 3], draw.normal(size=32).tolist()) for i in range(90)] + [(90, 1, None)]
    assert all(isfinite(x) for _, _, v in rows if v for x in v)
    spark.createDataFrame(rows, "vec_id long, label long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r for r in vector_codes.code_report(spark, str(tmp_path)).collect()}
    whole = [[floor(256 * float(np.float32(x))) for x in v] for _, _, v in rows[:90]]
    books, expected = plain_codes(whole, 16, 64, 2)
    per_label = defaultdict(int)
    for (_, label, _), (_, error) in zip(rows, expected):
        per_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert {i: tuple(r) for i, r in found.items()} == {
        r[0]: (r[0], code.hex(), error, per_label[r[1]], digest) for r, (code, error) in zip(rows, expected)}
