"""Exact and near duplicates against plain comparisons."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import xxhash

from fuelcast.llm import components, exact_dedup, simhash
from tests.llm.frames import no_documents, odd_documents, prose


def test_exact_copies_compare_whole_texts(spark):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row.text or ""].append(row.doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    # Blocks of seven characters make the naming recurse many times.
    found = [tuple(r) for r in exact_dedup.exact_copies(docs, block_chars=7).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_texts_that_differ_only_in_block_order_stay_apart(spark):
    rows = [(i, a + b) for i, (a, b) in enumerate([("aaaa", "bbbb"), ("bbbb", "aaaa"), ("aaaa", "bbbb"), ("aaaa", "")])]
    texts = spark.createDataFrame(rows, "row_id long, body string")
    names = {r.row_id: r.identity for r in exact_dedup.name_texts(texts, block_chars=4).collect()}
    assert names[0] == names[2] and len(set(names.values())) == 3


def test_dropping_copies_keeps_one_row_of_each_text(spark):
    kept = exact_dedup.drop_exact_copies(odd_documents(spark))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 5, 6, 8, 8, 9, 10, 11, 12]
    assert kept.columns == odd_documents(spark).columns


def test_empty_tables_have_no_copies(spark):
    assert exact_dedup.exact_copies(no_documents(spark)).count() == 0
    assert simhash.near_duplicates(no_documents(spark)).count() == 0


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(spark):
    docs = odd_documents(spark)
    found = sorted((r.doc_id or 0, int(r.fingerprint, 16)) for r in simhash.near_duplicates(docs).collect())
    assert found == sorted((r.doc_id or 0, plain_fingerprint(r.text)) for r in docs.collect())


def test_links_connect_exactly_the_fingerprints_within_two_bits(spark):
    pick = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        value = pick.getrandbits(64)
        for _ in range(pick.randrange(1, 8)):
            prints.add(value)
            for _ in range(pick.randrange(1, 4)):
                value ^= 1 << pick.randrange(64)
    prints = sorted(prints)
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(rows, "bits long, first long"))
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 2 for r in links.collect())
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == root


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_a_changed_word_in_a_long_text_is_a_near_duplicate(spark):
    text = prose(9, 8000)
    rows = [(1, text), (2, text.replace(" ", "  ", 5)), (3, prose(10, 8000))]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
