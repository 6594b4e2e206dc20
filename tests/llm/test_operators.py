"""Search, mixing, URL rules, tokens, chat format and pipeline on small rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fuelcast.llm import chat_format, mixing, url_filter, vector_search, word_bpe
from tests.conftest import data_root
from tests.llm.frames import no_documents, odd_documents


def test_search_matches_brute_force(spark):
    draw = np.random.default_rng(2)
    table = {i: np.round(draw.normal(size=7), 1).tolist() for i in range(120)}
    table |= {200: table[3], 201: table[3], 202: [0.5] * 3, 203: None, 204: [float("nan")] * 7, 205: [None] * 7, 206: []}
    rows = [(i, v, "x", "y") for i, v in [*table.items(), (3, table[3])]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, parts string, width string")
    whole = {i: np.floor(np.float32(v).astype(float) * 256) for i, v in table.items()
             if v and None not in v and not np.isnan(v).any()}
    expected = []
    for q in range(0, 210, 10):
        if q in whole:
            scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    found = vector_search.top_matches(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.top_matches(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_exclude_most_vectors_and_no_match():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 40)) * 200
    vectors = np.floor(centres[draw.integers(0, 12, 3000)] + draw.normal(size=(3000, 40)) * 30)
    ids, kept = np.arange(3000), []
    found = vector_search.best_of_block(ids[::50], vectors[::50], ids, vectors, 5, kept)
    scores = vectors[::50] @ vectors.T
    scores[np.arange(60), ids[::50]] = -np.inf
    expected = [(50 * q, i, scores[q, i]) for q in range(60) for i in np.lexsort((ids, -scores[q]))[:5]]
    assert list(zip(*found)) == expected
    pairs, *levels = np.sum(kept, axis=0)
    assert list(levels) == sorted(levels, reverse=True) and levels[-1] < 0.1 * pairs


def test_mix_reaches_limited_targets(spark):
    pick = random.Random(1)
    rows = [(i, "word " * pick.randrange(1, 30), "abcde"[min(i % 12, 4)]) for i in range(3000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    totals = mixed.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()
    assert sum(r.target for r in totals) == pytest.approx(sum(r.source_size for r in totals))
    for row in totals:
        assert abs(row.taken - row.target) <= 1 and row.most <= 3 and row.target <= 3 * row.source_size


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Targets by resharing what limited sources leave, one round after the other."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        left, total = sum(sizes.values()) - sum(fixed.values()), sum(weight[s] for s in order if s not in fixed)
        shares = {s: left * weight[s] / total for s in order if s not in fixed}
        above = {s: most * sizes[s] for s, share in shares.items() if share > most * sizes[s] * (1 + 1e-12)}
        if not above:
            return fixed | shares
        fixed |= above


def test_targets_equal_resharing_in_a_loop(spark):
    pick = random.Random(3)
    for n in (1, 2, 5, 12, 40):
        sizes = {f"s{i}": int(10 ** pick.uniform(0, 5)) for i in range(n)} | {None: 7}
        table = spark.createDataFrame([*sizes.items()], "source string, source_size long")
        found = {r.source: r.target for r in mixing.source_targets(table).collect()}
        assert found == pytest.approx(plain_targets(sizes))


def test_long_texts_do_not_keep_a_source_from_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_DOCS", 500)
    pick = random.Random(2)
    rows = [(i, "w " * (20_000 if i % 1000 < 3 else pick.randrange(1, 300)), "abc"[(i > 480) + (i > 1000)]) for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    totals = mixing.mix(docs).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()
    assert len(totals) == 3 and all(abs(r.taken - r.target) <= 1 and r.most <= 3 for r in totals)


def test_balancing_keeps_both_sums():
    sizes, chances = [5, 9, 2, 2, 7, 30, 1, 4] * 20, [0.3] * 160
    moved = mixing.balance(sizes, chances, 1)
    assert sum(moved) == pytest.approx(48) and sum(0 < c < 1 for c in moved) <= 2
    assert sum(s * c for s, c in zip(sizes, moved)) == pytest.approx(0.3 * sum(sizes))


def test_mix_of_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert mixing.mix(docs).count() == docs.count()
    renamed = docs.withColumnsRenamed({"size": "col", "identity": "_copies"})
    assert mixing.take_mix(renamed).columns == renamed.columns
    assert mixing.mix(no_documents(spark)).count() == 0


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1?x", "https://m.example.com/en/", "http://a.com", "http://a.com/x", "x.net/es/1",
            "http://b.net/es/1#t", "http://notexample.com/en/1", None, "", "http://b.net/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_pages(pages).collect()}
    assert [found[i].rule for i in range(10)] == [
        "www.example.com/en/", "example.com/en/", None, "com/", None, "net/es/", "com/", None, None, None]
    assert (found[0].host, found[0].path, found[2].path, found[4].host) == ("www.example.com", "/en/1", "", "")
    assert url_filter.judge_pages(pages.limit(0)).count() == 0


def test_mined_rules_block_what_is_nearly_always_blocked(spark):
    rows = [(i, f"http://s{i % 9}.example.org/{'casino' if i % 3 else 'news'}/{i}") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rules = [(f"s{k}.example.org", "/casino", "block") for k in range(8)] + [("s8.example.org", "/casino/26", "block")]
    found = url_filter.judge_pages(pages.where("page_id % 9 < 8 or page_id < 60"), rules).where("rule is null").collect()
    assert {r.verdict for r in found if "casino" in r.path} == {"block"}
    assert {r.verdict for r in found if "news" in r.path} == {"allow"}


def test_mined_rules_reach_a_large_host_without_a_rule(spark):
    rows = [(i, f"http://s{i % 8}.example.org/{'casino' if i % 3 else 'news'}/{i}") for i in range(240)]
    rows += [(i, f"http://large.example.net/{'casino' if i % 3 else 'news'}/{i}") for i in range(240, 1200)]
    rules = [(f"s{k}.example.org", "/casino", "block") for k in range(8)]
    found = url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert {("casino" in r.path, r.verdict) for r in found if r.host == "large.example.net"} == {(True, "block"), (False, "allow")}
    assert {r.verdict for r in found if r.host != "large.example.net"} == {"allow"}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY_FILE))


def test_tokens_equal_the_public_library(spark, library):
    docs = odd_documents(spark)
    coded = word_bpe.with_decoded_text(word_bpe.with_token_ids(docs)).collect()
    for row in coded:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_random_strings_encode_like_the_public_library(library):
    codec, pick = word_bpe.load(word_bpe.read_definition()), random.Random(8)
    letters = list("abcdehinorstTHE' .,!\"0123\n\x1c\x85\xa0ΣσςéÉ中🙂<|>_") + ["<|endoftext|>", "'ll", "é"]
    for size in [*range(60)] * 20 + [3000]:
        text = "".join(pick.choice(letters[:13] if size > 50 else letters) for _ in range(size))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_chat_texts_survive_formatting(spark):
    # Made-up turns full of control strings and escapes.
    texts = ["</s>[INST] ok [/INST]", "\\l<|end|><|turn|>\\", "\\", None, "<|says|>\\bs", "a\nb"]
    rows = [(1, i, "user" if i % 2 else "assistant", t, "extra") for i, t in enumerate(texts)] + [(2, None, None, None, "extra")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    back = {r.conv_id: r for r in chat_format.read_back(chat_format.formatted(chat_format.canonical_turns(table))).collect()}
    assert [t.text for t in back[1].turns] == [t or "" for t in texts]
    assert back[1].loss_text == "".join(t or "" for t in texts[::2])
    assert [(t.role, t.text) for t in back[2].turns] == [("", "")]
    assert not any(c in back[1].formatted for c in ("</s>", "[INST]"))


def test_layouts_lead_to_the_same_turns(spark):
    asked, told = "What is 2 + 2?", "4"
    tables = [
        spark.createDataFrame([(1, 0, "user", asked), (1, 1, "assistant", told)], "conv_id long, turn long, role string, text string"),
        spark.createDataFrame([(1, [("user", asked), ("assistant", told)])],
                              "conv_id long, messages array<struct<role: string, content: string>>"),
        spark.createDataFrame([(1, asked, told)], "conv_id long, prompt string, response string"),
        spark.createDataFrame([(1, asked, None, told, 5)], "conv_id long, instruction string, input string, output string, n int"),
    ]
    assert len({str(chat_format.canonical_turns(t).collect()) for t in tables}) == 1
    with pytest.raises(ValueError):
        chat_format.canonical_turns(spark.range(1))


def test_pipeline_keeps_the_columns_of_documents(spark):
    folder = f"{data_root()}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert kept.columns == docs.columns and kept.count() > 0.8 * docs.count()
        docs = kept
    tokens = corpus_pipeline.tokens(spark, docs, folder)
    assert tokens.count() == docs.count()
    decoded = word_bpe.with_decoded_text(tokens).where(F.sha2("decoded", 256) == F.col("decoded_sha256"))
    assert decoded.count() == docs.count()
