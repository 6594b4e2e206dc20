"""Divergence of sources against a count over whole texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from fuelcast.llm import source_divergence
from tests.llm.frames import WORDS, no_documents, odd_documents

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_divergence(rows, top):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [lowered(t) for t in re.findall(TERM, text or "")]
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, counts in documents.items():
        kept = [t for t, n in counts.items() if n >= 3]

        def chances(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 1) // (total + len(kept)) for t in kept}

        groups = {source: own for (of, source), own in uses.items() if of == lang}
        usual = chances(sum(groups.values(), Counter()))
        p = {source: chances(own) for source, own in groups.items()}
        for source, own in groups.items():
            pairs = [(-sum((p[source][t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in p.items() if other != source]
            terms = [(-((p[source][t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if own[t] and p[source][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


def test_divergence_matches_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", 20)
    pick = random.Random(4)
    rows = [(" ".join(pick.choices(WORDS, range(1, 17), k=40)) + " Über-ÜBER x y", pick.choice("ab"), pick.choice("stuv"))
            for _ in range(60)]
    # A source without kept terms, a language with none at all, nulls, and words that differ in case only.
    rows += [("1 2 3", "a", "numbers"), ("lonely", "c", "s"), ("", "c", "t"), (None, None, None), ("Amber AMBER", None, "s")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    found = source_divergence.divergence(docs, top_terms=5).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_divergence(rows, 5)


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    assert set(map(tuple, source_divergence.divergence(docs).collect())) == plain_divergence(rows, 200)
    assert source_divergence.divergence(no_documents(spark)).count() == 0


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "SPLIT_BYTES", 7)
    text = "Amber  birch, ÉTÉ amber-cedar " * 50
    expected = Counter(lowered(t).encode() for t in re.findall(TERM, text))
    assert source_divergence.count_terms(text.encode()) == expected
