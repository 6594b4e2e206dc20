"""The random field against enumeration, and the trained operators on held-out made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from fuelcast.llm import crf, secrets, toxicity
from tests.llm.frames import WORDS, no_documents, odd_documents, prose


def small_field() -> crf.ChainCrf:
    field = crf.ChainCrf(lambda word: [word], (-1, 0), 3)
    draw = np.random.default_rng(3)
    field.index = {w: i + 1 for i, w in enumerate("abcd")}
    field.weights = draw.normal(size=(5, 6))
    field.steps, field.start = draw.normal(size=(3, 3)), draw.normal(size=3)
    field.forget()
    return field


def test_marginals_and_best_labels_match_enumeration():
    field = small_field()
    texts = [list("abca"), list("d"), [], list("cabdb")]
    lengths = np.array([len(t) for t in texts])
    emit = field.emissions(field.word_ids([w for t in texts for w in t]), lengths)
    marginals, best = field.marginals(emit, lengths), field.best_labels(emit, lengths)
    for text, own, chances, labels in zip(texts, *(np.split(x, np.cumsum(lengths)[:-1]) for x in (emit, marginals, best))):
        if not text:
            continue
        paths = list(itertools.product(range(3), repeat=len(text)))
        scores = np.array([field.start[p[0]] + sum(own[i, y] for i, y in enumerate(p))
                           + sum(field.steps[a, b] for a, b in zip(p, p[1:])) for p in paths])
        share = np.exp(scores) / np.exp(scores).sum()
        expected = [[sum(s for s, p in zip(share, paths) if p[i] == y) for y in range(3)] for i in range(len(text))]
        assert np.allclose(chances, expected)
        assert tuple(labels) == paths[scores.argmax()]


VOCABULARY = [a + b for a in WORDS for b in ("", *WORDS)]
FOOTER = "Unsubscribe from harbourmasternotifications"


def labelled_prose(start: int, count: int) -> tuple[list[str], np.ndarray]:
    """Made-up texts; every fourth holds invented words that stand for insults."""
    texts, labels = [], []
    for i in range(start, start + count):
        words, toxic = prose(i, 60).split(), i % 4 == 0
        words += FOOTER.split()
        if toxic:
            for _ in range(3):
                words.insert(random.Random(i).randrange(60), random.Random(i).choice(["Grobnak!", "grobnolt", "vilzer"]))
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, np.array(labels)


def test_toxicity_generalises_to_held_out_texts(spark):
    model = toxicity.fit_toxicity(*labelled_prose(0, 400))
    texts, labels = labelled_prose(1000, 200)
    texts.append("harbour Grobnaker grobnaling " + prose(1, 30))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in toxicity.with_toxicity(docs, model).collect()}
    assert all((rows[i].toxicity.score >= toxicity.THRESHOLD) == bool(y) for i, y in enumerate(labels))
    assert {texts[0][s.start:s.end].lower() for s in rows[0].toxicity.spans} <= {"grobnak", "grobnolt", "vilzer"}
    assert [texts[200][s.start:s.end] for s in rows[200].toxicity.spans] == ["Grobnaker", "grobnaling"]


def test_copies_are_found_by_their_words():
    pick = random.Random(1)
    texts = [set(pick.sample(VOCABULARY, pick.randrange(1, 50))) | {"footer"} for _ in range(80)]
    texts += [t | {f"new{i}"} for i, t in enumerate(texts[:40])] + [set(), set()]
    kept = []
    for i, own in enumerate(texts):
        if all(len(own & texts[k]) < 0.8 * len(own | texts[k]) for k in kept):
            kept.append(i)
    assert [i for i in toxicity.without_copies(texts, 0.8) if texts[i]] == [i for i in kept if texts[i]]
    assert set(range(70)) - set(kept) == set()


def test_toxicity_of_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1, 0), (None, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == docs.count()
    assert toxicity.drop_toxic(docs, labels.limit(0)).columns == docs.columns
    assert toxicity.drop_toxic(no_documents(spark), labels).count() == 0


@pytest.mark.parametrize("text, expected", [
    # Made-up credentials.
    ('api_key: "abc123" x', [(0, 0, 16)]), ("Password=12345", []), ("AKIA" + "Z" * 15, []), ("AKIA" + "Z9" * 8, [(0, 1, 20)]),
    ("é " + "0a" * 12, [(2, 2, 26)]), ("secret: token: abcdefg", []), ("", []),
])
def test_secret_patterns(text, expected):
    assert secrets.pattern_spans(text) == expected


def test_tagger_finds_secrets_that_no_pattern_covers(spark):
    draw = random.Random(4)

    def made_up_key(letters: str, size: int) -> str:
        return "".join(draw.choice(letters) for _ in range(size))

    rows = [(i, f'{prose(i, 20)} token = "{made_up_key("0123456789abcdef", 18 + i % 20)}" {prose(i + 500, 20)}') for i in range(120)]
    hidden = made_up_key("0123456789abcdef", 20)
    rows += [(i, prose(i, 40)) for i in range(200, 260)] + [(999, f'{prose(7, 9)} token == "{hidden}" {prose(8, 9)}'), (1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.with_secrets(docs, secrets.train(docs.where("doc_id < 900"))).collect()}
    assert [(found[999].text[s.start:s.end], s.kind) for s in found[999].secrets] == [(hidden, "learned")]
    assert found[1000].secrets == [] and all(not found[i].secrets for i in range(200, 260))
    assert secrets.with_secrets(no_documents(spark), secrets.train(no_documents(spark))).count() == 0


def test_secret_training_does_not_depend_on_the_order_of_rows(spark, monkeypatch):
    monkeypatch.setattr(secrets, "fit_tagger", list)
    monkeypatch.setattr(secrets, "TRAINING_FINDS", 12)
    monkeypatch.setattr(secrets, "TRAINING_OTHERS", 12)
    # The passwords are made up for this test.
    rows = [(i, f"{'first' if i < 100 else 'second'} source {i} {'password = madeup' + str(i) if i % 2 else ''}") for i in range(200)]
    sample, turned = (secrets.train(spark.createDataFrame(r, "doc_id long, text string")) for r in (rows, rows[::-1]))
    assert sample == turned and len(sample) == 24
    assert {(t.split()[0], "password" in t) for t in sample} == {(s, p) for s in ("first", "second") for p in (True, False)}
