"""Toxic spans and document scores from a conditional random field.

The field tags every word of a text as clean or toxic. It learns from labelled
documents: word features that clearly favour toxic documents mark the labelled
tokens, and training generalises from them through word beginnings and endings.
The forward-backward marginals give each word's probability of being toxic;
a document's score is calibrated from them, and words above one half are its
offending spans.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm import crf
from fuelcast.llm.common import by_length, whole_text
from fuelcast.sources.tables import read_table

#: Labelled documents that training uses at most, per class, and their length.
TRAINING_DOCS = 1500
TRAINING_CHARS = 20_000
THRESHOLD = 0.3
HELD_OUT_OF_FOUR = 2
LEAST_EVIDENCE = 24.0
CHUNK_WORDS = 64
#: Training texts that share so much of their distinct words are copies.
COPY_SHARE = 0.8

_letters = re.compile(r"[^\W\d_]+")


def lower(text: str) -> str:
    """Lower case with unchanged length, so that places fit the original."""
    return text.replace("İ", "i").lower()


def word_features(word: str) -> tuple[str, ...]:
    """The word itself, its beginnings and its ending."""
    return word + "=", word[:3], word[:4], word[:5], word[:6], "=" + word[-4:]


def telling_features(docs: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Features whose documents are toxic far more often than chance allows.

    Compares document frequencies by the log-likelihood ratio.
    """
    seen = [Counter(), Counter()]
    known = {w: word_features(w) for words in docs for w in words}
    for words, label in zip(docs, toxic):
        seen[label].update({f for w in set(words) for f in known[w]})
    totals = np.bincount(toxic, minlength=2).astype(float)
    out = set()
    for feature, hits in seen[1].items():
        misses = seen[0][feature]
        share = (hits + misses) / totals.sum()
        if hits / totals[1] > 10 * (misses + 0.5) / max(totals[0], 1):
            ratio = hits * log(hits / totals[1] / share) + (misses and misses * log(misses / totals[0] / share))
            left = totals - (misses, hits)
            rest = 1 - share
            ratio += sum(n * log(n / t / rest) for n, t in zip(left, totals) if n > 0 and rest > 0)
            if 2 * ratio >= LEAST_EVIDENCE:
                out.add(feature)
    return out


class TellingWords:
    """Whether a word can have a telling feature, from its first and last letters alone."""

    def __init__(self, starts: set[str], endings: set[str]):
        self.starts, self.endings = starts, endings

    def __call__(self, word: str) -> bool:
        return word[:3] in self.starts or word[-4:] in self.endings


class ToxicityModel:
    """The trained field and the calibration of document scores."""

    def __init__(self, field: crf.ChainCrf, calibration: np.ndarray):
        self.field, self.calibration = field, calibration

    def word_odds(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        ids = self.field.word_ids([w for words in texts for w in words])
        return self.field.marginals(self.field.emissions(ids, lengths), lengths)[:, 1], lengths

    def scores(self, chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence(chances, lengths) @ self.calibration, -30, 30)))


def evidence(chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: one, the log-odds of its likeliest word, and the log of the expected toxic words."""
    doc = np.repeat(np.arange(len(lengths)), lengths)
    top = np.full(len(lengths), 1e-6)
    np.maximum.at(top, doc, chances)
    top = np.clip(top, 1e-6, 1 - 1e-6)
    expected = np.bincount(doc, np.where(chances > 0.05, chances, 0), len(lengths))
    return np.stack([np.ones(len(lengths)), np.log(top / (1 - top)), np.log1p(expected)], axis=1)


def without_copies(texts: list[set[str]], alike: float = COPY_SHARE) -> list[int]:
    """Places of the texts that share less than ``alike`` of their words with every text kept before.

    Two texts that share more have one of their rarest words in common, so
    only texts that meet there are compared.
    """
    uses = Counter(word for words in texts for word in words)
    kept, holding = [], defaultdict(list)
    for i, words in enumerate(texts):
        rarest = sorted(words, key=lambda w: (uses[w], w))[:len(words) - ceil(alike * len(words)) + 1]
        near = {k for word in rarest for k in holding[word] if alike * len(words) <= len(texts[k]) <= len(words) / alike}
        if all(len(words & texts[k]) * (1 + alike) < alike * (len(words) + len(texts[k])) for k in near):
            kept.append(i)
            for word in rarest:
                holding[word].append(i)
    return kept


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Train on whole texts with document labels.

    Copies of one document would pass its rare words off as evidence, so only
    the first of them is used.
    """
    words_of = [_letters.findall(lower(t)) for t in texts]
    kept = [i for i in without_copies([set(words) for words in words_of]) if words_of[i]]
    docs, toxic = [words_of[i] for i in kept], np.asarray(toxic, dtype=np.int64)[kept]
    if not toxic.any():
        return ToxicityModel(crf.ChainCrf(word_features, (0,), 2), np.array([-10.0, 0.0, 0.0]))
    telling = telling_features(docs, toxic)
    signs = {w: " ".join(f for f in word_features(w) if f in telling) for w in {w for words in docs for w in words}}
    pieces = Counter((tuple(signs[w] for w in words[i:i + CHUNK_WORDS]), int(label))
                     for words, label in zip(docs, toxic) for i in range(0, len(words), CHUNK_WORDS))
    tokens = [sign for signs, _ in pieces for sign in signs]
    gold = np.array([int(label and sign != "") for signs, label in pieces for sign in signs], dtype=np.int64)
    field = crf.fit(str.split, (0,), 2, tokens, np.array([len(signs) for signs, _ in pieces], dtype=np.int64), gold,
                    np.array([*pieces.values()]))
    field.features = word_features
    starts, endings = {f[:3].rstrip("=") for f in telling if f[0] != "="}, {f[1:] for f in telling if f[0] == "="}
    field.screen = TellingWords(starts, endings)
    model = ToxicityModel(field, np.zeros(3))
    found = evidence(*model.word_odds(docs))
    weights, goal = np.array([-2.0, 0.5, 0.5]), toxic
    for _ in range(50):  # logistic regression by Newton's method, slightly penalised
        chance = 1 / (1 + np.exp(-np.clip(found @ weights, -30, 30)))
        slope = found.T @ (goal - chance) - 0.5 * weights
        bend = (found * (chance * (1 - chance))[:, None]).T @ found + 0.5 * np.eye(3)
        weights = weights + np.linalg.solve(bend, slope)
    model.calibration = weights
    model.field.forget()
    return model


def is_held_out(doc_id):
    """Documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == HELD_OUT_OF_FOUR


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on a bounded sample of the labelled rows.

    Takes up to ``TRAINING_DOCS`` documents of each class in the order of a
    hash of their id, whole, leaving out held-out ids and texts longer than
    ``TRAINING_CHARS``. Without a toxic label every text scores near zero.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = None
    for label in (0, 1):
        some = usable.where(F.col("toxic") == label).select("doc_id", "toxic").sort(
            F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
        chosen = some if chosen is None else chosen.union(some)
    sample = docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS).join(
        F.broadcast(chosen), "doc_id").sort("doc_id", "text").limit(2 * TRAINING_DOCS).toPandas()
    return fit_toxicity(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=np.int64))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``: ``score`` and the offending ``spans``.

    Spans are ``start`` (inclusive) and ``end`` (exclusive) in code points.
    Null and empty texts have no spans and the lowest score. Other columns
    stay; one named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        texts, scores, spans = texts.tolist(), np.zeros(len(texts)), [[] for _ in texts]
        for portion in by_length(texts):
            chances, lengths = shared.value.word_odds([_letters.findall(lower(texts[i])) for i in portion])
            scores[portion] = shared.value.scores(chances, lengths)
            for i, own in zip(portion, np.split(chances, np.cumsum(lengths)[:-1])):
                if len(own) and own.max() >= 0.5:
                    places = [m.span() for m in _letters.finditer(lower(texts[i]))]
                    spans[i] = [dict(zip(("start", "end"), places[at])) for at in np.flatnonzero(own >= 0.5)]
        return pd.DataFrame({"score": scores, "spans": spans})

    return docs.withColumn("toxicity", judge(whole_text()))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    kept = with_toxicity(docs.select(F.struct("*").alias("_row"), "text"), train(docs, labels))
    return kept.where(F.col("toxicity.score") < threshold).select("_row.*")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score and verdict, and whether its label was withheld."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("toxicity.spans").alias("n_spans"))
