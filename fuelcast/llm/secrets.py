"""Finding credentials in text: fixed patterns, and a tagger that learns from them.

Three patterns find assignments to telling names, access key ids and long
hexadecimal strings. A linear-chain conditional random field then tags every
token as the beginning of a secret, its inside, or neither. It sees each
token's shape and length, the words around it, and whether the file looks like
code, and decodes with the Viterbi algorithm. It is trained on texts in which
the patterns found something, and adds secrets that look alike but that no
pattern covers; what the patterns found always stays.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm import crf
from fuelcast.llm.common import by_length, whole_text, written
from fuelcast.sources.tables import read_table

ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
KINDS = ("assign", "access", "hex", "learned")
LEAST_VALUE, LEAST_ACCESS_KEY, LEAST_HEX = 6, 20, 24

#: Texts that training uses at most, with and without a pattern's find, and their length.
TRAINING_FINDS = 1500
TRAINING_OTHERS = 1500
TRAINING_CHARS = 20_000
CONTEXT = (-3, -2, -1, 0, 1)
#: A word is a cue if it comes shortly before so many secrets, and in this share of its uses.
LEAST_CUES, CUE_SHARE = 3, 0.2
OUTSIDE, BEGIN, INSIDE = range(3)

_assignment = re.compile(ASSIGNMENT, re.IGNORECASE | re.ASCII)
_access_key = re.compile(ACCESS_KEY)
_hex = re.compile(r"[0-9a-f]{%d,}" % LEAST_HEX)
_tokens = re.compile(r"[^\W_]+|[^\w\s]|_")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of everything the patterns find, sorted."""
    found = [(m.start(), 0, m.end()) for m in _assignment.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _access_key.finditer(text) if len(m[0]) >= LEAST_ACCESS_KEY]
    found += [(m.start(), 2, m.end()) for m in _hex.finditer(text)]
    return sorted(found)


def looks_like_code(text: str) -> bool:
    """Whether more than one character in forty is an operator or a bracket."""
    return sum(map(text.count, "=;{}()")) * 40 > len(text) > 0


def file_tokens(text: str) -> list[str]:
    """The words and symbols of a text, marked if the file looks like code."""
    tokens = _tokens.findall(text)
    return ["\t" + t for t in tokens] if looks_like_code(text) else tokens


def token_features(token: str) -> list[str]:
    """Shape and length of a token that is no plain word, and the word or symbol itself."""
    code, token = token[0] == "\t", token.lstrip("\t")
    if token.isalpha() and len(token) < LEAST_HEX or len(token) == 1:
        return ["=" + token.lower()]
    shape = "".join(kind for kind, there in (
        ("x", re.search("[g-z]", token)), ("h", re.search("[a-f]", token)), ("X", re.search("[A-Z]", token)),
        ("0", re.search("[0-9]", token))) if there)
    size = min(len(token).bit_length() * 2 + (len(token) * 4 >> len(token).bit_length() & 1), 14)
    return [f"shape {shape}", f"size {size}", f"{shape} {size}", *(["in code"] if code else [])]


class KnownTokens:
    """Whether a token can have features that the tagger knows."""

    def __init__(self, cues: set[str]):
        self.cues = cues

    def __call__(self, token: str) -> bool:
        word = token.lstrip("\t")
        return word.lower() in self.cues or len(word) > 1 and not (word.isalpha() and len(word) < LEAST_HEX)


def value_spans(text: str) -> list[tuple[int, int]]:
    """Places of the secret values themselves, without the names they are assigned to."""
    values = [m.span(2) for m in _assignment.finditer(text) if len(m[2]) >= LEAST_VALUE]
    return sorted({*values, *((start, end) for start, kind, end in pattern_spans(text) if kind)})


def fit_tagger(texts: list[str]) -> crf.ChainCrf:
    """Train on texts whose secrets are those that the patterns find."""
    sequences, around, uses = [], Counter(), Counter()
    for text in texts:
        tokens, spans = file_tokens(text), value_spans(text)
        starts, labels, last = [start for start, _ in spans], [], -1
        for m in _tokens.finditer(text):
            k = bisect_right(starts, m.start()) - 1
            inside = k >= 0 and m.start() < spans[k][1]
            labels.append((INSIDE if k == last else BEGIN) if inside else OUTSIDE)
            last = k if inside else -1
        uses.update(t.lstrip("\t").lower() for t in tokens)
        for i, label in enumerate(labels):
            if label == BEGIN:
                around.update({t.lstrip("\t").lower() for t in tokens[max(0, i - 3):i]})
        sequences.append((tokens, labels))
    known = KnownTokens({word for word, n in around.items() if n >= max(LEAST_CUES, CUE_SHARE * uses[word])})
    pieces: Counter = Counter()
    for tokens, labels in sequences:
        signs = [t if known(t) else "" for t in tokens]
        for i in range(0, len(signs), 32):
            pieces[tuple(signs[i:i + 32]), tuple(labels[i:i + 32])] += 1
    tagger = crf.fit(lambda t: token_features(t) if t else [], CONTEXT, 3, [t for signs, _ in pieces for t in signs],
                     np.array([len(signs) for signs, _ in pieces], dtype=np.int64),
                     np.array([y for _, labels in pieces for y in labels], dtype=np.int64), np.array([*pieces.values()]))
    tagger.features, tagger.screen = token_features, known
    return tagger


def train(docs: DataFrame) -> crf.ChainCrf | None:
    """Fit the tagger on a bounded number of texts, or return None if no pattern finds anything.

    Takes whole texts up to ``TRAINING_CHARS`` long in the order of a hash of
    id and text, so that the sample does not depend on how the table is laid out.
    """
    texts = docs.where(F.length("text") <= TRAINING_CHARS).select(F.xxhash64("doc_id", "text").alias("key"), "text")
    hit = F.col("text").rlike(f"(?i:{ASSIGNMENT})|{ACCESS_KEY}|[0-9a-f]{{{LEAST_HEX}}}")
    keys = written(texts.select("key", hit.alias("hit")).distinct(), "training-keys")
    chosen = keys.where("hit").sort("key").limit(TRAINING_FINDS).union(keys.where("not hit").sort("key").limit(TRAINING_OTHERS))
    sample = texts.join(F.broadcast(chosen), "key").groupBy("key", "hit").agg(F.min("text").alias("text")).collect()
    sample.sort(key=lambda r: (not r.hit, r.key))
    return fit_tagger([r.text for r in sample]) if sample and sample[0].hit else None


def learned_spans(texts: list[str], tagger: crf.ChainCrf) -> list[list[tuple[int, int]]]:
    """The secrets that the tagger finds in each text; it knows no other tokens than those that pass its screen."""
    tokens = [file_tokens(t) for t in texts]
    lengths = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
    ids = tagger.word_ids([t for doc in tokens for t in doc])
    doc = np.repeat(np.arange(len(tokens)), lengths)
    open_ = np.bincount(doc[ids > 0], minlength=len(tokens)) > 0
    lengths, ids = lengths[open_], ids[open_[doc]]
    labels = tagger.best_labels(tagger.emissions(ids, lengths), lengths)
    out: list[list[tuple[int, int]]] = [[] for _ in texts]
    for i, own in zip(np.flatnonzero(open_), np.split(labels, np.cumsum(lengths)[:-1])):
        if own.any():
            places = [m.span() for m in _tokens.finditer(texts[i])]
            for k in np.flatnonzero(own):
                if own[k] == INSIDE and out[i] and k and own[k - 1]:
                    out[i][-1] = (out[i][-1][0], places[k][1])
                else:
                    out[i].append(places[k])
    return out


def with_secrets(docs: DataFrame, tagger: crf.ChainCrf | None) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``start``, ``end`` and ``kind``, by start and kind.

    Places are code points, ``end`` exclusive. Spans of the tagger that touch
    a pattern's find are left to the pattern. A null or empty text has none.
    Other columns stay; one named ``secrets`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def scan(texts: pd.Series) -> pd.Series:
        texts = texts.tolist()
        found = [pattern_spans(t) for t in texts]
        for portion in by_length(texts) if shared.value else ():
            for i, more in zip(portion, learned_spans([texts[i] for i in portion], shared.value)):
                found[i] = sorted(found[i] + [
                    (s, 3, e) for s, e in more if all(e <= start or end <= s for start, _, end in found[i])])
        return pd.Series([[{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in spans] for spans in found])

    return docs.withColumn("secrets", scan(whole_text()))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's finds: counts and a digest for the patterns, and all places."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != KINDS[3])
    return with_secrets(docs, train(docs)).select(
        "doc_id", *map(of_kind, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
