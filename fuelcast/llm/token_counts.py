"""Token counts under a unigram vocabulary, without building the tokens.

The whole text counts, white space included: spaces are written as the mark
that begins a word, and one such mark precedes the text. It is cut before word
starts and around line breaks and tabs, which no piece crosses, so the parts
can be counted one by one.

Aho-Corasick lists the vocabulary pieces that end at each position of a part.
Dynamic programming then carries only the best score and its number of pieces,
for as many positions back as the longest piece reaches. Of equal scores the
one whose last piece is longest wins, as in the public tokenizers. A character
that no piece covers costs ten more than the worst piece and is written as one
piece per byte.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm.common import whole_text
from fuelcast.sources.tables import read_table

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
#: Longer parts are counted each time, so that the remembered ones take bounded memory.
REMEMBERED_CHARS = 100

_parts = re.compile(rf"[\n\t]|{WORD_START}*[^{WORD_START}\n\t]+|{WORD_START}+")


def read_pieces(tokenizer_dir: str | None = None) -> dict[str, float]:
    """The vocabulary's ordinary pieces with their scores."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


class PieceCounter:
    """Counts the pieces of texts; frequent words, with the spaces before them, are remembered."""

    def __init__(self, pieces: dict[str, float]):
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.kept = max(map(len, pieces)) + 1
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.remembered = lru_cache(maxsize=200_000)(self.count_word)

    def count_word(self, word: str) -> int:
        scores, counts = deque([0.0], self.kept), deque([0], self.kept)
        matches = self.matches.iter(word)
        end, match = next(matches, (-1, None))
        for at, letter in enumerate(word):
            best, count, size = -inf, 0, 0
            # The longest match comes first, so it wins if scores are equal.
            while end == at:
                size, score = match
                score += scores[-size]
                if score > best:
                    best, count = score, counts[-size] + 1
                end, match = next(matches, (-1, None))
            if size != 1 and scores[-1] + self.unknown > best:
                best, count = scores[-1] + self.unknown, counts[-1] + len(letter.encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str) -> int:
        marked = WORD_START + text.replace(" ", WORD_START) if text else ""
        return sum((self.remembered if len(part) <= REMEMBERED_CHARS else self.count_word)(part)
                   for part in _parts.findall(marked))


def with_token_counts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``: the pieces of the whole text, white space included.

    Null and empty texts have none. Other columns stay; one named ``n_tokens``
    is replaced.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(tokenizer_dir))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(pieces.value)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    return docs.withColumn("n_tokens", count(whole_text()))


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens."""
    return with_token_counts(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
