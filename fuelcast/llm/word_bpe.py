"""Encoding and decoding with a word-level byte-pair vocabulary.

Reads the public JSON tokenizer format (lower-casing BPE whose pieces carry a
word-end mark). Within a word, the pieces and the merge ranks of neighbouring
pieces lie in two flat lists: the lowest rank is merged, its boundary goes,
and only the two ranks beside it are looked up again. Words are short, so
scanning the list beats a priority queue; the rare very long runs of letters
or symbols use one, with the same result.
"""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm.common import whole_text
from fuelcast.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
NO_MERGE = 1 << 30
SCANNED_PIECES = 100
CACHED_WORDS = 600_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe(dict):
    """A vocabulary, and a bounded cache from words, with their punctuation, to packed token ids."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocab = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.word_end = model["end_of_word_suffix"]
        self.letters = byte_letters()
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words_of = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        self.separators = regex.compile("[\x1c-\x1f]").search
        self.runs_of = regex.compile(r"\P{White_Space}+").findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        size = max([*self.vocab.values(), *self.special.values()]) + 1
        self.pieces = np.full(size, "", dtype=object)
        for piece, token in [*self.vocab.items(), *self.special.items()]:
            self.pieces[token] = piece

    def __missing__(self, word: str) -> bytes:
        parts = self.words_of(word)
        packed = self.encode_word(word) if parts == [word] else b"".join(map(self.__getitem__, parts))
        if len(word) <= SCANNED_PIECES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode_word(self, word: str) -> bytes:
        pieces = [self.letters[b] for b in word.encode()]
        pieces[-1] += self.word_end
        merge = self.merge_short if len(pieces) <= SCANNED_PIECES else self.merge_long
        ids = [self.vocab[p] for p in merge(pieces)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def rank(self, left: str, right: str) -> int:
        return self.ranks.get((left, right), NO_MERGE)

    def merge_short(self, pieces: list[str]) -> list[str]:
        get = self.ranks.get
        ranks = [get(pair, NO_MERGE) for pair in zip(pieces, pieces[1:])]
        while ranks and (lowest := min(ranks)) < NO_MERGE:
            i = ranks.index(lowest)
            pieces[i] += pieces.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get((pieces[i - 1], pieces[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = get((pieces[i], pieces[i + 1]), NO_MERGE)
        return pieces

    def merge_long(self, pieces: list[str]) -> list[str]:
        after = [*range(1, len(pieces) + 1)]
        before = [*range(-1, len(pieces) - 1)]
        queue = [(r, i) for i in range(len(pieces) - 1) if (r := self.rank(pieces[i], pieces[i + 1])) < NO_MERGE]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if not pieces[i] or j == len(pieces) or self.rank(pieces[i], pieces[j]) != rank:
                continue
            pieces[i] += pieces[j]
            pieces[j] = ""
            after[i] = after[j]
            if after[i] < len(pieces):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(pieces):
                    rank = self.rank(pieces[left], pieces[after[left]])
                    if rank < NO_MERGE:
                        heapq.heappush(queue, (rank, left))
        return [p for p in pieces if p]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if "<|" not in text:
            return self.encode_plain(text)
        parts = self.special_parts.split(text)
        return b"".join(struct.pack("<I", self.special[p]) if i % 2 else self.encode_plain(p)
                        for i, p in enumerate(parts))

    def encode_plain(self, text: str) -> bytes:
        # Lower-casing goes letter by letter, without the rule for a final sigma.
        lower = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split also breaks at U+001C to U+001F, which are no white space to the tokenizer.
        runs = self.runs_of(lower) if self.separators(lower) else lower.split()
        return b"".join(map(self.__getitem__, runs))

    def decode(self, ids: bytes) -> str:
        """The pieces of the tokens, word-end marks included, joined by spaces."""
        return " ".join(self.pieces[np.frombuffer(ids, dtype="<u4")])


@lru_cache(maxsize=2)
def load(definition: str) -> WordBpe:
    """One vocabulary per worker process, so its word cache outlives a task."""
    return WordBpe(definition)


def read_definition(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file's text, read once where the job starts."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def with_token_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``: binary, four little-endian bytes per token.

    A null or empty text has no tokens. Text is encoded whole, and strings of
    the vocabulary's special tokens become those tokens. Other columns stay;
    one named ``token_ids`` is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_dir))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(load(definition.value).encode)

    return docs.withColumn("token_ids", encode(whole_text()))


def with_decoded_text(tokens: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``tokens`` with ``decoded``: the pieces of ``token_ids`` joined by spaces."""
    definition = tokens.sparkSession.sparkContext.broadcast(read_definition(tokenizer_dir))

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(load(definition.value).decode)

    return tokens.withColumn("decoded", decode("token_ids"))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every row."""
    coded = with_decoded_text(with_token_ids(docs.select("doc_id", "text"), tokenizer_dir), tokenizer_dir)
    return coded.select(
        "doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded, as counts and digests."""
    return token_digests(read_table(spark, data_dir, "documents"))
