"""Piece counts against all segmentations of short words and against a public unigram tokenizer."""

from __future__ import annotations

import itertools
import re

from tokenizers import Tokenizer
from tokenizers.models import Unigram

from fuelcast.llm.token_counts import WORD_START, PieceCounter, read_pieces, with_token_counts


def test_counts_match_all_segmentations():
    pieces = {"a": -3.0, "b": -3.0, "ab": -5.0, "ba": -4.0, "aba": -7.0, "bab": -9.0}
    counter = PieceCounter(pieces)
    for word in map("".join, itertools.product("abx", repeat=5)):
        ways = []
        for cuts in itertools.product([0, 1], repeat=4):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [5]
            parts = [word[s:e] for s, e in zip([0, *ends], ends)]
            if all(p in pieces or p == "x" for p in parts):
                ways.append((sum(pieces.get(p, -19.0) for p in parts), [len(p) for p in reversed(parts)]))
        assert counter.count_word(word) == len(max(ways)[1])


def public_count(pieces: dict[str, float]):
    in_bytes = [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    public = Tokenizer(Unigram([("<unk>", 0.0), *in_bytes, *pieces.items()], 0, True))
    return lambda text: len(public.encode(WORD_START + text.replace(" ", WORD_START)).ids) if text else 0


def test_no_piece_crosses_a_word_start_line_break_or_tab():
    assert not [p for p in read_pieces() if re.search(f"[\n\t]|[^{WORD_START}]{WORD_START}", p)]


def test_white_space_counts():
    pieces = read_pieces()
    count, counter = public_count(pieces), PieceCounter(pieces)
    code = "def f(x):\n    if x:\n\t\treturn  x\r\n\r\n" + " " * 40 + "# end \n"
    for text in (code, " ", "\n", " \n\t ", "a\n b", "a \nb", "a\u00a0b\u3000\x0b\x1cc", " " * 1000 + "x"):
        assert counter.count(text) == count(text), text[:20]
    assert counter.count("a\n\n\tb") == counter.count("a") + 3 + counter.count_word("b")


def test_counts_match_the_public_tokenizer_on_odd_and_long_texts():
    pieces = read_pieces()
    count, counter = public_count(pieces), PieceCounter(pieces)
    for text in ("", " \n", "a", "Straße naïve 東京都 🙂🙂 ́x", "ba" * 5000, "x" * 101, "▁▁ ▁", "0" * 40 + "🙂" * 40):
        assert counter.count(text) == count(text), text[:20]


def test_counts_match_the_public_tokenizer_on_documents(spark, sf0001):
    count = public_count(read_pieces())
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang")
    for row in with_token_counts(docs).collect():
        assert row["n_tokens"] == count(row["text"] or "")


def test_null_and_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, None, 9), (1, "", 9), (None, "one", 9), (None, "one", 9)], "doc_id long, text string, n_tokens int")
    counts = sorted(r["n_tokens"] for r in with_token_counts(docs).collect())
    assert counts[:2] == [0, 0] and counts[2] == counts[3] > 0
    assert with_token_counts(docs.limit(0)).count() == 0
