"""Small tables and plain-Python rules for the corpus tests. All texts are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, identity string, size string"
WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll larch maple north ocean pearl".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ing", ","]) for _ in range(words))


def odd_documents(spark):
    """Nulls, empty and very long texts, ties, repeated rows, and extra columns named like the operators' own."""
    long_text = prose(1, 30_000)
    rows = [
        (1, prose(2, 80), "en", "a"), (2, prose(2, 80), "en", "b"), (3, prose(2, 80), "en", None),
        (4, None, None, None), (5, "", "en", "a"), (6, " \n\t", "en", "b"), (7, long_text, "en", "a"),
        (8, long_text, "en", "c"), (8, long_text, "en", "c"), (9, long_text + "x", "en", "c"), (None, "no id", "en", "a"),
        (10, "One", "en", "a"), (11, "one", "en", "a"), (12, "İstanbul Σίσυφος <|endoftext|> it's 42", "tr", "b"),
    ]
    return spark.createDataFrame([(*row, "x", "y") for row in rows], DOCUMENTS)


def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
