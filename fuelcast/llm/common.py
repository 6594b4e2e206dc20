"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.session import run_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHARS_AT_ONCE = 2_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back.

    Cuts the lineage with files that every executor can read, so a lost
    executor costs only its running tasks and generated ids stay fixed.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def by_length(texts: Sequence[str]) -> Iterator[list[int]]:
    """Places of ``texts`` in portions of bounded size, texts of like length together."""
    portion, chars = [], 0
    for i in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        if portion and chars + len(texts[i]) > CHARS_AT_ONCE:
            yield portion
            portion, chars = [], 0
        portion.append(i)
        chars += len(texts[i])
    if portion:
        yield portion
