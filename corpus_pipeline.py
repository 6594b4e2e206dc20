"""From raw documents to token ids for language-model training.

Each stage takes the session, the documents that the stage before kept, and
the data folder with the other tables, and returns documents again; the last
one returns their tokens. ``run`` writes each stage's result below the
session's checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm.common import written
from fuelcast.llm.exact_dedup import drop_exact_copies
from fuelcast.llm.mixing import take_mix
from fuelcast.llm.simhash import drop_near_duplicates
from fuelcast.llm.toxicity import drop_toxic
from fuelcast.llm.word_bpe import with_decoded_text, with_token_ids
from fuelcast.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents, as learned from the labels table."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_exact_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources reach their target sizes."""
    return take_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again.

    ``token_ids`` has four little-endian bytes per token, ``decoded_sha256``
    is the digest of the decoded text.
    """
    return with_decoded_text(with_token_ids(docs.select("doc_id", "source", "text"))).select(
        "doc_id", "source", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", toxicity),
    ("exact copies", exact_copies),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
