"""From raw documents to token shards: the corpus operators in their working order.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written
before the next stage reads it.  All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climetric.llm import decontamination, jobs, mixing, quality_rules, simhash
from climetric.llm.shared import saved, table

# Texts that a Python worker takes at a time.  Workers live on through the later
# stages and keep the memory that their largest batch took.
TEXTS_PER_BATCH = 1_000


def take_short_batches(spark: SparkSession) -> None:
    """Bound the texts per batch of the session's Python workers, unless its bound is lower."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_PER_BATCH:
        spark.conf.set(name, TEXTS_PER_BATCH)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the rest."""
    take_short_batches(spark)
    return quality_rules.apply_quality_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    take_short_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    take_short_batches(spark)
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics reach their target shares."""
    return mixing.sample_mixture(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token shards and list what they hold."""
    take_short_batches(spark)
    return jobs.stored_tokens(spark, docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("mixture", mix),
    ("token shards", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each saved to the shared folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
