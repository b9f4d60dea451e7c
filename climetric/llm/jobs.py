"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each takes ``(spark, folder)`` and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.llm import (
    decontamination,
    html_text,
    importance,
    language_id,
    mixing,
    pii,
    quality_rules,
    repeated_text,
    simhash,
    token_store,
    toxicity,
    url_filter,
    vector_codes,
)
from climetric.llm.shared import table
from climetric.session import shared_output_root

TOKENIZER = "word_bpe_49k.json"
# Sites and sections that are allowed or blocked whatever their names say.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def held_out(folds: int, fold: int) -> Column:
    """Rows that models never learn from: one of ``folds`` parts by the checksum of the id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the measurements behind it."""
    judged = quality_rules.judge_documents(table(spark, folder, "documents"))
    return judged.select("doc_id", *quality_rules.METRICS, "base_failed", "kept", "n_removed_words")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 400 bytes, and a digest of what is left."""
    return repeated_text.repeated_passages(table(spark, folder, "documents")).drop("removed")


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The probability with which each document enters the mixture, and how near its groups come to their targets."""
    return mixing.with_mixture(table(spark, folder, "documents"), columns=["doc_id"]).select("doc_id", "mixture.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    out = F.coalesce(held_out(5, 0), F.lit(True))
    model = toxicity.train(docs.join(labels, "doc_id").where(~out))
    scored = toxicity.with_toxicity(docs.withColumn("held_out", out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model learned from three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    out = F.coalesce(held_out(4, 2), F.lit(True))
    model = language_id.train(docs.where(~out))
    found = docs.select("doc_id", out.alias("held_out"), language_id.predicted_language(docs, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words they cover."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, table(spark, folder, "benchmark"))
    items = F.col("hits.items")
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", html_text.extracted_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def stored_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents as a token store in the shared folder and list what it holds."""
    folder = shared_output_root(spark)
    token_store.write_tokens(docs, folder, token_store.tokenizer_file(TOKENIZER))
    return token_store.read_documents(spark, folder)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written to binary shards and read back."""
    return stored_tokens(spark, table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    found = pii.find_personal_data(table(spark, folder, "documents"))
    counts = (pii.count_of(F.col("identifiers"), kind).alias(f"n_{kind}") for kind in pii.KINDS)
    digest = F.sha2(pii.listed(F.col("identifiers")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, pii.listed(F.col("spans")).alias("spans"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for every embedding, and how far it is from the vector."""
    codes, books = vector_codes.encoded(table(spark, folder, "embeddings"))
    digest = F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256")
    return vector_codes.with_label_errors(codes).select("vec_id", "code", "error", "label_error", digest)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of each web page is allowed or blocked, and by which rule."""
    return url_filter.judged_urls(table(spark, folder, "pages"), URL_RULES).drop("score")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents that is drawn for its likeness to the benchmark, in order."""
    ranked = importance.ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
