"""Quality rules: repetition inside a text, and lines that a host repeats across documents.

A site prints the same lines (notices, licences, menus) on many documents.
Lines are normalised and hashed, and the distinct documents of each line are
counted per host.  Lines above the limit are removed, and a document that
keeps too little of its text is rejected.

Copies of one text must not look like such lines, however many there are, so
they don't count.  Copies are alike throughout: a document is one if more than
four fifths of its word sequences, estimated from MinHash values, stand in more
than ``max_documents`` documents of its host.  Pages that share a template and
differ in their own text count in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from climetric.llm.shared import attach, fresh_name, rows_of_repeated_keys, rows_with_keys, saved

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
# Bytes that end a word: the space and the controls from tab to carriage return.
SPACES = " \t\n\v\f\r"
DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")

# Copies are judged by sequences of five words, each of so many hash functions keeping the smallest.
SHINGLE_WORDS = 5
HASHES = np.random.default_rng(16).integers(0, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
COPY_SHARE = 0.8

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURED = ", ".join(f"{name} long" for name in METRICS) + ", line_keys array<long>, line_words array<long>, signature array<long>"


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words covered by a window of ``width`` words (a power of two) that occurs twice or more.

    Windows get dense ranks, and two neighbouring ranks make one of twice the
    width, so equal ranks mean equal words.
    """
    if len(words) <= width:
        return 0
    numbers = {word: number for number, word in enumerate(set(words))}
    if len(numbers) == len(words):
        return 0
    ranks = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    span = 1
    while span < width:
        pairs = ranks[:-span] * (ranks.max() + 1) + ranks[span:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        span *= 2
    often = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, often, 1)
    np.add.at(edges, often + width, -1)
    return int((np.cumsum(edges) > 0).sum())


def signature(words: list[bytes]) -> list[int]:
    """MinHash values of a text's word sequences: two texts agree in as many as they are alike."""
    if not words:
        return []
    hashes = {word: xxhash.xxh64_intdigest(word) for word in set(words)}
    row = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    mixed = np.zeros(len(row) - size + 1, np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + row[i : i + len(mixed)]
    mixed ^= mixed >> np.uint64(32)
    return [int((mixed * factor).min().view(np.int64)) for factor in HASHES]


def line_key(words: list[bytes]) -> int:
    """Hash of a line without regard to case, spacing and digits."""
    return xxhash.xxh64_intdigest(b" ".join(words).lower().translate(DIGITS_TO_ZERO)) - (1 << 63)


def measure(text: str | None) -> tuple:
    """The metrics of one text, its distinct lines as hashes and word counts, and its signature."""
    text = text or ""
    words = text.encode().split()
    seen, repeats, lines = set(), 0, {}
    for line in text.split("\n"):
        parts = line.encode().split()
        if parts:
            repeats += line in seen
            seen.add(line)
            key = line_key(parts)
            lines[key] = lines.get(key, 0) + len(parts)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        repeats,
        repeated_words(words),
        list(lines),
        list(lines.values()),
        signature(words),
    )


def measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [*METRICS, "line_keys", "line_words", "signature"]
    for batch in texts:
        yield pd.DataFrame([measure(text) for text in batch], columns=names)


def judge_documents(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 20,
    max_repeated_percent: int = 30,
    max_documents: int = 20,
    min_left: float = 0.3,
) -> DataFrame:
    """One row per document with its metrics, its boilerplate lines and the verdict ``kept``.

    ``max_documents`` is the number of documents of one host that may hold a
    line; ``min_left`` the share of its words that a document must keep.
    A null text has no words and fails; null hosts count as one host; repeated
    rows count once and each gets the verdict.  ``row_key`` identifies the
    content of a row.
    """
    digest = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.xxhash64(F.col(id_col), F.col(text_col), F.col(host_col)).alias("row_key"),
            F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
            pandas_udf(measured, MEASURED)(F.col(text_col)).alias("m"),
        ).select("doc_id", "row_key", "host", "m.*")
    )
    distinct = digest.dropDuplicates(["row_key"])
    lines = (
        distinct
        .select("row_key", "host", "n_words", F.explode(F.arrays_zip("line_keys", "line_words")).alias("line"))
        .select("row_key", "host", "n_words", F.col("line.line_keys").alias("line"), F.col("line.line_words").alias("words"))
    )
    often = lines.groupBy("host", "line").count().where(F.col("count") > max_documents).drop("count")
    shared = saved(
        lines.join(often, ["host", "line"])
        .groupBy("row_key", "host", "n_words")
        .agg(F.sum("words").alias("shared_words"), F.collect_list(F.struct("line", "words")).alias("lines"))
    )
    # Only documents of mostly shared lines can be copies.
    suspects = distinct.join(shared.where(F.col("shared_words") * 2 > F.col("n_words")).select("row_key"), "row_key", "left_semi")
    boilerplate = (
        shared.join(copies(suspects, max_documents), "row_key", "left_anti")
        .select("host", F.explode("lines.line").alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("uses"))
        .where(F.col("uses") > max_documents)
    )
    held = shared.select("row_key", "host", F.explode("lines").alias("l")).select("row_key", "host", "l.line", "l.words")
    removed = (
        rows_with_keys(held, boilerplate, ["host", "line"])
        .groupBy("row_key")
        .agg(F.sum("words").alias("n_removed_words"), F.collect_list("line").alias("removed_lines"))
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed_words")
    return (
        digest.drop("line_keys", "line_words", "signature", "host")
        .join(removed, "row_key", "left")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= min_left * F.col("n_words")))
    )


def copies(documents: DataFrame, max_documents: int) -> DataFrame:
    """``row_key`` of the documents that agree in most of their signature with many others of their host."""
    values = documents.select("row_key", "host", F.posexplode("signature").alias("place", "value"))
    shared = rows_of_repeated_keys(values, ["host", "place", "value"], max_documents)
    return shared.groupBy("row_key").count().where(F.col("count") > COPY_SHARE * len(HASHES)).select("row_key")


def without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def clean(text: str, keys) -> str:
        gone = set(keys)
        return "\n".join(x for x in text.split("\n") if not (words := x.encode().split()) or line_key(words) not in gone)

    return pd.Series([clean(t, keys) for t, keys in zip(texts, removed, strict=True)], dtype=object)


def apply_quality_rules(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", **limits
) -> DataFrame:
    """The documents that pass, without their boilerplate lines; the columns stay the same.

    Takes the limits of :func:`judge_documents`.  Other columns pass through.
    """
    verdicts = judge_documents(docs, id_col=id_col, text_col=text_col, host_col=host_col, **limits)
    verdicts = verdicts.where("kept").dropDuplicates(["row_key"]).select("row_key", "removed_lines", "kept")
    kept, lines = fresh_name(docs, "rule_kept"), fresh_name(docs, "rule_lines")
    verdicts = verdicts.withColumnsRenamed({"kept": kept, "removed_lines": lines})
    key = F.xxhash64(F.col(id_col), F.col(text_col), F.col(host_col))
    judged = attach(docs, key, verdicts, "row_key", [kept, lines]).where(kept)
    text = F.when(F.col(lines).isNull(), F.col(text_col)).otherwise(
        pandas_udf(without_lines, "string")(F.col(text_col), F.coalesce(F.col(lines), F.array().cast("array<long>")))
    )
    return judged.withColumn(text_col, text).select(*docs.columns)
