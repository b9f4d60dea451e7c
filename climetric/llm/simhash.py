"""Near-duplicate documents by SimHash, found through a byte-position inverted index.

A fingerprint has eight bytes.  Two fingerprints that differ in at most ``k``
bits share at least ``8 - k`` bytes at the same positions, so that is the
guaranteed number of matches.  The index files every fingerprint under each
choice of ``8 - k`` positions with its bytes there: fingerprints that meet in
a list reach the required tally, and no pair below it is ever formed.  The
lists stay short at any corpus size, as single-byte lists would not.  Pairs
are then verified by their exact bit distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from climetric.llm.components import connected_components
from climetric.llm.shared import fresh_name, saved, without_keys
from climetric.operators.joins import join_expanded

SEED = 42
BYTES = 8
# Shingles whose bits are counted at once, which bounds the memory of long texts.
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles as a signed integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(row), SEED) for row in rows], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        part = hashes[start : start + BLOCK].view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``row_key`` and ``fingerprint`` (long) of every document."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return docs.select(
        F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row_key"), of(F.col(text_col)).alias("fingerprint")
    )


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints at most ``max_bits`` bits apart."""
    masks = []
    for positions in combinations(range(BYTES), BYTES - max_bits):
        mask = sum(0xFF << (8 * p) for p in positions)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    lists = F.explode(F.array(*(F.struct(F.lit(m).alias("positions"), F.col("print").bitwiseAND(F.lit(m)).alias("bytes")) for m in masks)))
    postings = prints.select(F.col("fingerprint").alias("print")).distinct().select("print", lists.alias("at")).select("print", "at.*")
    left, right = postings.withColumnRenamed("print", "a"), postings.withColumnRenamed("print", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    same = (left["positions"] == right["positions"]) & (left["bytes"] == right["bytes"])
    return join_expanded(left, right, same & near).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach.  Documents of one fingerprint are joined before any
    pair is formed.  Texts without words have fingerprint 0; rows with a null
    id take part, but a null never names a component that has another id.
    """
    found = grouped(docs, shingle_words, max_bits, id_col, text_col)
    return found.select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id, or have none, by their texts."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``row_key`` and ``fingerprint`` of every document, and the ``first`` row of its component.

    The first row has the smallest id, or none if the whole component has none.
    """
    prints = saved(fingerprints(docs, shingle_words, id_col, text_col))
    reached = connected_components(fingerprint_links(prints, max_bits))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    classes = prints.groupBy("fingerprint").agg(F.min(row).alias("first"))
    classes = classes.join(reached, F.col("fingerprint") == F.col("node"), "left")
    classes = classes.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = classes.groupBy("component").agg(F.min("first").alias("first"))
    members = classes.drop("first").join(named, "component").select("fingerprint", "first")
    return prints.join(members, "fingerprint").select("doc_id", "row_key", "fingerprint", "first")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of each group, the one with the smallest id.

    Only rows of the same group replace each other: different texts stay, also
    if they share an id or have none.
    """
    found = grouped(docs, shingle_words, max_bits, id_col, text_col)
    is_first = F.col("row_key") == F.col("first.row_key")
    copies = found.where(~is_first).select("row_key").distinct()
    repeated = found.where(is_first).groupBy("row_key").count().where("count > 1")
    kept = without_keys(docs, row_key(id_col, text_col), copies)
    if repeated.isEmpty():
        return kept
    key = fresh_name(docs, "kept_key")
    return kept.withColumn(key, row_key(id_col, text_col)).dropDuplicates([key]).drop(key)
