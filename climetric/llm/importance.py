"""Resampling of a corpus towards a target distribution by hashed n-gram features.

Every text is a bag of word n-grams, dealt into buckets by their hash.  A
bucket gains by how much more often the target texts use it than the corpus
does.  The gains of a document's features, plus noise that its id fixes, are
its score, and the documents with the highest scores are drawn.

Much of a corpus repeats line by line.  Texts are cut into lines, the features
of each distinct line are worked out once and multiplied by its occurrences,
and the n-grams that reach over the end of a line are added separately.  Each
task does so for the texts it reads, so no text is shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window

from climetric.llm.decontamination import words_of
from climetric.llm.shared import fresh_name, saved

BUCKETS = 10_000
# Features whose buckets a task remembers, and bytes of text whose lines it compares.
MAX_REMEMBERED = 500_000
SEGMENT_BYTES = 16 << 20
# Bits of a generated row number that count the rows inside one partition.
PLACE_BITS = 33


class FeatureBuckets(dict):
    """The bucket of each feature, worked out when first asked for."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket


@dataclass
class Segmenter:
    """Features of texts, taken line by line: all runs of one to ``max_words`` neighbouring words."""

    max_words: int
    buckets: int
    bucket_of: FeatureBuckets = field(init=False)

    def __post_init__(self):
        self.bucket_of = FeatureBuckets(self.buckets)

    def inside(self, words: list[bytes]) -> list[int]:
        """Buckets of the runs within one line."""
        found = list(map(self.bucket_of.__getitem__, words))
        for size in range(2, self.max_words + 1):
            found += [self.bucket_of[b" ".join(run)] for run in zip(*(words[i:] for i in range(size)), strict=False)]
        return found

    def across(self, lines: Iterable[list[bytes]]) -> list[int]:
        """Buckets of the runs that begin in one line and end in a later one."""
        found, before = [], []
        for words in lines:
            for end in range(1, min(len(words), self.max_words - 1) + 1):
                for taken in range(1, min(len(before), self.max_words - end) + 1):
                    found.append(self.bucket_of[b" ".join(before[-taken:] + words[:end])])
            before = (before + words)[-(self.max_words - 1) :] if self.max_words > 1 else []
        return found

    def lines_across(self, text: str) -> list[int]:
        return self.across(map(words_of, text.split("\n"))) if self.max_words > 1 else []


def text_groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in groups of about ``SEGMENT_BYTES``, at least one text each; null texts are empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= SEGMENT_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def feature_counts(docs: DataFrame, text_col: str, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; one row per bucket reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter, total = Segmenter(max_words, buckets), [0] * buckets
        for texts in text_groups(text for batch in batches for text in batch["text"]):
            lines = Counter(line for text in texts for line in text.split("\n"))
            for line, uses in lines.items():
                for bucket in segmenter.inside(words_of(line)):
                    total[bucket] += uses
            for text in texts:
                for bucket in segmenter.lines_across(text):
                    total[bucket] += 1
        yield pd.DataFrame({"bucket": range(buckets), "uses": total})

    parts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket int, uses long")
    found = np.zeros(buckets, np.int64)
    for bucket, uses in parts.groupBy("bucket").agg(F.sum("uses")).collect():
        found[bucket] = uses
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """What one feature of each bucket adds to a weight: the log ratio of its smoothed shares, in thousandths."""
    every, wanted, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return [
        math.floor(1000 * math.log((t + 1) * (every + buckets) / ((s + 1) * (wanted + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ]


def text_weights(docs: DataFrame, text: Column, gains: list[int], max_words: int) -> Column:
    """A struct of ``n_words``, ``n_features`` and ``weight`` for each text."""
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        gain_of, segmenter = sent.value, Segmenter(max_words, len(sent.value))

        def measured(words: list[bytes]) -> tuple[int, int, int]:
            found = segmenter.inside(words)
            return len(words), len(found), sum(map(gain_of.__getitem__, found))

        for batch in batches:
            rows = []
            for texts in text_groups(batch):
                lines = {line: measured(words_of(line)) for line in {line for text in texts for line in text.split("\n")}}
                for text in texts:
                    n_words, n_features, weight = map(sum, zip(*map(lines.__getitem__, text.split("\n")), strict=True))
                    over = segmenter.lines_across(text)
                    rows.append((n_words, n_features + len(over), weight + sum(map(gain_of.__getitem__, over))))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return pandas_udf(weigh, "n_words long, n_features long, weight long")(text)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the key; adding it makes a top-k choice a weighted draw."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def with_rank(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``rank``, their place from 1 on in ``order``.

    The rows are sorted over all tasks.  A row's place is its place in its own
    partition after the rows of all partitions before, so no task numbers all.
    """
    placed = saved(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", PLACE_BITS)
    sizes = placed.groupBy(part.alias("part")).count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    joined = placed.join(F.broadcast(offsets), part == F.col("part"))
    return joined.withColumn("rank", F.col("offset") + inside + 1).drop("place", "part", "offset")


def ranked(
    docs: DataFrame,
    target: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = 10,
    min_words: int = 20,
    max_words: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Features are runs of up to ``max_words`` words.  Of the documents with at
    least ``min_words`` words, ``percent`` in a hundred are drawn, highest
    score first and the smaller id among equals; the others have no rank.
    Null and empty texts have no features and weight 0.  Repeated rows take
    part one by one; rows without an id share their noise and come last among
    equals.
    """
    corpus, wanted = feature_counts(docs, text_col, max_words, buckets), feature_counts(target, target_text_col, max_words, buckets)
    weights = text_weights(docs, F.col(text_col), bucket_gains(corpus, wanted), max_words)
    weighed = docs.select(F.col(id_col).alias("doc_id"), weights.alias("w")).select("doc_id", "w.*")
    weighed = saved(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    long_enough = F.col("n_words") >= min_words
    drawn = weighed.where(long_enough).count() * percent // 100
    placed = with_rank(weighed.where(long_enough), [F.desc("score"), F.asc_nulls_last("doc_id")])
    placed = placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return placed.unionByName(weighed.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))


def resampled(docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", **settings) -> DataFrame:
    """The drawn documents; the columns stay the same.  Takes the settings of :func:`ranked`.

    Rows that share an id are drawn together.
    """
    name = fresh_name(docs, "drawn_id")
    drawn = ranked(docs, target, id_col=id_col, **settings).where("rank is not null").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(drawn, F.col(id_col).eqNullSafe(F.col(name)), "left_semi")
