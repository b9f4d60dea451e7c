"""Verdicts on web addresses by rules, and by a classifier where no rule fits.

Site names run words together, so a host is split into words first: of all
ways to cut a label, the one whose words are together the most likely in
running text (a unigram model, searched by the Viterbi algorithm).  A
multinomial naive Bayes classifier then scores the words of host and path.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from climetric.llm.shared import saved

ALLOW, BLOCK = "allow", "block"
# Words of host names that mark gambling, adult, drug, advertising and spam sites, from which the classifier learns.
UNWANTED_WORDS = frozenset(
    "adult ads adserver bet bets betting bingo casino cialis dating escort gambling jackpot loan loans lottery malware"
    " payday phishing pills poker porn roulette sex slots spam spyware tracker viagra warez xxx".split()
)
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_WORD = 24
# Buckets of the classifier's words, which bound its size.
BUCKETS = 1 << 16
# Labels whose words a task remembers.
MAX_REMEMBERED = 200_000


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query, fragment or end; empty without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query, fragment or end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits; null if none does.

    A rule is a host and the beginning of a path, like ``example.org/news/``.
    It fits that host and all below it.
    """

    def fits(rule: str) -> Column:
        site, slash, start = rule.partition("/")
        return ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in ordered), F.lit(None).cast("string"))


@dataclass
class WordModel:
    """Logarithms of the shares that words have in running text."""

    shares: dict[str, float]
    words: float
    seen: dict[str, list[str]] = field(default_factory=dict)

    def share(self, word: str) -> float:
        """An unknown word is the less likely the longer it is."""
        known = self.shares.get(word)
        return known if known is not None else math.log(10 / self.words) - len(word) * math.log(10)

    def split(self, label: str) -> list[str]:
        """The most likely words of a run of letters."""
        found = self.seen.get(label)
        if found is None:
            best, cuts = [0.0], [0]
            for end in range(1, len(label) + 1):
                starts = range(max(0, end - LONGEST_WORD), end)
                score, start = max((best[start] + self.share(label[start:end]), -start) for start in starts)
                best.append(score)
                cuts.append(-start)
            found, end = [], len(label)
            while end:
                found.append(label[cuts[end] : end])
                end = cuts[end]
            found.reverse()
            if len(self.seen) >= MAX_REMEMBERED:
                self.seen.clear()
            self.seen[label] = found
        return found


def learned_words(texts: DataFrame, text_col: str, min_share: float = 1e-5) -> WordModel:
    """Shares of words over all texts, mark-up aside.

    Rarer words than ``min_share`` count as unknown, so the model has at most
    ``1 / min_share`` words.  The words that mark unwanted sites are known in
    any case, as texts rarely hold them.
    """
    plain = F.regexp_replace(F.col(text_col), r"<[^>]*>", " ")
    words = texts.select(F.explode(F.split(F.lower(plain), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
    counts = saved(words.groupBy("word").count())
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    shares = {row[0]: math.log(row[1] / total) for row in counts.where(F.col("count") >= min_share * total).collect()}
    for word in UNWANTED_WORDS:
        shares.setdefault(word, math.log(min_share))
    return WordModel(shares, float(max(total, 1)))


def host_words(host: str, model: WordModel) -> list[str]:
    return [word for label in LETTERS.findall(host.lower()) for word in model.split(label)]


def url_words(host: str, path: str, model: WordModel) -> list[str]:
    """The words of a host, and those of a path marked as such; numbers don't count."""
    return host_words(host, model) + [f"/{word}" for word in LETTERS.findall(path.lower())]


def with_words(urls: DataFrame, model: WordModel, host: Column, path: Column) -> DataFrame:
    """``urls`` with ``url_words``."""
    sent = urls.sparkSession.sparkContext.broadcast(model)

    def split(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([url_words(h, p, sent.value) for h, p in zip(hosts, paths, strict=True)], dtype=object)

    return urls.withColumn("url_words", pandas_udf(split, "array<string>")(host, path))


@dataclass
class NaiveBayes:
    """How much each word's bucket speaks for blocking, and the odds before any word is read."""

    odds: np.ndarray
    prior: float

    def score(self, words: Sequence[str]) -> float:
        """The logarithm of the odds that an address with these words should be blocked."""
        return self.prior + float(sum(self.odds[zlib.crc32(word.encode()) % len(self.odds)] for word in words))


def train(labelled: DataFrame, words_col: str = "url_words", label_col: str = "blocked", buckets: int = BUCKETS) -> NaiveBayes:
    """Learn from lists of words, each labelled true where the address should be blocked.

    Equal lists count once, so that a busy site doesn't outweigh the others.
    One row per bucket reaches the driver.  Rows without a label teach nothing.
    """
    lists = saved(labelled.where(F.col(label_col).isNotNull()).select(F.col(words_col).alias("words"), F.col(label_col).alias("blocked")).distinct())
    rows = dict(lists.groupBy("blocked").count().collect())
    bucket = F.pmod(F.crc32(F.col("word").cast("binary")), F.lit(buckets)).cast("int").alias("bucket")
    uses = lists.select("blocked", F.explode("words").alias("word")).groupBy("blocked", bucket).count()
    counts = np.zeros((2, buckets))
    for blocked, at, count in uses.collect():
        counts[int(blocked), at] = count
    known = max(int((counts.sum(axis=0) > 0).sum()), 1)
    shares = np.log((counts + 1) / (counts.sum(axis=1, keepdims=True) + known))
    odds = np.where(counts.sum(axis=0) > 0, shares[1] - shares[0], 0.0)
    return NaiveBayes(odds, math.log((rows.get(True, 0) + 1) / (rows.get(False, 0) + 1)))


def judged_urls(pages: DataFrame, rules: dict[str, str], *, id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page's address.

    ``rules`` maps rules to ``allow`` or ``block``.  The longest fitting rule
    decides.  Elsewhere a positive ``score`` blocks: it comes from a classifier
    that takes sites named after unwanted words as its examples.  Addresses
    that are null or have no ``://`` have an empty host and path.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    words = learned_words(pages, text_col)
    split = saved(with_words(parts, words, F.col("host"), F.col("path")))
    unwanted = F.array(*(F.lit(word) for word in sorted(UNWANTED_WORDS)))
    model = train(split.withColumn("blocked", F.arrays_overlap("url_words", unwanted)))
    sent = pages.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def scored(lists: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in lists:
            yield pd.Series([sent.value.score(words) for words in batch], dtype="float64")

    judged = split.withColumn("score", scored("url_words")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules)))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    by_words = F.when(F.col("score") > 0, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_words).alias("verdict"), "score")
