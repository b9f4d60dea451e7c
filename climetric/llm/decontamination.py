"""Benchmark decontamination as a prefix-filtered set join.

Every benchmark item is cut into windows of ten words.  Words are ordered by
how rarely the corpus uses them.  A text that holds a whole window must hold
its rarest word, so that one word is the window's necessary prefix: only
places where a document uses it become candidates.  Position and length bounds
drop candidates that would start before or end after the document, and the
rest are compared word by word.

The windows are sent to every task.  Large benchmarks are dealt into parts of
bounded size, which are searched for one after the other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType

from climetric.llm.shared import fresh_name, saved

WINDOW_WORDS = 10
# Benchmark text that is sent to every task at once; its index takes some thirty times as much memory.
MAX_PART_BYTES = 8 << 20
# Candidate places compared at once, which bounds the memory of very long texts.
BLOCK = 1 << 18

# ASCII letters and digits and every non-ASCII character make words.
TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

HITS = "n_words long, n_hit long, items array<string>, passages array<long>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(TO_WORDS).split()


class WindowIndex:
    """The windows of all items, filed under their rarest word."""

    def __init__(self, items: Iterable[tuple[object, str | None]], counts: dict[bytes, int]):
        self.names, self.numbers = [], {}
        flat, starts, sizes, owners, base = [], [], [], [], 0
        for name, text in items:
            words = words_of(text)
            flat += [self.numbers.setdefault(w, len(self.numbers)) for w in words]
            for start in range(max(len(words) - WINDOW_WORDS, 0) + 1 if words else 0):
                starts.append(base + start)
                sizes.append(min(len(words), WINDOW_WORDS))
                owners.append(len(self.names))
            base += len(words)
            self.names.append(str(name))
        self.flat = np.array(flat, np.int64)
        rarity = np.array([counts.get(w, 0) for w in self.numbers], np.int64)
        starts, sizes, owners = (np.array(x, np.int64) for x in (starts, sizes, owners))
        rare = np.zeros(len(starts), np.int64)
        for k in range(1, WINDOW_WORDS):
            fits = np.flatnonzero(k < sizes)
            rarer = rarity[self.flat[starts[fits] + k]] < rarity[self.flat[starts[fits] + rare[fits]]]
            rare[fits[rarer]] = k
        prefix = self.flat[starts + rare] if len(starts) else starts
        order = np.argsort(prefix, kind="stable")
        self.starts, self.sizes, self.owners, self.rare = (x[order] for x in (starts, sizes, owners, rare))
        self.bounds = np.searchsorted(prefix[order], np.arange(len(self.numbers) + 2))

    def search(self, text: str | None, earlier: dict | None = None) -> tuple[int, int, list[str], list[int]]:
        """Words of a text, words inside an occurring window, the items of such windows, and the hit passages.

        Passages are the places of their first words and of the words after them, in turn.  What an
        ``earlier`` search for other items found is added.
        """
        words = words_of(text)
        numbers, unknown = self.numbers, len(self.numbers)
        ids = np.fromiter(map(numbers.get, words, repeat(unknown)), np.int64, len(words))
        lists = self.bounds[ids + 1] - self.bounds[ids]
        lists[ids == unknown] = 0
        places = np.flatnonzero(lists)
        edges, items = np.zeros(len(words) + 1, np.int64), set(earlier["items"] if earlier else ())
        if earlier and len(earlier["passages"]):
            edges[earlier["passages"][::2]] += 1
            edges[earlier["passages"][1::2]] -= 1
        ends = np.cumsum(lists[places])
        first = 0
        while first < len(places):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + BLOCK, "right")))
            at, many = places[first:last], lists[places[first:last]]
            within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            window = np.repeat(self.bounds[ids[at]], many) + within
            start = np.repeat(at, many) - self.rare[window]
            fits = (start >= 0) & (start + self.sizes[window] <= len(words))
            start, window = start[fits], window[fits]
            for k in range(WINDOW_WORDS):
                beyond = k >= self.sizes[window]
                own = np.where(beyond, 0, start + k)
                theirs = np.where(beyond, 0, self.starts[window] + k)
                same = beyond | (ids[own] == self.flat[theirs])
                start, window = start[same], window[same]
            np.add.at(edges, start, 1)
            np.add.at(edges, start + self.sizes[window], -1)
            items.update(self.names[i] for i in np.unique(self.owners[window]))
            first = last
        hit = np.cumsum(edges) > 0
        return len(words), int(hit.sum()), sorted(items), np.flatnonzero(np.diff(hit, prepend=False)).tolist()


def corpus_counts(docs: DataFrame, text_col: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often the whole corpus uses each benchmark word; one row per word reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch[text_col]:
                total.update(w for w in words_of(text) if w in vocabulary)
        yield pd.DataFrame({"word": list(total), "uses": list(total.values())})

    parts = docs.select(text_col).mapInPandas(count, "word binary, uses long")
    return {bytes(w): n for w, n in parts.groupBy("word").agg(F.sum("uses")).toLocalIterator()}


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``docs`` with the column ``hits``: ``n_words``, ``n_hit``, ``items`` (ids as sorted strings) and ``passages``.

    A word is hit if it lies in any occurrence of an item's window.  Items of
    fewer than ten words are one window; null texts have no words.
    ``passages`` lists the first word of each hit passage and the word after
    it, in turn.  An existing column ``hits`` is replaced.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length(item_text_col)), F.lit(0))).first()[0]
    parts = 1 + size // MAX_PART_BYTES
    part = F.pmod(F.xxhash64(item_id_col, item_text_col), F.lit(parts))
    found = docs.withColumn("hits", F.lit(None).cast(StructType.fromDDL(HITS)))
    for number in range(parts):
        if number:
            found = saved(found)
        found = found.withColumn("hits", searched(found, benchmark.where(part == number).select(item_id_col, item_text_col), text_col))
    return found


def searched(docs: DataFrame, items: DataFrame, text_col: str) -> Column:
    """``hits`` with what the texts hold of ``items``, a table of ids and texts."""
    rows = [tuple(row) for row in items.toLocalIterator()]
    counts = corpus_counts(docs, text_col, {w for _, text in rows for w in words_of(text)})
    sent = docs.sparkSession.sparkContext.broadcast((rows, counts))

    @pandas_udf(HITS)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        index = WindowIndex(*sent.value)
        for texts, earlier in batches:
            before = earlier[["items", "passages"]].to_dict("records")
            found = [index.search(text, row if row["items"] is not None else None) for text, row in zip(texts, before, strict=True)]
            yield pd.DataFrame(found, columns=["n_words", "n_hit", "items", "passages"])

    return search(F.col(text_col), F.col("hits"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", **columns) -> DataFrame:
    """The documents without any benchmark window; the columns stay the same."""
    text = fresh_name(docs, "searched_text")
    name = fresh_name(docs, "hits")
    searched = docs if name == "hits" else docs.withColumnRenamed("hits", name)
    found = benchmark_hits(searched.withColumn(text, F.col(text_col)), benchmark, text_col=text, **columns)
    clean = found.where("hits.n_hit = 0").drop("hits", text)
    return clean if name == "hits" else clean.withColumnRenamed(name, "hits")
