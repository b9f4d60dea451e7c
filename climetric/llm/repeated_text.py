"""Removal of long passages that occur more than once, found by sorting suffixes.

A byte goes if a string of ``length`` bytes around it starts anywhere else in
the corpus.  Sorting every suffix would multiply the corpus, so only anchors
are sorted: in each window of ``length`` bytes, the place whose next ``GRAM``
bytes have the smallest hash.  Equal windows have their anchor at the same
place, and an anchor whose gram occurs once has no equal window.

1. Texts give their anchors; grams that occur once are dropped.
2. Each task sorts the suffixes at its remaining anchors into runs, which are
   exchanged front-coded and merged by loser trees (``suffix_merge``).
3. Neighbours in the merged order share the longest prefix there is.  With the
   bytes before both anchors, they settle nearly every window.
4. What they leave open, where a passage begins after different text, is
   settled by digests of the whole windows.  All windows of a gram meet in one
   task, which compares them there; only those of grams too frequent for its
   memory are written out for Spark to group.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from climetric.llm.shared import rows_of_repeated_keys, saved
from climetric.llm.suffix_merge import common_prefix, front_coded, merged

LENGTH = 400
GRAM = 64
# Window starts of a long text that are handled at once; their number fits the low bits of a sort key.
BLOCK_BITS = 20
# Anchors that a task sorts into one run, and suffixes that one merge should get.
RUN_ANCHORS = 20_000
MERGE_ANCHORS = 40_000
# The windows of a gram with more anchors than this go straight to the digests, past the merge.
MAX_GRAM_ANCHORS = 200_000
# Suffixes of one gram that wait in memory for their open windows.
MAX_WAITING = 60_000
# Windows of frequent grams that a task hands on at once.
SHOWN_ROWS = 50_000
# What the list of texts to search may hold to be sent to every task: 8 bytes for each gram, some more for each text.
MAX_BROADCAST_BYTES = 32 << 20
TEXT_BYTES = 128

ANCHOR = np.dtype([("text", "<i8"), ("at", "<i8"), ("least", "<i4"), ("most", "<i4")])
RUN = "bucket int, shared binary, sizes binary, rests binary, before binary, anchors binary"
STARTS = "number long, low long, high long, open boolean, digest_a long, digest_b long"
CUT = "n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:long,end:long>>"


def _random_table() -> np.ndarray:
    return np.random.default_rng(64).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


BYTE_VALUES = _random_table()
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on, the same wherever they stand."""
    sums = np.cumsum(BYTE_VALUES[data] * powers(FACTOR, len(data)), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), sums])
    hashes = (sums[GRAM:] - sums[:-GRAM]) * powers(INVERSE, len(data) - GRAM + 1)
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows: gram hash, place, and how far before it its windows start, least and most."""
    parts = []
    starts = len(data) - length + 1
    for first in range(0, max(starts, 0), 1 << (BLOCK_BITS - 1)):
        count = min(1 << (BLOCK_BITS - 1), starts - first)
        hashes = gram_hashes(np.frombuffer(data, np.uint8, count + length - 1, first))
        places = np.arange(len(hashes), dtype=np.uint64)
        low = np.uint64((1 << BLOCK_BITS) - 1)
        chosen = (window_minima(hashes & ~low | places, length - GRAM + 1) & low).astype(np.int64)
        begins = np.flatnonzero(np.diff(chosen, prepend=-1))
        ends = np.append(begins[1:], count) - 1
        at = chosen[begins]
        parts.append((hashes[at].view(np.int64), first + at, at - ends, at - begins))
    if not parts:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def digests_of(length: int):
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        """SHA-256, bytes and anchor grams of each text, with the number of its anchors at each gram."""
        for batch in texts:
            rows = []
            for text in batch:
                data = text.encode()
                grams, uses = np.unique(anchors(data, length)[0], return_counts=True)
                rows.append((hashlib.sha256(data).digest(), len(data), grams, uses))
            yield pd.DataFrame(rows, columns=["digest", "n_bytes", "grams", "uses"])

    return of


def window_starts(number: int, at: int, low: int, high: int, before: bytes, after: bytes, length: int) -> pd.DataFrame:
    """Digests of the windows that start ``low`` to ``high`` bytes before an anchor."""
    around, first = before + after, len(before)
    windows = b"".join(xxhash.xxh3_128_digest(around[first - j : first - j + length]) for j in range(low, high + 1))
    digests = np.frombuffer(windows, "<i8").reshape(-1, 2)
    starts = at - np.arange(low, high + 1)
    columns = {"low": starts, "high": starts, "open": True, "digest_a": digests[:, 0], "digest_b": digests[:, 1]}
    return pd.DataFrame({"number": np.full(len(starts), number), **columns})


def wanted_anchors(batch: pd.DataFrame, length: int) -> Iterator[tuple[int, bytes, bytes, tuple[int, int, int, int]]]:
    """Anchors of the texts' listed grams: gram, suffix, the bytes before it, and the anchor."""
    for text, number, wanted in zip(batch["text"], batch["number"], batch["grams"], strict=True):
        data = text.encode()
        grams, places, least, most = anchors(data, length)
        for i in np.flatnonzero(np.isin(grams, wanted)).tolist():
            at, low, high = int(places[i]), int(least[i]), int(most[i])
            yield int(grams[i]), data[at : at + length - low], data[at - high : at], (number, at, low, high)


def runs_of(buckets: int, length: int):
    """Turns texts into sorted, front-coded runs, one for each bucket of grams."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple] = []
        for batch in batches:
            for gram, after, before, anchor in wanted_anchors(batch, length):
                waiting.append((gram % buckets, after, before, anchor))
                if len(waiting) >= RUN_ANCHORS:
                    yield packed(waiting)
                    waiting = []
        if waiting:
            yield packed(waiting)

    return of


def packed(records: list[tuple]) -> pd.DataFrame:
    records.sort(key=lambda record: record[:2])
    rows = []
    for bucket, group in groupby(records, key=lambda record: record[0]):
        _, afters, befores, places = zip(*group, strict=True)
        rows.append((bucket, *front_coded(afters), b"".join(befores), np.array(list(places), ANCHOR).tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "shared", "sizes", "rests", "before", "anchors"])


class Settler:
    """Settles the windows of suffixes that arrive in sorted order, each with its neighbours.

    An item is a suffix, the reversed bytes before it, and its anchor.  The
    suffixes of one gram wait together.  Sorting the bytes before them tells
    how far back each agrees with any other, which closes most windows that
    the neighbours left open.  If some stay open, they are compared by digest
    with all that may equal them.  The windows of a gram that overflows the
    memory are shown instead: their digests go to the caller.
    """

    def __init__(self, length: int):
        self.length = length
        self.found: list[tuple[int, int, int]] = []
        self.shown: list[pd.DataFrame] = []
        self.waiting: list[tuple] = []
        self.flooded = False

    def settle(self, item: tuple, before_it: tuple[tuple, int] | None, after_it: tuple[tuple, int] | None) -> None:
        """Neighbours come with the length of the prefix that they share with the item."""
        number, at, least, most = item[2]
        near = [n for n in (before_it, after_it) if n is not None]
        low = max(least, self.length - max((same for _, same in near), default=0))
        if low > most:
            return
        settled = []
        for other, same in near:
            first, last = max(least, self.length - same), min(most, common_prefix(item[1], other[1]))
            if first <= last:
                settled.append((first, last))
        reach = low - 1
        for first, last in sorted(set(settled)):
            self.found.append((number, at - last, at - first))
            if first <= reach + 1:
                reach = max(reach, last)
        # An item whose windows all equal those of the one before is shown by that one.
        if before_it is None or not (self.length - before_it[1] <= low and common_prefix(item[1], before_it[0][1]) >= most):
            self.waiting.append((item, low, most, reach + 1))
            if len(self.waiting) >= MAX_WAITING:
                self.flooded = True
                self.show()

    def show(self) -> None:
        """Digest all windows that wait, for the caller to compare."""
        for (after, before, (number, at, _, _)), low, high, _ in self.waiting:
            self.shown.append(window_starts(number, at, low, high, before[::-1], after, self.length))
        self.waiting = []

    def compare(self) -> None:
        """Settle the open windows of a whole gram among all that wait.

        Equal windows start equally far before their anchors, so one distance
        is compared at a time.
        """
        entries = self.waiting
        self.waiting = []
        if all(first > most for _, _, most, first in entries):
            return
        entries.sort(key=lambda entry: entry[0][1])
        shared = [common_prefix(a[0][1], b[0][1]) for a, b in pairwise(entries)]
        reaches = map(max, [0, *shared], [*shared, 0])
        entries = [(item, low, min(most, back), first) for (item, low, most, first), back in zip(entries, reaches, strict=True)]
        still_open = [(first, most) for _, _, most, first in entries if first <= most]
        if not still_open:
            return
        whole = [(before[::-1] + after, len(before)) for (after, before, _), *_ in entries]
        runs: dict[int, list[int]] = {}
        for back in range(min(first for first, _ in still_open), max(most for _, most in still_open) + 1):
            digests = {
                i: xxhash.xxh3_128_digest(whole[i][0][whole[i][1] - back : whole[i][1] - back + self.length])
                for i, (_, low, high, _) in enumerate(entries)
                if low <= back <= high
            }
            uses = Counter(digests.values())
            for i, digest in digests.items():
                if uses[digest] == 1 or back < entries[i][3]:
                    continue
                if i in runs and runs[i][1] == back - 1:
                    runs[i][1] = back
                else:
                    self.close(entries[i], runs.get(i))
                    runs[i] = [back, back]
        for i, run in runs.items():
            self.close(entries[i], run)

    def close(self, entry: tuple, run: list[int] | None) -> None:
        """Record windows found again, from the least to the greatest distance before the anchor."""
        if run:
            number, at, _, _ = entry[0][2]
            self.found.append((number, at - run[1], at - run[0]))

    def end_gram(self) -> None:
        if self.flooded:
            self.show()
        else:
            self.compare()
        self.flooded = False

    def results(self) -> Iterator[pd.DataFrame]:
        if self.found:
            found = pd.DataFrame(self.found, columns=["number", "low", "high"])
            yield found.assign(open=False, digest_a=0, digest_b=0)
        if self.shown:
            yield pd.concat(self.shown)
        self.found, self.shown = [], []


def merge_runs(runs: list, length: int) -> Iterator[pd.DataFrame]:
    """Merge the runs of one bucket and settle the windows around their anchors."""
    places = [np.frombuffer(run.anchors, ANCHOR).tolist() for run in runs]
    taken, offsets = [0] * len(runs), [0] * len(runs)
    settler = Settler(length)
    previous = current = None
    for after, same, run in merged([(r.shared, r.sizes, r.rests) for r in runs]):
        anchor = places[run][taken[run]]
        begin = offsets[run]
        taken[run], offsets[run] = taken[run] + 1, begin + anchor[3]
        item = (after, runs[run].before[begin : begin + anchor[3]][::-1], anchor)
        related = same >= GRAM
        if current is not None:
            settler.settle(current, previous, (item, same) if related else None)
        if not related:
            settler.end_gram()
        previous, current = ((current, same) if related else None), item
        if len(settler.found) >= 50_000 or len(settler.shown) >= 2_000:
            yield from settler.results()
    if current is not None:
        settler.settle(current, previous, None)
    settler.end_gram()
    yield from settler.results()


def merge_buckets(length: int):
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        for _, runs in groupby(rows, key=lambda row: row.bucket):
            yield from merge_runs(list(runs), length)

    return merge


def shown_ranges(rows: list[list]) -> pd.DataFrame:
    """Ranges of equal windows: the first window of each is open, longer ranges are settled too."""
    ranges = pd.DataFrame([row[:3] for row in rows], columns=["number", "low", "high"])
    digests = np.frombuffer(b"".join(row[3] for row in rows), "<i8").reshape(-1, 2)
    shown = ranges.assign(high=ranges["low"], open=True, digest_a=digests[:, 0], digest_b=digests[:, 1])
    return pd.concat([shown, ranges[ranges["low"] < ranges["high"]].assign(open=False, digest_a=0, digest_b=0)])


def all_windows(length: int):
    """Digests of every window at the listed grams, for grams too frequent to merge in one task.

    In a run of one character, each window equals the next: those are settled
    as one range, and the first of them is shown for other texts to compare.
    """

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[list] = []
            for _, after, before, (number, at, low, high) in wanted_anchors(batch, length):
                around = before + after
                for i in range(high - low + 1):
                    start, digest = at - high + i, xxhash.xxh3_128_digest(around[i : i + length])
                    if rows and rows[-1][0] == number and rows[-1][2] == start - 1 and rows[-1][3] == digest:
                        rows[-1][2] = start
                    else:
                        rows.append([number, start, start, digest])
                if len(rows) >= SHOWN_ROWS:
                    yield shown_ranges(rows)
                    rows = []
            if rows:
                yield shown_ranges(rows)

    return of


def cut_texts(length: int):
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        """Remove the bytes under windows that start in the given ranges."""
        rows = []
        for text, ranges in zip(texts, starts, strict=True):
            data, spans = text.encode(), []
            for low, high in sorted((r["low"], r["high"] + length) for r in ranges):
                if spans and low <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], high)
                else:
                    spans.append({"start": low, "end": high})
            kept, at = hashlib.sha256(), 0
            for span in spans:
                kept.update(data[at : span["start"]])
                at = span["end"]
            kept.update(data[at:])
            rows.append((sum(s["end"] - s["start"] for s in spans), len(spans), kept.hexdigest(), spans))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256", "removed"])

    return cut


def repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """What to remove of each document, judged on the input as it is.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``
    (of the remaining bytes) and ``removed``, the byte spans.  Texts count as
    UTF-8; a null text is empty.  Of equal texts only one is searched: all of
    their windows occur again, so they go entirely if they have ``length``
    bytes.  ``length`` is at least twice ``GRAM``.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    measured = pandas_udf(digests_of(length), "digest binary, n_bytes long, grams array<long>, uses array<long>")
    digests = saved(rows.select("doc_id", measured("text").alias("d")).select("doc_id", "d.*"))
    texts = digests.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first(F.arrays_zip("grams", "uses")).alias("grams")
    )
    texts = saved(texts.withColumn("number", F.monotonically_increasing_id()))
    starts = repeated_starts(rows, texts, length)

    ranges = starts.groupBy("number").agg(joined_ranges(F.collect_set(F.struct("low", "high"))).alias("starts"))
    single = texts.where("copies = 1").select("number", "digest", "first_id").join(ranges, "number")
    cut = pandas_udf(cut_texts(length), CUT)
    cuts = searched_texts(rows, saved(single), "starts").select("digest", cut("text", "starts").alias("cut"))
    copied = texts.where("copies > 1").select("digest", F.lit(True).alias("copied"))

    whole = F.col("copied").isNotNull() & (F.col("n_bytes") >= length)
    all_of_it = F.struct(
        F.col("n_bytes").alias("n_removed"),
        F.lit(1).cast("long").alias("n_spans"),
        F.lit(hashlib.sha256().hexdigest()).alias("kept_sha256"),
        F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))).alias("removed"),
    )
    nothing = F.struct(
        F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"),
        F.lower(F.hex("digest")).alias("kept_sha256"),
        F.array().cast("array<struct<start:long,end:long>>").alias("removed"),
    )
    judged = digests.drop("grams", "uses").join(cuts, "digest", "left").join(copied, "digest", "left")
    return judged.select("doc_id", "n_bytes", F.when(whole, all_of_it).otherwise(F.coalesce("cut", nothing)).alias("c")).select(
        "doc_id", "n_bytes", "c.*"
    )


def joined_ranges(ranges: Column) -> Column:
    """An array of ``low`` to ``high`` in order, with those that touch made one."""
    none = F.array().cast("array<struct<low:bigint,high:bigint>>")
    start = F.struct(none.alias("done"), F.lit(None).cast("struct<low:bigint,high:bigint>").alias("last"))

    def step(state: Column, following: Column) -> Column:
        last = state["last"]
        touches = following["low"] <= last["high"] + 1
        grown = F.struct(last["low"].alias("low"), F.greatest(last["high"], following["high"]).alias("high"))
        return F.struct(
            F.when(touches | last.isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(last))).alias("done"),
            F.when(touches, grown).otherwise(following).alias("last"),
        )

    return F.aggregate(F.array_sort(ranges), start, step, lambda state: F.concat(state["done"], F.array(state["last"])))


def searched_texts(rows: DataFrame, wanted: DataFrame, listed: str) -> DataFrame:
    """The texts of ``wanted`` with its columns, one row for each.

    ``wanted`` goes to every task if its lists, counted first, are short
    enough; otherwise the texts are shuffled to it.
    """
    size = wanted.agg(F.count("*") * TEXT_BYTES + F.coalesce(F.sum(F.size(listed)), F.lit(0)) * 8).first()[0]
    keyed = rows.select("doc_id", "text", F.unhex(F.sha2(F.col("text"), 256)).alias("digest"))
    joined = keyed.join(F.broadcast(wanted) if size <= MAX_BROADCAST_BYTES else wanted, "digest")
    return joined.where(F.col("doc_id").eqNullSafe(F.col("first_id")))


def repeated_starts(rows: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Ranges ``low`` to ``high`` of places in text ``number`` whose window occurs again."""
    grams = texts.select("number", F.explode("grams").alias("g")).select("number", F.col("g.grams").alias("gram"), "g.uses")
    uses = saved(grams.groupBy("gram").agg(F.sum("uses").alias("uses")).where("uses > 1"))
    frequent = F.col("uses") > MAX_GRAM_ANCHORS
    found = []
    for part, is_frequent in ((uses.where(~frequent), False), (uses.where(frequent), True)):
        if part.isEmpty():
            continue
        listed = grams.join(part.select("gram"), "gram").groupBy("number").agg(F.collect_set("gram").alias("grams"))
        wanted = saved(texts.drop("grams", "copies").join(listed, "number"))
        selected = searched_texts(rows, wanted, "grams").select("text", "number", "grams")
        if is_frequent:
            found.append(selected.mapInPandas(all_windows(length), STARTS))
        else:
            buckets = 1 + part.agg(F.sum("uses")).first()[0] // MERGE_ANCHORS
            runs = selected.mapInPandas(runs_of(buckets, length), RUN)
            dealt = runs.repartition(buckets, "bucket").sortWithinPartitions("bucket")
            found.append(dealt.mapInPandas(merge_buckets(length), STARTS))
    if not found:
        return texts.select("number", F.lit(0).alias("low"), F.lit(0).alias("high")).limit(0)
    starts = saved(reduce(DataFrame.unionAll, found))
    again = rows_of_repeated_keys(starts.where("open"), ["digest_a", "digest_b"])
    return starts.where("not open").unionByName(again).select("number", "low", "high")
