"""Short codes for vectors: product quantisation in exact integer arithmetic.

Components are scaled to integers, and a vector is cut into equal parts.  Each
part has a codebook of at most 256 entries, learned by Lloyd's rounds, and a
vector's code names the nearest entry of each part.

Distances need dot products of all parts with all entries.  BLAS multiplies
only floating point fast, so integers are split into limbs whose products stay
below 2**53, where float64 is exact.  The limb products are put together in
int64, and the nearest entry is the first of the smallest distances.  So the
codes are the same on every machine and however the rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from climetric.llm.shared import attach, saved

SCALE = 1024
ENTRIES = 256
# Vectors whose distances to all entries are held at once.
BLOCK = 4096
MAX_LONG = (1 << 63) - 1


def largest_component(size: int) -> int:
    """The largest integer whose squared distances, summed over ``size`` components, stay within 2**62."""
    return 1 << (30 - (size.bit_length() + 1) // 2)


def scaled(vector: np.ndarray | None, size: int) -> bytes | None:
    """Integer components of a vector as bytes; None unless it has ``size`` finite components.

    Components beyond the largest that distances can hold count as that one.
    """
    if vector is None or len(vector) != size:
        return None
    values = np.asarray(vector, np.float64)
    if not np.isfinite(values).all():
        return None
    limit = largest_component(size)
    return np.clip(np.floor(values * SCALE), -limit, limit).astype("<i4").tobytes()


def unpacked(vectors: pd.Series, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<i4").reshape(len(vectors), size).astype(np.int64)


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 arrays ``a, b, ...`` with ``values = a + b * 2**bits + ...``; the last one carries the sign."""
    found = []
    while values.size and (values.min() < -(1 << bits) or values.max() >= 1 << bits):
        found.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*found, values.astype(np.float64)]


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of int64 matrices, exact where the result fits int64."""
    bits = (52 - max(a.shape[1], 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, low in enumerate(limbs(a, bits)):
        for j, other in enumerate(limbs(b, bits)):
            total += (low @ other.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each row, the first among equals, and its squared distance."""
    distances = (entries**2).sum(axis=1) - 2 * dot_products(values, entries)
    at = distances.argmin(axis=1)
    return at, distances[np.arange(len(at)), at] + (values**2).sum(axis=1)


@dataclass
class Codebooks:
    """One matrix of integer entries for each part of a vector."""

    entries: list[np.ndarray]

    @classmethod
    def start(cls, vectors: np.ndarray, parts: int) -> Codebooks:
        return cls(np.array_split(vectors, parts, axis=1))

    def assign(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part its columns, the nearest entries and their squared distances."""
        end = 0
        for entries in self.entries:
            first, end = end, end + entries.shape[1]
            part = vectors[:, first:end]
            yield part, *nearest(part, entries)

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position."""
        return hashlib.sha256(",".join(str(x) for e in self.entries for x in e.ravel().tolist()).encode()).hexdigest()


def part_sums(books: Codebooks, size: int):
    """For each part and entry of a task's vectors: how many have it, and the sum of their components."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros_like(entries) for entries in books.entries]
        counts = [np.zeros(len(entries), np.int64) for entries in books.entries]
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                vectors = unpacked(batch["vector"][first : first + BLOCK], size)
                for number, (part, at, _) in enumerate(books.assign(vectors)):
                    np.add.at(sums[number], at, part)
                    counts[number] += np.bincount(at, minlength=len(counts[number]))
        rows = [
            (number, int(entry), int(counts[number][entry]), sums[number][entry])
            for number in range(len(sums))
            for entry in np.flatnonzero(counts[number])
        ]
        yield pd.DataFrame(rows, columns=["part", "entry", "uses", "sums"])

    return of


def improved(vectors: DataFrame, books: Codebooks, size: int) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay.

    Tasks add up their own vectors first, so one row per task and entry is
    shuffled, and one row per entry reaches the driver.
    """
    sums = vectors.select("vector").mapInPandas(part_sums(books, size), "part int, entry int, uses long, sums array<long>")
    widest = max(entries.shape[1] for entries in books.entries)
    totals = sums.groupBy("part", "entry").agg(F.sum("uses"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(widest))))
    entries = [part.copy() for part in books.entries]
    for part, entry, uses, total in totals.collect():
        entries[part][entry] = np.array(total[: entries[part].shape[1]], np.int64) // uses
    return Codebooks(entries)


def encoded(
    rows: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = 4, rounds: int = 4
) -> tuple[DataFrame, Codebooks | None]:
    """``vec_id``, ``label``, ``code`` and ``error`` of every usable vector, and the codebooks.

    The codebooks start as the vectors of the smallest ids.  A code has two hex
    digits for each part; the error is the squared distance from the vector to
    what its code stands for.  Vectors that are null, or hold null or
    non-finite components, are left out, and so are those of another length
    than the most frequent one.  Null ids count as the largest.  Where a
    length is no multiple of ``parts``, the first parts are longer by one.  No
    usable vector gives no rows and no codebooks.
    """
    lengths = rows.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 1

    @pandas_udf("binary")
    def integers(vectors: pd.Series) -> pd.Series:
        return pd.Series([scaled(vector, size) for vector in vectors], dtype=object)

    columns = F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), integers(F.col(vector_col)).alias("vector")
    vectors = saved(rows.select(*columns).where("vector is not null"))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").toPandas()
    if first.empty:
        return vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), None
    books = Codebooks.start(unpacked(first["vector"], size), parts)
    for _ in range(rounds):
        books = improved(vectors, books, size)

    @pandas_udf("code string, error long")
    def coded(column: pd.Series) -> pd.DataFrame:
        codes, errors = [], []
        for start in range(0, len(column), BLOCK):
            found = list(books.assign(unpacked(column[start : start + BLOCK], size)))
            digits = np.stack([at for _, at, _ in found], axis=1).astype(np.uint8)
            codes += [row.tobytes().hex() for row in digits]
            errors.append(sum(distance for _, _, distance in found))
        return pd.DataFrame({"code": codes, "error": np.concatenate(errors) if errors else []})

    return vectors.select("vec_id", "label", coded("vector").alias("c")).select("vec_id", "label", "c.*"), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the errors summed over rows of the same label, nulls together.

    Each label's rows are added up before they meet the codes again.  A sum
    beyond the largest long counts as that one.
    """
    codes = saved(codes)
    total = F.coalesce(F.try_sum("error"), F.lit(MAX_LONG)).alias("label_error")
    return attach(codes, F.col("label"), saved(codes.groupBy("label").agg(total)), "label", ["label_error"])
