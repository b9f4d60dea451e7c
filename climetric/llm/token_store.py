"""Token ids as binary shards with keyed access.

A store is a folder of shards in ascending document order.  ``<shard>.ids``
holds nothing but token ids, little-endian, two bytes each (four for
vocabularies over 65,536).  ``<shard>.npz`` holds the order of documents, the
position where each one starts, and a minimal perfect hash of the shard's
keys: every key maps to its own slot, which stores the document's number and a
fingerprint that turns away keys that were never stored.  A lookup reads a few
bits and one slot, whatever the size of the shard.
"""

from __future__ import annotations

import io
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

MANIFEST = "shard string, position long, n_docs long, n_ids long, lowest long, highest long"
DOCUMENTS = "shard string, doc_id long, first_id long, n_tokens long, ids_crc32 long"
# Pieces whose ids a process remembers, some 150 bytes each.
MAX_PIECES = 1_000_000
# Text that one shard should hold at most, and at least where more tasks could share the work.
MOST_SHARD_BYTES = 256 << 20
LEAST_SHARD_BYTES = 8 << 20
# Texts whose ids are written at once.
BATCH_TEXTS = 256


# Latin letters end before this character; all of them are composed already.
LATIN_END = "\u0250"
# The one Latin letter whose lower case is two characters.
LONG_WHEN_LOWERED = "\u0130"


class Encoder:
    """Encodes whole texts with a tokenizer that drops white space, remembering pieces it has seen.

    White space always separates tokens there, so a text's ids are those of
    its pieces in a row.  Words of Latin letters, which pass normalisation and
    splitting unchanged but for case, go straight to the tokenizer's model, in
    the characters that stand for their bytes there.
    """

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.seen: dict[str, bytes] = {"": b""}
        stands_for = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.in_model = {ord(c): stands_for.pre_tokenize_str(c)[0][0] for c in map(chr, range(0x80, ord(LATIN_END))) if c.isalpha()}

    def stored(self, ids: list[int]) -> bytes:
        """Token ids as the payload holds them."""
        return pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def piece(self, piece: str) -> bytes:
        ids = self.seen.get(piece)
        if ids is None:
            word = piece.rstrip(".,;:!?")
            if word.isalpha() and max(word) < LATIN_END and LONG_WHEN_LOWERED not in word:
                lowered = word.lower()
                if lowered != piece:
                    ids = self.piece(lowered) + self.piece(piece[len(word) :])
                else:
                    ids = self.stored([token.id for token in self.tokenizer.model.tokenize(piece.translate(self.in_model))])
            else:
                ids = self.stored(self.tokenizer.encode(piece, add_special_tokens=False).ids)
            if len(self.seen) >= MAX_PIECES:
                self.seen = {"": b""}
            self.seen[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        pieces = text.replace("\n", " ").split(" ")
        parts = list(map(self.seen.get, pieces))
        if None in parts:
            parts = [self.piece(piece) if ids is None else ids for piece, ids in zip(pieces, parts, strict=True)]
        return b"".join(parts)


@lru_cache(maxsize=1)
def encoder_for(tokenizer_path: str) -> Encoder:
    """The encoder of this process, so that the tasks it runs share what it has seen."""
    return Encoder(tokenizer_path)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of each key, another set for each seed."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct integers: ``n`` keys get the slots 0 to ``n - 1``.

    Keys that share no bit with another key settle in the first level, the
    rest go on to the next; a slot is the number of set bits before the key's.
    """

    ROOM = 2

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.rank = np.concatenate([[0], np.cumsum(bits)]).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, sizes = [], []
        while len(keys):
            size = max(cls.ROOM * len(keys), 8)
            at = (mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, bool), np.array(sizes, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for keys that were not built in."""
        slots = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self.offsets[level] + (mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at]
            slots[open_[hit]] = self.rank[at[hit]]
            open_ = open_[~hit]
        return slots


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """One shard opened for reading."""

    def __init__(self, folder: str, name: str):
        self.files, path = fs.FileSystem.from_uri(folder)
        with self.files.open_input_file(f"{path}/{name}.npz") as file:
            parts = np.load(io.BytesIO(file.read()))
        self.keys, self.known, self.starts, self.width = parts["keys"], parts["known"], parts["starts"], int(parts["width"])
        self.numbers, self.prints = parts["numbers"], parts["prints"]
        self.index = PerfectHash(np.unpackbits(parts["bits"], count=int(parts["sizes"].sum())).astype(bool), parts["sizes"])
        self.payload = self.files.open_input_file(f"{path}/{name}.ids")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of the first document with each key, -1 where the key is not stored."""
        slots = self.index.slots(keys)
        found = slots >= 0
        found[found] = self.prints[slots[found]] == fingerprint(keys[found])
        return np.where(found, self.numbers[np.where(found, slots, 0)] if len(self.numbers) else -1, -1)

    def ids(self, number: int) -> np.ndarray:
        start, end = (int(x) * self.width for x in self.starts[number : number + 2])
        return np.frombuffer(self.payload.read_at(end - start, start), f"<u{self.width}")

    def get(self, key: int) -> np.ndarray | None:
        """The ids stored under a key, None if there are none."""
        number = int(self.find(np.array([key], np.int64))[0])
        return None if number < 0 else self.ids(number)


def index_of(keys: np.ndarray, known: np.ndarray, lengths: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """What a shard's index file holds; a key that several documents share points at the first."""
    numbers = np.flatnonzero(known)
    distinct, first = np.unique(keys[numbers], return_index=True)
    index = PerfectHash.build(distinct)
    slots = index.slots(distinct)
    at, prints = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.uint32)
    at[slots], prints[slots] = numbers[first], fingerprint(distinct)
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return {
        "keys": keys, "known": known, "starts": starts, "width": np.array(width),
        "bits": np.packbits(index.bits), "sizes": index.sizes, "numbers": at, "prints": prints,
    }


def shard_count(rows: DataFrame) -> int:
    """How many shards the texts need: enough to bound their size and to keep the cluster busy."""
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-size // MOST_SHARD_BYTES), min(tasks, -(-size // LEAST_SHARD_BYTES)))


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, *, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id``, and write the store under ``folder``; returns its manifest.

    A null text is empty.  Rows with a null id come first and have no key; of
    rows that repeat an id, keyed access finds the first.  A repeated or failed
    task writes files of its own name, and the manifest names only those of
    the tasks that were committed.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = fs.FileSystem.from_uri(folder)
        encoder, task = encoder_for(tokenizer_path), TaskContext.get()
        name = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}"
        end = encoder.stored([end_id])
        keys, known, lengths, out = [], [], [], None
        for batch in batches:
            if out is None:
                files.create_dir(path, recursive=True)
                out = files.open_output_stream(f"{path}/{name}.ids")
            present = batch["id"].notna().to_numpy()
            known.append(present)
            keys.append(batch["id"].fillna(0).to_numpy(np.int64))
            for start in range(0, len(batch), BATCH_TEXTS):
                rows = [encoder.encode(text) + end for text in batch["text"][start : start + BATCH_TEXTS]]
                lengths.append(np.fromiter(map(len, rows), np.int64, len(rows)) // encoder.width)
                out.write(b"".join(rows))
        if out is None:
            return
        out.close()
        keys, known, lengths = map(np.concatenate, (keys, known, lengths))
        np.savez(parts := io.BytesIO(), **index_of(keys, known, lengths, encoder.width))
        with files.open_output_stream(f"{path}/{name}.npz") as index:
            index.write(parts.getvalue())
        ids = keys[known] if known.any() else [None]
        row = [name, task.partitionId(), len(keys), int(lengths.sum()), ids[0], ids[-1]]
        yield pd.DataFrame([row], columns=["shard", "position", "n_docs", "n_ids", "lowest", "highest"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(shard_count(rows), "id").sortWithinPartitions("id", "text")
    ordered.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark, folder: str) -> DataFrame:
    """One row per shard, with ``start``: the ids in all shards before it."""
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_documents(spark, folder: str) -> DataFrame:
    """Every document of a store, read back from its files through the keyed index.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["shard"]:
                shard = Shard(folder, name)
                numbers = np.arange(len(shard.keys))
                # Documents that repeat an id follow the first one, which the index finds.
                begins = np.concatenate([[True], (np.diff(shard.keys) != 0) | ~shard.known[:-1]])
                repeats = numbers - np.maximum.accumulate(np.where(begins, numbers, 0))
                at = np.where(shard.known, shard.find(shard.keys) + repeats, numbers)
                for first in range(0, len(at), 4096):
                    part = at[first : first + 4096]
                    yield pd.DataFrame({
                        "shard": name,
                        "doc_id": pd.Series(shard.keys[part], dtype="Int64").where(shard.known[part]),
                        "first_id": shard.starts[part],
                        "n_tokens": shard.starts[part + 1] - shard.starts[part],
                        "ids_crc32": [zlib.crc32(shard.ids(int(i)).astype("<u4").tobytes()) for i in part],
                    })

    shards = read_manifest(spark, folder)
    # A given number keeps adaptive execution from reading all shards in one task, as their names are short.
    documents = shards.select("shard").repartition(max(shards.count(), 1)).mapInPandas(read, DOCUMENTS)
    placed = documents.join(F.broadcast(shards.select("shard", "start")), "shard")
    return placed.select("doc_id", (F.col("start") + F.col("first_id")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file by name, in ``folder`` or else the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
