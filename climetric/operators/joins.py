"""Joins of the large observation table to small station-keyed dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is shipped whole to every task, by the length of its
# rows as JSON text.  What a task holds of them is at most a few times that.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def text_bytes(df: DataFrame) -> int:
    """Length of all rows as JSON text, missing values included."""
    row = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return df.agg(F.sum(F.octet_length(row).cast("long"))).first()[0] or 0


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only when it is small.

    The dimension's size is measured first (one cheap job over a small table).
    Under the bound the fact table is not shuffled at all; over it Spark plans
    a shuffle join and adaptive execution splits skewed keys.
    """
    if text_bytes(dim) <= MAX_BROADCAST_BYTES:
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)


def join_expanded(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join where a side has been multiplied by ``explode``, moving both sides by key.

    Spark sizes such a table by the rows it had before, takes it for a small one
    and would gather all of it in the driver to send it to every task.
    """
    return left.hint("merge").join(right, on, how)


# Rows that a task gets where a table is dealt out to be sorted or grouped in memory.
ROWS_PER_TASK = 1 << 20


def dealt(df: DataFrame, *keys: str, counted: DataFrame | None = None) -> DataFrame:
    """``df`` moved by ``keys``, to as many tasks as bound what each has to hold.

    ``counted`` is a table of at least as many rows that is cheaper to count.
    """
    tasks = (df if counted is None else counted).count() // ROWS_PER_TASK
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)


def attach_scalar(df: DataFrame, scalar_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    ``scalar_row`` must be a global aggregate (one row by construction), so
    broadcasting it is bounded.
    """
    return df.join(F.broadcast(scalar_row), how="inner")
