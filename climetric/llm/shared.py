"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.session import shared_output_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs one read, not the steps before it.
    """
    spark = df.sparkSession
    path = shared_output_root(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint, for the small tables of iterative jobs."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_output_root(df.sparkSession))
    return df.checkpoint()


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without_keys(df: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in the one column of ``dropped``; nulls match nulls."""
    name = fresh_name(df, "dropped_key")
    dropped = dropped.toDF(name)
    return df.join(dropped, key.eqNullSafe(F.col(name)), "left_anti")


# Keys with more rows than this, or than one in so many of all rows, count as frequent.
FREQUENT_ROWS = 1_000
FREQUENT_SHARE = 100_000


def rows_of_repeated_keys(rows: DataFrame, keys: Sequence[str], more_than: int = 1) -> DataFrame:
    """The rows whose key, without nulls, stands in more than ``more_than`` rows."""
    return rows_with_keys(rows, rows.groupBy(*keys).agg(F.count("*").alias("uses")).where(F.col("uses") > more_than), keys)


def rows_with_keys(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key is in ``wanted``, a table of keys with their ``uses``.

    Frequent keys are so few that they go to every task; only rows of the
    others are shuffled, so no task gets all rows of one key.
    """
    uses = saved(wanted)
    limit = max(FREQUENT_ROWS, (uses.agg(F.sum("uses")).first()[0] or 0) // FREQUENT_SHARE)
    frequent, others = F.broadcast(uses.where(F.col("uses") > limit).select(*keys)), uses.where(F.col("uses") <= limit).select(*keys)
    rare = rows.join(frequent, list(keys), "left_anti").join(others, list(keys), "left_semi")
    return rows.join(frequent, list(keys), "left_semi").unionByName(rare)


def attach(df: DataFrame, key: Column, facts: DataFrame, fact_key: str, columns: Sequence[str]) -> DataFrame:
    """``df`` with ``columns`` of ``facts``, which has at most one row for each key.

    Columns of the same name in ``df`` are replaced; nulls match nulls.
    """
    name = fresh_name(df, "attached_key")
    kept = df.withColumn(name, key).drop(*columns)
    right = fresh_name(kept, "fact_key")
    facts = facts.select(F.col(fact_key).alias(right), *columns)
    return kept.join(facts, F.col(name).eqNullSafe(F.col(right)), "left").drop(name, right)
