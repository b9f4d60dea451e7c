"""Writers for the archive's outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# CSV options that leave spaces and tabs around text values as they are.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, in any file system that Spark reads."""
    try:
        spark.read.text(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raise an error if an export is already there, before a job writes anything."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"{path} exists; choose another output folder")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Save a table as Parquet, replacing earlier output at ``path``.

    With ``partition_by`` the overwrite is dynamic: only the partitions present
    in ``df`` are replaced, so a rerun for some years leaves the others alone.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_single_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] = (),
    mode: str = "errorifexists",
) -> None:
    """Export one headerless CSV part file, for plotting.

    The export is meant for extracts and aggregates that one writer can
    handle; rows are gathered into one partition and then sorted there, so the
    order holds in the file.  ``mode`` defaults to failing when ``path`` exists.
    """
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode(mode).options(header="false", **KEEP_SPACES).csv(path)


def csv_line_count(spark: SparkSession, path: str) -> DataFrame:
    """Number of lines in the CSV export at ``path`` (one row, ``line_count``)."""
    return spark.read.text(path).agg(F.count(F.lit(1)).alias("line_count"))


def reconcile_export(spark: SparkSession, path: str, source: DataFrame) -> DataFrame:
    """Compare an export's line count with its source's row count.

    Returns one row: ``source_rows``, ``exported_lines`` and ``matches``.
    Both sides are single-row aggregates, so they are joined on no key.
    """
    exported = csv_line_count(spark, path).withColumnRenamed("line_count", "exported_lines")
    rows = source.agg(F.count(F.lit(1)).alias("source_rows"))
    return rows.join(F.broadcast(exported), how="inner").select(
        "source_rows",
        "exported_lines",
        (F.col("source_rows") == F.col("exported_lines")).alias("matches"),
    )
