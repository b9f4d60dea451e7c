"""The archive's file listing: which daily files exist, their sizes and blocks.

A listing has one row per file: ``path``, ``length_bytes``, ``modified_at``,
``block_size`` and ``replication``.  The questions asked of it (how many daily
files, which years, how many bytes, how parallel a read can be) are small
aggregates over the listing, never reads of the data files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Path of a daily data file: .../daily/<four-digit year>.csv.gz
DAILY_FILE_PATTERN = r"/daily/([0-9]{4})\.csv\.gz\z"


def list_archive(
    spark: SparkSession, root: str, block_size: int = 128 * 1024 * 1024
) -> DataFrame:
    """A listing of the files under ``root`` taken from the file system.

    Only ``path``, ``length`` and ``modificationTime`` are selected, so file
    contents are never read.  The storage block size is not exposed by the
    file source, so it is a parameter; replication is unknown (NULL).  Empty
    files are not listed by the file source.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path"),
            F.col("length").alias("length_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
    return files.select(
        "path",
        "length_bytes",
        "modified_at",
        F.lit(block_size).cast("bigint").alias("block_size"),
        F.lit(None).cast("int").alias("replication"),
    )


def archive_manifest(listing: DataFrame) -> DataFrame:
    """Daily data files (non-empty ``.../daily/<yyyy>.csv.gz``): count, first and last year, bytes."""
    year = F.regexp_extract("path", DAILY_FILE_PATTERN, 1)
    daily = listing.filter((year != "") & (F.col("length_bytes") > 0)).select(
        year.cast("int").alias("year"), "length_bytes"
    )
    return daily.agg(
        F.count(F.lit(1)).alias("file_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("length_bytes").cast("bigint").alias("total_bytes"),
    )


def archive_size(listing: DataFrame) -> DataFrame:
    """Files and bytes per dataset, plus a NULL-dataset row over all listed files.

    A file's dataset is ``daily`` when its directory is named ``daily``,
    otherwise its own name.  The total row is there for an empty listing too.
    """
    parts = F.split(F.col("path"), "/")
    parent = F.element_at(parts, -2)
    name = F.element_at(parts, -1)
    dataset = F.when(parent == "daily", F.lit("daily")).otherwise(name)
    totals = (F.count(F.lit(1)).alias("file_count"), F.coalesce(F.sum("length_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))
    files = listing.select(dataset.alias("dataset"), "length_bytes")
    everything = files.agg(*totals).select(F.lit(None).cast("string").alias("dataset"), "file_count", "total_bytes")
    return files.groupBy("dataset").agg(*totals).unionByName(everything)


def archive_splits(listing: DataFrame) -> DataFrame:
    """Blocks and possible input splits of each non-empty file.

    ``blocks`` is the length divided by the block size, rounded up; a gzip
    file cannot be split, so it is read by one task whatever its blocks.
    """
    blocks = F.expr("(length_bytes + block_size - 1) div block_size").cast("bigint")
    return listing.filter(F.col("length_bytes") > 0).select(
        "path",
        "length_bytes",
        blocks.alias("blocks"),
        F.when(F.col("path").endswith(".gz"), F.lit(1).cast("bigint"))
        .otherwise(blocks)
        .alias("splits"),
    )


def measured_splits(spark: SparkSession, root: str) -> DataFrame:
    """Input splits and lines per file, as Spark actually reads the files under ``root``.

    Each line carries the start of the split it was read from; counting
    distinct starts per file gives the read parallelism: one for a gzip file
    however large, several for a large plain file.  Reading every line makes
    this a full pass over the files.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("length_bytes"),
            F.col("_metadata.file_block_start").alias("_split"),
        )
    )
    return lines.groupBy("path", "length_bytes").agg(
        F.count_distinct("_split").alias("splits"),
        F.count(F.lit(1)).alias("lines"),
    )
