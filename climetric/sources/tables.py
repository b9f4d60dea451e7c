"""Access to an archive stored as one Parquet table per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of an archive folder: raw daily rows (with their file name), the four
# fixed-width files as lines, and the archive's file listing.
ARCHIVE_TABLES = (
    "observations",
    "station_lines",
    "inventory_lines",
    "country_lines",
    "state_lines",
    "archive_files",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; the scan is lazy, so later filters and
    projections are pushed into it."""
    return spark.read.parquet(table_path(folder, name))
