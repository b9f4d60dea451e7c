"""Jobs that read and type the archive's sources, and describe its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.plans.archive import Archive
from climetric.sources import archive as listing_ops
from climetric.sources.daily import daily_file, daily_files, type_observations


def read_daily_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily row, typed; one output row per input row."""
    return Archive(spark, folder).typed


def read_daily_year(spark: SparkSession, folder: str, year: int = 2017) -> DataFrame:
    """One year's file, typed; membership by file name, not by date."""
    return type_observations(daily_file(Archive(spark, folder).raw, year))


def read_daily_range(spark: SparkSession, folder: str, first: int = 2010, last: int = 2015) -> DataFrame:
    """The files of an inclusive range of years, typed."""
    return type_observations(daily_files(Archive(spark, folder).raw, first, last))


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Every station line parsed by the station layout; repeated lines stay repeated."""
    return Archive(spark, folder).parsed_stations


def read_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Every country line parsed into code and name."""
    return Archive(spark, folder).countries


def read_states(spark: SparkSession, folder: str) -> DataFrame:
    """Every state line parsed into code and name."""
    return Archive(spark, folder).states


def read_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every inventory line parsed into station, coordinates, element and years."""
    return Archive(spark, folder).inventory


LOAD_METRICS = (
    "daily_rows",
    "stations_rows",
    "states_rows",
    "countries_rows",
    "inventory_rows",
    "stations_without_wmo",
)


def load_sources_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five parsed sources and parsed station rows without a WMO id.

    Each source is counted by its own global aggregate; the one-row results
    are combined by union, never by a join.
    """
    a = Archive(spark, folder)

    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("metric"), "row_count"
        )

    parts = [
        count_of(a.typed.select("station_id"), "daily_rows"),
        count_of(a.parsed_stations.select("station_id"), "stations_rows"),
        count_of(a.states.select("state_code"), "states_rows"),
        count_of(a.countries.select("country_code"), "countries_rows"),
        count_of(a.inventory.select("station_id"), "inventory_rows"),
        count_of(a.parsed_stations.filter(F.col("wmo_id").isNull()).select("station_id"), "stations_without_wmo"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Number, first and last year, and bytes of the archive's daily data files."""
    return listing_ops.archive_manifest(Archive(spark, folder).listing)


def archive_size(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes per dataset of the archive, plus a total row."""
    return listing_ops.archive_size(Archive(spark, folder).listing)


def archive_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Storage blocks and possible input splits per non-empty archive file."""
    return listing_ops.archive_splits(Archive(spark, folder).listing)


__all__ = [
    "read_daily_all",
    "read_daily_year",
    "read_daily_range",
    "read_stations",
    "read_countries",
    "read_states",
    "read_inventory",
    "load_sources_report",
    "archive_manifest",
    "archive_size",
    "archive_splits",
]
