"""Jobs that read the observations once, save month tallies or reporting years, and answer from those."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from climetric.operators import stations as st
from climetric.operators import tallies as ta
from climetric.plans.archive import Archive
from climetric.session import shared_output_root
from climetric.sources.archive import archive_splits
from climetric.sources.sinks import write_parquet

REPORTED_SCHEMA = "element STRING, station_id STRING, year INT, source_file STRING"


def analysis_answers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every counting question of the analysis in one table, from one reading of the observations."""
    a = Archive(spark, folder)
    path = f"{out_dir or shared_output_root(spark)}/month_tallies"
    write_parquet(ta.month_tallies(a.typed_with_source), path)
    tallies = spark.read.parquet(path)
    parts = [
        st.station_census(a.enriched).withColumnRenamed("station_count", "value"),
        ta.observation_answers(tallies, a.enriched),
        ta.pairing_answers(tallies, a.stations),
        ta.inventory_answers(a.inventory, a.summary),
        ta.split_answers(archive_splits(a.listing)),
    ]
    return reduce(DataFrame.unionByName, parts)


def station_day_calendars(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each station's days per year and core element as a compact calendar, saved by year.

    ``operators.tallies`` has completeness, unpaired days and snow days from it.
    Adaptive execution deals a large year to several tasks.
    """
    path = f"{out_dir or shared_output_root(spark)}/station_day_calendars"
    calendars = ta.station_day_calendars(ta.month_tallies(Archive(spark, folder).typed_with_source))
    write_parquet(calendars.hint("rebalance", "year"), path, partition_by=("year",))
    return spark.read.parquet(path).select(*calendars.columns)


def record_delivery(typed_with_source: DataFrame, path: str) -> None:
    """Save which stations the given daily files report, replacing what was saved of the same files.

    Other files' parts are neither read nor written.  A file that is delivered
    again without any dated core observation keeps its old part.
    """
    write_parquet(ta.reporting_years(typed_with_source).repartition("source_file"), path, partition_by=("source_file",))


def stations_in_saved_periods(spark: SparkSession, path: str) -> DataFrame:
    """Stations per element and span of years, from the saved deliveries alone."""
    return ta.stations_in_any_period(spark.read.schema(REPORTED_SCHEMA).parquet(path))


def stations_reporting_in_any_period(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """How many stations measured each core element in any span of years, to choose a base period."""
    path = f"{out_dir or shared_output_root(spark)}/reporting_years"
    record_delivery(Archive(spark, folder).typed_with_source, path)
    return stations_in_saved_periods(spark, path)
