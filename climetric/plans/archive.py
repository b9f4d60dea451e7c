"""Lazy access to the parsed tables of one archive folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from climetric.operators import inventory as inv
from climetric.operators import stations as st
from climetric.schema import OBSERVATION_COLUMNS
from climetric.sources.daily import type_observations
from climetric.sources.fixed_width import read_countries, read_inventory, read_states, read_stations
from climetric.sources.tables import load_table


class Archive:
    """The archive's tables, parsed on first use.  Nothing is cached in memory:
    each property is a lazy plan, so each job reads only the columns it needs.

    ``typed_table`` names a converted observation table (Parquet partitioned
    by year, as written by ``plans.exports.convert_to_parquet_by_year``).  When
    given, typed observations come from it: Parquet splits by row group, so a
    scan is spread over many tasks, while a gzip daily file is read by one task
    whole, and filters on ``year`` prune whole partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, typed_table: str | None = None):
        self.spark = spark
        self.folder = folder
        self.typed_table = typed_table

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.folder, name)

    @cached_property
    def raw(self) -> DataFrame:
        """Raw daily rows with their file name."""
        return self.table("observations")

    @cached_property
    def typed(self) -> DataFrame:
        if self.typed_table:
            return self.spark.read.parquet(self.typed_table).select(*OBSERVATION_COLUMNS)
        return type_observations(self.raw)

    @cached_property
    def typed_with_source(self) -> DataFrame:
        if self.typed_table:
            return self.spark.read.parquet(self.typed_table).select(*OBSERVATION_COLUMNS, "source_file")
        return type_observations(self.raw, keep_source=True)

    @cached_property
    def station_lines(self) -> DataFrame:
        return self.table("station_lines")

    @cached_property
    def parsed_stations(self) -> DataFrame:
        return read_stations(self.station_lines)

    @cached_property
    def stations(self) -> DataFrame:
        """The station set: one row per station id."""
        return st.station_set(self.station_lines)

    @cached_property
    def countries(self) -> DataFrame:
        return read_countries(self.table("country_lines"))

    @cached_property
    def states(self) -> DataFrame:
        return read_states(self.table("state_lines"))

    @cached_property
    def inventory(self) -> DataFrame:
        return read_inventory(self.table("inventory_lines"))

    @cached_property
    def summary(self) -> DataFrame:
        return inv.station_element_summary(self.inventory)

    @cached_property
    def enriched(self) -> DataFrame:
        return st.enrich_stations(self.stations, self.countries, self.states, self.inventory)

    @cached_property
    def listing(self) -> DataFrame:
        return self.table("archive_files")
