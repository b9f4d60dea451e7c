"""Jobs over the station dimension and the inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climetric.operators import geo
from climetric.operators import inventory as inv
from climetric.operators import stations as st
from climetric.plans.archive import Archive
from climetric.session import shared_output_root
from climetric.sources.sinks import write_parquet


def enriched_stations_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the station dimension, save it as Parquet (replacing earlier output) and return it."""
    path = f"{out_dir or shared_output_root(spark)}/enriched_stations"
    write_parquet(Archive(spark, folder).enriched, path)
    return spark.read.parquet(path)


def with_country_name(spark: SparkSession, folder: str) -> DataFrame:
    """Country code and name of every station; unknown codes give a NULL name."""
    a = Archive(spark, folder)
    return st.with_country_name(a.stations, a.countries).select(
        "station_id", "country_code", "country_name"
    )


def with_state_name(spark: SparkSession, folder: str) -> DataFrame:
    """State code and name of every station; NULL when it has no known state."""
    a = Archive(spark, folder)
    return st.with_state_name(a.stations, a.states).select("station_id", "state_code", "state_name")


def station_element_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per inventory station: element set, core/other/all counts and active years."""
    return Archive(spark, folder).summary


def core_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows of the five core elements."""
    return inv.core_inventory(Archive(spark, folder).inventory)


def core_inventory_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows per core element."""
    return inv.core_inventory_counts(Archive(spark, folder).inventory)


def stations_with_all_core(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose inventory holds all five core elements."""
    return inv.stations_with_all_core(Archive(spark, folder).summary)


def single_element_stations(spark: SparkSession, folder: str, element: str = "PRCP") -> DataFrame:
    """Stations that collect one element only (PRCP by default)."""
    return inv.single_element_stations(Archive(spark, folder).inventory, element)


def stations_without_wmo(spark: SparkSession, folder: str) -> DataFrame:
    """Stations without a WMO id."""
    return st.stations_without_wmo(Archive(spark, folder).stations)


def inventory_station_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Largest distance between a station's inventory coordinates and its station-file point."""
    a = Archive(spark, folder)
    return inv.inventory_station_drift(a.stations, a.inventory)


def station_census(spark: SparkSession, folder: str) -> DataFrame:
    """Station totals: all, active in 2017, per network, several networks, southern, US territories, no WMO id."""
    return st.station_census(Archive(spark, folder).enriched)


def country_station_counts_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stations per country (empty countries count 0), saved as Parquet and returned."""
    a = Archive(spark, folder)
    path = f"{out_dir or shared_output_root(spark)}/country_station_counts"
    write_parquet(st.country_station_counts(a.stations, a.countries), path)
    return spark.read.parquet(path)


def state_station_counts_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stations per state that has stations, saved as Parquet and returned."""
    a = Archive(spark, folder)
    path = f"{out_dir or shared_output_root(spark)}/state_station_counts"
    write_parquet(st.state_station_counts(a.stations, a.states), path)
    return spark.read.parquet(path)


def stations_active_in(spark: SparkSession, folder: str, year: int = 2017, strict_start: bool = False) -> DataFrame:
    """Stations whose inventory span covers a year (start year inclusive unless strict)."""
    return st.stations_active_in(Archive(spark, folder).enriched, year, strict_start)


def stations_in_network(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station and network (GSN, HCN, CRN) it belongs to."""
    return st.network_memberships(Archive(spark, folder).stations)


def stations_in_multiple_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Stations in more than one network, with the count."""
    return st.stations_in_multiple_networks(Archive(spark, folder).stations)


def southern_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations strictly south of the equator."""
    return st.southern_stations(Archive(spark, folder).stations)


def countries_matching(spark: SparkSession, folder: str, text: str = "United States") -> DataFrame:
    """Countries whose name contains a text, with station counts and their total."""
    a = Archive(spark, folder)
    return st.countries_matching(st.country_station_counts(a.stations, a.countries), text)


def stations_in_country(spark: SparkSession, folder: str, country: str = "NZ") -> DataFrame:
    """One country's stations with their coordinates."""
    return st.stations_in_country(Archive(spark, folder).stations, country)


def inventory_active_stations_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Active stations for every year between the earliest and latest active year."""
    return inv.inventory_active_stations_by_year(Archive(spark, folder).enriched)


def nz_station_distance_export(
    spark: SparkSession, folder: str, country: str = "NZ", out_dir: str | None = None
) -> DataFrame:
    """All pairs of a country's stations with distances, saved nearest first as Parquet."""
    pairs = geo.country_station_pairs(Archive(spark, folder).stations, country)
    path = f"{out_dir or shared_output_root(spark)}/{country.lower()}_station_distances"
    write_parquet(pairs.orderBy(*geo.nearest_first(pairs)), path)
    return spark.read.parquet(path)


def closest_station_pairs(spark: SparkSession, folder: str, country: str = "NZ", k: int = 10) -> DataFrame:
    """The k closest pairs of one country's stations."""
    return geo.closest_station_pairs(st.stations_in_country(Archive(spark, folder).stations, country), k)


def nearest_station_within_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every station's nearest other station in its country."""
    return geo.nearest_station_within_country(Archive(spark, folder).stations)


def closest_pair_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The closest pair of stations of every country."""
    nearest = geo.nearest_station_within_country(Archive(spark, folder).stations)
    return geo.closest_pair_per_country(nearest)
