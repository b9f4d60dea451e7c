"""Jobs over the daily observations: volumes, integrity, pairing and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climetric.operators import approx
from climetric.operators import observations as ob
from climetric.operators import quality as qa
from climetric.plans.archive import Archive


def daily_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in the 2010 file, the 2017 file, the 2010-2015 files and the whole archive, by file name."""
    return ob.observation_counts(Archive(spark, folder).raw)


def core_element_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Observations per core element over the whole archive, to see which element dominates."""
    return ob.core_element_volume(Archive(spark, folder).typed)


def core_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations of the five core elements, unchanged, repeats kept."""
    return ob.core_observations(Archive(spark, folder).typed)


def daily_station_check(spark: SparkSession, folder: str) -> DataFrame:
    """Integrity check: rows and distinct ids of observations whose station is unknown."""
    a = Archive(spark, folder)
    return qa.daily_station_check(a.typed, a.stations)


def orphan_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations whose station id is missing from the station file."""
    a = Archive(spark, folder)
    return qa.orphan_observations(a.typed, a.stations)


def unknown_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct observation station ids that no station line carries."""
    a = Archive(spark, folder)
    return qa.unknown_station_ids(a.raw, a.parsed_stations)


def enrich_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct observations with their station's attributes; unknown stations keep NULLs."""
    a = Archive(spark, folder)
    return ob.enrich_observations(a.typed, a.enriched)


def deduplicate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations with verbatim repeats removed; revised versions stay."""
    return ob.deduplicate_observations(Archive(spark, folder).typed)


def first_observations(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The first n observations in a total order of all columns, a bounded preview."""
    return ob.first_observations(Archive(spark, folder).typed, n)


def quality_flag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Observations per quality flag, unflagged rows as their own group."""
    return ob.quality_flag_histogram(Archive(spark, folder).raw)


def quality_flags_by_element(spark: SparkSession, folder: str) -> DataFrame:
    """Observations per element and quality flag."""
    return ob.quality_flags_by_element(Archive(spark, folder).raw)


def station_day_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-day with a temperature row, whether TMIN and TMAX were reported."""
    return qa.station_day_elements(Archive(spark, folder).typed)


def station_days_with(spark: SparkSession, folder: str, element: str = "TMAX") -> DataFrame:
    """Station-days that report one temperature element (TMAX by default)."""
    return qa.station_days_with(qa.station_day_elements(Archive(spark, folder).typed), element)


def unpaired_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days with a TMIN and no TMAX."""
    return qa.unpaired_station_days(qa.station_day_elements(Archive(spark, folder).typed))


def unpaired_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with at least one TMIN-only day."""
    return qa.unpaired_stations(qa.station_day_elements(Archive(spark, folder).typed))


def unpaired_network_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with a TMIN-only day that belong to GSN, HCN or CRN."""
    a = Archive(spark, folder)
    return qa.unpaired_network_stations(qa.station_day_elements(a.typed), a.stations)


def tmin_tmax_pairing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of station-days, TMAX days, TMIN-only days and the stations behind them."""
    a = Archive(spark, folder)
    return qa.tmin_tmax_pairing_report(qa.station_day_elements(a.typed), a.stations)


def wettest_country_years(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k country-years with the highest mean precipitation."""
    a = Archive(spark, folder)
    return ob.wettest_country_years(ob.mean_by_country_year(a.typed, a.enriched), k)


def state_year_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    """Mean precipitation per state and year, for stations with a state code."""
    a = Archive(spark, folder)
    return ob.state_year_mean(a.typed, a.enriched)


def country_year_element_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, values, mean, minimum and maximum per country, year and core element."""
    a = Archive(spark, folder)
    return ob.country_year_element_stats(a.typed, a.enriched)


def country_year_temperature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily maximum and minimum temperature per country and year."""
    a = Archive(spark, folder)
    return ob.country_year_temperature_means(a.typed, a.enriched)


def network_element_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Core observations per network and element."""
    a = Archive(spark, folder)
    return ob.network_element_counts(a.typed, a.stations)


def stations_reporting_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, stations that reported and how many of them the station file knows."""
    a = Archive(spark, folder)
    return ob.stations_reporting_per_year(a.typed, a.stations)


def station_year_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Days reported and share of the year covered per station, year and core element."""
    return ob.station_year_completeness(Archive(spark, folder).typed)


def station_day_temperature_range(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperature range for station-days with both a TMAX and a TMIN value."""
    return ob.station_day_temperature_range(Archive(spark, folder).typed)


def conflicting_observation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys delivered with differing contents: rows, versions and value range."""
    return qa.conflicting_observations(Archive(spark, folder).typed)


def inventory_daily_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory years against observed years per station and element, with a status."""
    a = Archive(spark, folder)
    return qa.inventory_daily_consistency(a.typed, a.inventory)


def approx_station_day_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct station-days with TMIN or TMAX, from a distinct-count sketch."""
    return approx.approx_station_day_count(Archive(spark, folder).typed)


def approx_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of values per core element."""
    return approx.approx_value_percentiles(Archive(spark, folder).typed)


def approx_reporting_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting stations per country code and year."""
    return approx.approx_reporting_stations(Archive(spark, folder).typed)


def station_element_year_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Years inside a station-element's inventory span with no dated observation."""
    a = Archive(spark, folder)
    return qa.station_element_year_gaps(a.typed, a.inventory)


def element_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per element and delivery year: rows, values, sentinels and value range."""
    return qa.element_value_profile(Archive(spark, folder).typed_with_source)


def country_year_snow_days(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days with snow on the ground per country and year."""
    a = Archive(spark, folder)
    return ob.country_year_snow_days(a.typed, a.enriched)


def network_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per network, year and core element: how many member stations reported it."""
    a = Archive(spark, folder)
    return ob.network_coverage_by_year(a.typed, a.stations)


def station_year_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, year and core element: the year's mean against the station's long-run mean."""
    return ob.station_year_anomalies(Archive(spark, folder).typed)


def delivery_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily file: rows, late rows (dated in an earlier year), early rows and undated rows."""
    return qa.delivery_timeliness(Archive(spark, folder).typed_with_source)


def delivery_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per file year: keys delivered, keys already delivered by an earlier file, and how many changed."""
    return qa.delivery_revisions(Archive(spark, folder).typed_with_source)


def readings_outside_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Readings from years in which, by the inventory, the station didn't measure that element."""
    a = Archive(spark, folder)
    return qa.readings_outside_inventory(a.typed, a.inventory)
