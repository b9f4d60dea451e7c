"""Volumes, extracts and summaries of the daily observations.

Summaries that need a station attribute (country, state, network) first
reduce the observations per station (partial aggregation happens before the
shuffle), then join the much smaller per-station result to the dimension,
then finish the aggregate.  The join never sees raw observation rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.functions.dates import year_of
from climetric.operators.joins import join_dimension
from climetric.operators.stations import network_memberships, unpivot_counts
from climetric.schema import CORE_ELEMENTS, MISSING_VALUE, OBSERVATION_COLUMNS, SNOW_ELEMENTS, TEMPERATURE_ELEMENTS
from climetric.sources.daily import daily_file_name


def core_observations(typed: DataFrame, elements: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Observations whose element is exactly one of ``elements`` (case and spaces count)."""
    return typed.filter(F.col("element").isin(list(elements)))


def observation_counts(raw: DataFrame, year_a: int = 2010, year_b: int = 2017, first: int = 2010, last: int = 2015) -> DataFrame:
    """Rows of two single-year files, a range of files and the whole archive, in one scan.

    Membership goes by file name.  Only ``source_file`` is read.
    """
    name = F.col("source_file")
    in_range = name.isin([daily_file_name(y) for y in range(first, last + 1)])
    names = (f"rows_{year_a}", f"rows_{year_b}", f"rows_{first}_{last}", "rows_all")
    totals = raw.select("source_file").agg(
        F.count_if(name == daily_file_name(year_a)).alias(names[0]),
        F.count_if(name == daily_file_name(year_b)).alias(names[1]),
        F.count_if(in_range).alias(names[2]),
        F.count(F.lit(1)).alias(names[3]),
    )
    return unpivot_counts(totals, names, "metric", "observation_count")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table (``table``, ``row_count``).

    Each count is its own global aggregate over a single column; the one-row
    results are combined by union.
    """
    parts = [
        df.select(df.columns[0])
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def element_counts(df: DataFrame, count_name: str = "observation_count") -> DataFrame:
    return df.groupBy("element").agg(F.count(F.lit(1)).alias(count_name))


def core_element_volume(typed: DataFrame) -> DataFrame:
    return element_counts(core_observations(typed.select("element")))


def quality_flag_histogram(raw: DataFrame) -> DataFrame:
    """Rows per quality flag; unflagged (NULL) rows form their own group."""
    return raw.groupBy("quality_flag").agg(F.count(F.lit(1)).alias("observation_count"))


def quality_flags_by_element(raw: DataFrame) -> DataFrame:
    return raw.groupBy("element", "quality_flag").agg(
        F.count(F.lit(1)).alias("observation_count")
    )


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, or with ``keys`` the smallest row per key (a deterministic survivor).

    Both forms aggregate map-side first, so verbatim repeats of a hot key
    collapse before the shuffle.
    """
    if not keys:
        return df.distinct()
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*rest)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
    )


def deduplicate_observations(typed: DataFrame) -> DataFrame:
    return typed.distinct()


def first_observations(typed: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` rows in a total order of all eight columns, NULLs first.

    Planned as a top-k: each task keeps its own best ``n`` rows and only
    those reach the final merge.
    """
    order = [F.col(c).asc_nulls_first() for c in OBSERVATION_COLUMNS]
    return typed.orderBy(*order).limit(n)


def enrich_observations(typed: DataFrame, enriched: DataFrame) -> DataFrame:
    """Distinct observations with their station's attributes; unknown stations keep NULLs."""
    return join_dimension(typed.distinct(), enriched, "station_id", "left")


# ---------------------------------------------------------------- national extracts


def country_stations(enriched: DataFrame, country: str) -> DataFrame:
    return enriched.filter(F.col("country_code") == F.lit(country))


def country_extract(
    typed: DataFrame, enriched: DataFrame, country: str, elements: Sequence[str]
) -> DataFrame:
    """Observations of ``elements`` made by the enriched stations of one country, with their attributes.

    The element filter reaches the scan; the country's stations are a
    filtered dimension joined without shuffling the observations.
    Unknown stations are excluded even when their id names the country.
    """
    # For a two-character code the prefix test equals the country-code test,
    # and as ``startswith`` it reaches the Parquet scan, where row groups whose
    # station-id range lies outside the country are skipped.
    in_country = (
        F.col("station_id").startswith(country)
        if len(country) == 2
        else F.substring("station_id", 1, 2) == F.lit(country)
    )
    obs = core_observations(typed, elements).filter(in_country)
    return join_dimension(obs, country_stations(enriched, country), "station_id", "inner")


def series_for_export(extract: DataFrame) -> DataFrame:
    """Narrow rows for plotting: id, element, date, year and value."""
    return extract.select(
        "station_id", "element", "obs_date", year_of("obs_date").alias("year"), "value"
    )


def country_temperatures(typed: DataFrame, enriched: DataFrame, country: str = "NZ") -> DataFrame:
    return country_extract(typed, enriched, country, TEMPERATURE_ELEMENTS)


def country_snow(typed: DataFrame, enriched: DataFrame, country: str = "CH") -> DataFrame:
    return country_extract(typed, enriched, country, SNOW_ELEMENTS)


def date_coverage(extract: DataFrame, by: Sequence[str] = ("country_name",)) -> DataFrame:
    """First and last non-NULL observation date per group."""
    return extract.groupBy(*by).agg(
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date")
    )


def years_covered(series: DataFrame, country: str) -> DataFrame:
    """Distinct years with data (not the span); one row, 0 when there is none."""
    return series.agg(F.count_distinct("year").alias("years_covered")).select(
        F.lit(country).alias("country_code"), F.col("years_covered").cast("bigint")
    )


# ---------------------------------------------------------------- means and totals


def exact_mean(total: str, count: str):
    """Mean from summed integer totals and counts: NULL when there is no value."""
    return F.sum(total).cast("double") / F.nullif(F.sum(count), F.lit(0)).cast("double")


def _station_keys(enriched: DataFrame, *cols: str) -> DataFrame:
    return enriched.select("station_id", *cols)


def mean_by_country_year(typed: DataFrame, enriched: DataFrame, element: str = "PRCP") -> DataFrame:
    """Unweighted mean value per country code, country name and year.

    Observations are first reduced to (station, year) sums and counts; those
    few rows take the country from the dimension (unknown stations get NULL
    country and name) and are summed again.  Integer sums are exact, so the
    mean is the exact mean rounded once.
    """
    per_station = (
        typed.filter(F.col("element") == F.lit(element))
        .groupBy("station_id", year_of("obs_date").alias("year"))
        .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"))
    )
    located = join_dimension(
        per_station, _station_keys(enriched, "country_code", "country_name"), "station_id", "left"
    )
    return located.groupBy("country_code", "country_name", "year").agg(
        exact_mean("_sum", "_n").alias("mean_value")
    )


def wettest_country_years(rainfall: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` country-years with the highest mean, NULL means last, ties by key ascending."""
    return rainfall.orderBy(
        F.col("mean_value").desc_nulls_last(),
        F.col("country_code").asc_nulls_first(),
        F.col("country_name").asc_nulls_first(),
        F.col("year").asc_nulls_first(),
    ).limit(k)


def state_year_mean(typed: DataFrame, enriched: DataFrame, element: str = "PRCP") -> DataFrame:
    """Mean value per state and year, for stations that carry a state code."""
    per_station = (
        typed.filter(F.col("element") == F.lit(element))
        .groupBy("station_id", year_of("obs_date").alias("year"))
        .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"))
    )
    states = _station_keys(enriched, "state_code", "state_name").filter(
        F.col("state_code").isNotNull()
    )
    located = join_dimension(per_station, states, "station_id", "inner")
    return located.groupBy("state_code", "state_name", "year").agg(
        exact_mean("_sum", "_n").alias("mean_value")
    )


def country_year_element_stats(typed: DataFrame, enriched: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    """Rows, values, mean, minimum and maximum per country code, year and core element."""
    per_station = (
        core_observations(typed, elements)
        .groupBy("station_id", year_of("obs_date").alias("year"), "element")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("value").alias("_n"),
            F.sum("value").alias("_sum"),
            F.min("value").alias("_min"),
            F.max("value").alias("_max"),
        )
    )
    located = join_dimension(per_station, _station_keys(enriched, "country_code"), "station_id", "left")
    return located.groupBy("country_code", "year", "element").agg(
        F.sum("_rows").cast("bigint").alias("observation_count"),
        F.sum("_n").cast("bigint").alias("value_count"),
        exact_mean("_sum", "_n").alias("mean_value"),
        F.min("_min").cast("int").alias("min_value"),
        F.max("_max").cast("int").alias("max_value"),
    )


def country_year_temperature_means(typed: DataFrame, enriched: DataFrame) -> DataFrame:
    """Mean TMAX and mean TMIN per country code and year, raw units."""
    tmax = F.col("element") == "TMAX"
    tmin = F.col("element") == "TMIN"
    per_station = (
        core_observations(typed, TEMPERATURE_ELEMENTS)
        .groupBy("station_id", year_of("obs_date").alias("year"))
        .agg(
            F.sum(F.when(tmax, F.col("value"))).alias("_smax"),
            F.count(F.when(tmax, F.col("value"))).alias("_nmax"),
            F.sum(F.when(tmin, F.col("value"))).alias("_smin"),
            F.count(F.when(tmin, F.col("value"))).alias("_nmin"),
        )
    )
    located = join_dimension(per_station, _station_keys(enriched, "country_code"), "station_id", "left")
    return located.groupBy("country_code", "year").agg(
        exact_mean("_smax", "_nmax").alias("mean_tmax"),
        exact_mean("_smin", "_nmin").alias("mean_tmin"),
    )


def network_element_counts(typed: DataFrame, stations: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    """Core observations per network and element; a station in two networks counts in both."""
    per_station = (
        core_observations(typed.select("station_id", "element"), elements)
        .groupBy("station_id", "element")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    members = network_memberships(stations)
    return (
        join_dimension(per_station, members, "station_id", "inner")
        .groupBy("network", "element")
        .agg(F.sum("_n").cast("bigint").alias("observation_count"))
    )


def stations_reporting_per_year(typed: DataFrame, stations: DataFrame) -> DataFrame:
    """Per year: distinct reporting stations, and how many of them are in the station file."""
    reporting = (
        typed.filter(F.col("obs_date").isNotNull())
        .select(year_of("obs_date").alias("year"), "station_id")
        .distinct()
    )
    known = stations.select("station_id", F.lit(True).alias("_known"))
    return (
        join_dimension(reporting, known, "station_id", "left")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("reporting_stations"),
            F.count_if(F.col("_known").isNotNull()).alias("known_stations"),
        )
    )


def station_year_completeness(typed: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    """Days reported and share of the calendar year covered, per station, year and core element."""
    days = (
        core_observations(typed, elements)
        .filter(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
        .select("station_id", "element", "obs_date")
        .distinct()
    )
    year = year_of("obs_date")
    per_key = days.groupBy("station_id", year.alias("year"), "element").agg(
        F.count(F.lit(1)).alias("days_reported")
    )
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    days_in_year = F.when(leap, F.lit(366)).otherwise(F.lit(365)).cast("int")
    return per_key.select(
        "station_id",
        "year",
        "element",
        F.col("days_reported").cast("bigint"),
        days_in_year.alias("days_in_year"),
        (F.col("days_reported") / days_in_year).cast("double").alias("completeness"),
    )


def station_day_temperature_range(typed: DataFrame) -> DataFrame:
    """Largest TMAX minus smallest TMIN for each station-day that has both."""
    rows = core_observations(typed, TEMPERATURE_ELEMENTS).filter(
        F.col("obs_date").isNotNull() & F.col("value").isNotNull()
    )
    days = rows.groupBy("station_id", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
        F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
    )
    return days.filter(F.col("tmax").isNotNull() & F.col("tmin").isNotNull()).select(
        "station_id",
        "obs_date",
        F.col("tmax").cast("int"),
        F.col("tmin").cast("int"),
        (F.col("tmax") - F.col("tmin")).cast("int").alias("temperature_range"),
    )


def country_year_snow_days(typed: DataFrame, enriched: DataFrame) -> DataFrame:
    """Station-days with snow on the ground (SNWD above 0) per country code and year.

    Days are made distinct per station first, rolled up to (station, year)
    counts, and only those join the dimension; unknown stations form a NULL
    country.
    """
    days = (
        typed.filter((F.col("element") == "SNWD") & (F.col("value") > 0) & F.col("obs_date").isNotNull())
        .select("station_id", "obs_date")
        .distinct()
    )
    per_station = days.groupBy("station_id", year_of("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("_days")
    )
    located = join_dimension(per_station, _station_keys(enriched, "country_code"), "station_id", "left")
    return located.groupBy("country_code", "year").agg(
        F.sum("_days").cast("bigint").alias("snow_days")
    )


def network_coverage_by_year(typed: DataFrame, stations: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    """Per network, year and core element: member stations that reported it.

    A row counts as a report whatever its value, a missing one included: this
    is about who delivers, not about what can be used.

    Observations are reduced to distinct (station, year, element) first;
    only those join the memberships (at most three rows per station).
    """
    reported = (
        core_observations(typed, elements)
        .filter(F.col("obs_date").isNotNull())
        .select("station_id", year_of("obs_date").alias("year"), "element")
        .distinct()
    )
    members = network_memberships(stations)
    return (
        join_dimension(reported, members, "station_id", "inner")
        .groupBy("network", "year", "element")
        .agg(F.count(F.lit(1)).alias("reporting_stations"))
    )


def station_year_anomalies(typed: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    """Per station, year and core element: the year's mean against the station's long-run mean.

    Both means come from one (station, year, element) reduction: the
    long-run mean sums those partial sums again per (station, element), so
    no raw row is read twice; the join is between two station-scale tables.
    The missing-value sentinel is no reading and takes no part.
    """
    yearly = (
        core_observations(typed, elements)
        .filter(F.col("obs_date").isNotNull() & (F.col("value") != MISSING_VALUE))
        .groupBy("station_id", year_of("obs_date").alias("year"), "element")
        .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"))
    )
    overall = yearly.groupBy("station_id", "element").agg(
        exact_mean("_sum", "_n").alias("station_mean")
    )
    year_mean = (F.col("_sum").cast("double") / F.col("_n").cast("double"))
    return yearly.join(overall, ["station_id", "element"], "inner").select(
        "station_id",
        "year",
        "element",
        F.col("_n").cast("bigint").alias("value_count"),
        year_mean.alias("mean_value"),
        "station_mean",
        (year_mean - F.col("station_mean")).alias("anomaly"),
    )


# ---------------------------------------------------------------- station files

FLAGS = ("measurement_flag", "quality_flag", "source_flag")


def fits_station_line() -> Column:
    """Whether a reading fits the fixed widths of a station line."""
    widths = [F.length("station_id") == 11, F.length("element") == 4, F.length(F.col("value").cast("string")) <= 5]
    widths += [F.length(F.coalesce(flag, F.lit(""))) <= 1 for flag in FLAGS]
    return reduce(and_, widths)


def station_lines_by_month(readings: DataFrame) -> DataFrame:
    """Fixed-width lines, each a month of one station and element with 8 characters for every day from 1 to 31.

    ``readings`` holds at most one per station, day and element, and all fit.
    """
    flags = [F.rpad(F.coalesce(flag, F.lit("")), 1, " ") for flag in FLAGS]
    cell = F.concat(F.lpad(F.col("value").cast("string"), 5, " "), *flags)
    keys = ("station_id", "year", "month", "element")
    months = readings.withColumn("year", year_of("obs_date")).withColumn("month", F.month("obs_date")).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.day("obs_date"), cell))).alias("days")
    )
    absent = F.lit(str(MISSING_VALUE) + "   ")
    days = F.transform(F.sequence(F.lit(1), F.lit(31)), lambda day: F.coalesce(F.try_element_at("days", day), absent))
    head = (F.col("station_id"), F.lpad(F.col("year").cast("string"), 4, "0"), F.lpad(F.col("month").cast("string"), 2, "0"), F.col("element"))
    return months.select(*keys, F.concat(*head, F.array_join(days, "")).alias("line_text"))
