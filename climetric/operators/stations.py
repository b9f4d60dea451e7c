"""The station dimension and the questions asked of it.

Input tables are station-scale (one row per station, country or state), so
nothing here touches observations.  Every operator works from the *station
set*: one row per non-NULL station id, the row of the smallest line when a
station id appears on different lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.functions.text import fixed_width_field
from climetric.operators.inventory import station_element_summary
from climetric.operators.joins import attach_scalar
from climetric.schema import NETWORK_FLAG_COLUMNS, STATION_LAYOUT
from climetric.sources.fixed_width import LINE, parse_fixed_width

STATION_COLUMNS = tuple(f.name for f in STATION_LAYOUT.fields)


def station_set(station_lines: DataFrame) -> DataFrame:
    """One parsed row per station id, from its smallest line (binary order).

    Lines are reduced to one per id before parsing, so the fields of a
    station always come from a single line.
    """
    keyed = station_lines.select(
        fixed_width_field(F.col(LINE), 1, 11).alias("_id"), F.col(LINE)
    ).filter(F.col("_id").isNotNull())
    first = keyed.groupBy("_id").agg(F.min(LINE).alias(LINE))
    return parse_fixed_width(first, STATION_LAYOUT)


def with_country_code(stations: DataFrame) -> DataFrame:
    """Country code: the first two characters of the station id, as written."""
    return stations.withColumn("country_code", F.substring("station_id", 1, 2))


def country_names(countries: DataFrame) -> DataFrame:
    """One name per country code (the smallest when a code repeats).

    At most one row per two-character code, so the result is bounded and
    safe to broadcast.
    """
    return (
        countries.filter(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.min("country_name").alias("country_name"))
    )


def state_names(states: DataFrame) -> DataFrame:
    """One name per state code (the smallest when a code repeats); bounded like countries."""
    return (
        states.filter(F.col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(F.min("state_name").alias("state_name"))
    )


def with_country_name(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_code`` and ``country_name``; unknown codes keep the station with a NULL name."""
    return with_country_code(stations).join(
        F.broadcast(country_names(countries)), "country_code", "left"
    )


def with_state_name(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_name``; NULL when the station has no state or an unknown one."""
    return stations.join(F.broadcast(state_names(states)), "state_code", "left")


def enrich_stations(
    stations: DataFrame, countries: DataFrame, states: DataFrame, inventory: DataFrame
) -> DataFrame:
    """The station dimension: every station once, with names and inventory summary.

    ``stations`` is the station set.  The inventory summary comes from one
    aggregation over the inventory; stations without inventory keep NULL
    summary columns.
    """
    named = with_state_name(with_country_name(stations, countries), states)
    summary = station_element_summary(inventory)
    return named.join(summary, "station_id", "left").select(
        *STATION_COLUMNS,
        "country_code",
        "country_name",
        "state_name",
        "core_element_count",
        "element_count",
        "other_element_count",
        "element_set",
        "first_active_year",
        "last_active_year",
    )


def stations_without_wmo(stations: DataFrame) -> DataFrame:
    return stations.filter(F.col("wmo_id").isNull()).select("station_id", "station_name")


def is_active_in(year: int, strict_start: bool = False):
    first, last = F.col("first_active_year"), F.col("last_active_year")
    starts = first < F.lit(year) if strict_start else first <= F.lit(year)
    return starts & (last >= F.lit(year))


def stations_active_in(enriched: DataFrame, year: int = 2017, strict_start: bool = False) -> DataFrame:
    """Stations whose overall inventory span covers ``year``; gaps are ignored."""
    return enriched.filter(is_active_in(year, strict_start)).select(
        "station_id", "first_active_year", "last_active_year"
    )


def network_memberships(stations: DataFrame) -> DataFrame:
    """One row per station and network (GSN, HCN, CRN) it belongs to."""
    tags = [
        F.when(F.col(column) == F.lit(network), F.lit(network))
        for network, column in NETWORK_FLAG_COLUMNS
    ]
    return (
        stations.select("station_id", F.explode(F.array(*tags)).alias("network"))
        .filter(F.col("network").isNotNull())
    )


def stations_in_network(stations: DataFrame, network: str) -> DataFrame:
    """Members of one network (GSN, HCN or CRN), by exact flag match."""
    columns = {name: column for name, column in NETWORK_FLAG_COLUMNS}
    if network not in columns:
        raise ValueError(f"unknown network {network!r}")
    return stations.filter(F.col(columns[network]) == F.lit(network))


def network_count(stations: DataFrame | None = None):
    """Number of networks a station row belongs to; NULL flags count as not belonging."""
    return sum(
        F.coalesce(F.col(column) == F.lit(network), F.lit(False)).cast("int")
        for network, column in NETWORK_FLAG_COLUMNS
    )


def stations_in_multiple_networks(stations: DataFrame) -> DataFrame:
    return (
        stations.select("station_id", "gsn_flag", "hcn_crn_flag", network_count().alias("network_count"))
        .filter(F.col("network_count") > 1)
    )


def southern_stations(stations: DataFrame) -> DataFrame:
    return stations.filter(F.col("latitude") < 0).select("station_id", "latitude")


def stations_in_country(stations: DataFrame, country: str = "NZ") -> DataFrame:
    return stations.filter(F.substring("station_id", 1, 2) == F.lit(country)).select(
        "station_id", "latitude", "longitude"
    )


def country_station_counts(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Stations per country row; countries without stations count 0.

    Station codes missing from the country file give no row.
    """
    counts = (
        with_country_code(stations)
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("station_count"))
    )
    return (
        countries.select("country_code", "country_name")
        .distinct()
        .join(counts, "country_code", "left")
        .select(
            "country_code",
            "country_name",
            F.coalesce("station_count", F.lit(0)).cast("bigint").alias("station_count"),
        )
    )


def state_station_counts(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Stations per state row, for states that have stations."""
    counts = (
        stations.filter(F.col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(F.count(F.lit(1)).alias("station_count"))
    )
    return (
        states.select("state_code", "state_name")
        .distinct()
        .join(counts, "state_code", "inner")
        .select("state_code", "state_name", F.col("station_count").cast("bigint"))
    )


def countries_matching(country_counts: DataFrame, text: str = "United States") -> DataFrame:
    """Countries whose name contains ``text`` (case-sensitive), with the total of their counts."""
    matched = country_counts.filter(F.instr(F.col("country_name"), text) > 0)
    total = matched.agg(
        F.coalesce(F.sum("station_count"), F.lit(0)).cast("bigint").alias("total_station_count")
    )
    return attach_scalar(matched, total).select(
        "country_code", "country_name", "station_count", "total_station_count"
    )


# Census metrics over the enriched stations, in report order.
CENSUS_METRICS = (
    "stations",
    "active_2017",
    "gsn",
    "hcn",
    "crn",
    "multiple_networks",
    "southern",
    "us_territory",
    "without_wmo",
)


def station_census(enriched: DataFrame, year: int = 2017, territory_text: str = "United States") -> DataFrame:
    """Station totals in one pass over the dimension, returned one row per metric."""

    def holds(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    totals = enriched.agg(
        F.count(F.lit(1)).alias("stations"),
        holds(is_active_in(year)).alias("active_2017"),
        holds(F.col("gsn_flag") == "GSN").alias("gsn"),
        holds(F.col("hcn_crn_flag") == "HCN").alias("hcn"),
        holds(F.col("hcn_crn_flag") == "CRN").alias("crn"),
        holds(network_count() > 1).alias("multiple_networks"),
        holds(F.col("latitude") < 0).alias("southern"),
        holds(F.instr(F.col("country_name"), territory_text) > 0).alias("us_territory"),
        holds(F.col("wmo_id").isNull()).alias("without_wmo"),
    )
    return unpivot_counts(totals, CENSUS_METRICS, "metric", "station_count")


def unpivot_counts(row: DataFrame, names, name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row aggregate with one column per metric into one row per metric."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return row.selectExpr(f"stack({len(names)}, {pairs}) AS ({name_col}, {value_col})")
