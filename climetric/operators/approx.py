"""Sketch-based estimates: one pass, fixed memory per group, no exact distinct shuffle.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna summary; both merge partial sketches across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.functions.dates import year_of
from climetric.schema import CORE_ELEMENTS, TEMPERATURE_ELEMENTS

# Relative standard deviation of the distinct-count sketches.  The targets
# (2% and 5%) are 3 to 5 standard deviations away, and at the small
# cardinalities of most groups the sketch counts almost exactly.  A smaller
# deviation doubles the registers per sketch for little gain.
STATION_DAY_RSD = 0.0065
REPORTING_RSD = 0.01

# Rank accuracy of the percentile summaries: error at most 1/accuracy of the rows.
PERCENTILE_ACCURACY = 10_000


def approx_station_day_count(typed: DataFrame, elements=TEMPERATURE_ELEMENTS) -> DataFrame:
    """Estimated distinct station-days with a TMIN or TMAX row (NULL dates: one per station)."""
    day = F.xxhash64("station_id", "obs_date")
    return (
        typed.filter(F.col("element").isin(list(elements)))
        .agg(F.approx_count_distinct(day, rsd=STATION_DAY_RSD).alias("_n"))
        .select(F.col("_n").cast("double").alias("station_days_estimate"))
    )


def approx_value_percentiles(typed: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    """Approximate median and 90th percentile of non-NULL values per core element."""
    q = F.percentile_approx("value", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        typed.filter(F.col("element").isin(list(elements)) & F.col("value").isNotNull())
        .groupBy("element")
        .agg(q.alias("_q"))
        .select(
            "element",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )


def approx_reporting_stations(typed: DataFrame) -> DataFrame:
    """Estimated distinct reporting stations per country code (id prefix) and year."""
    return (
        typed.filter(F.col("obs_date").isNotNull())
        .groupBy(F.substring("station_id", 1, 2).alias("country_code"), year_of("obs_date").alias("year"))
        .agg(F.approx_count_distinct("station_id", rsd=REPORTING_RSD).alias("_n"))
        .select("country_code", "year", F.col("_n").cast("double").alias("stations_estimate"))
    )
