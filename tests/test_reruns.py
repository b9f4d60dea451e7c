"""Partial reruns, merges of later deliveries, and exports that run twice."""

import pytest

from climetric.functions.dates import parse_daily_date
from climetric.operators.observations import station_year_anomalies
from climetric.schema import RAW_OBSERVATION_SCHEMA
from climetric.sources.archive import archive_size
from climetric.sources.daily import type_observations
from climetric.sources.sinks import KEEP_SPACES, write_single_csv


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def observation(station, day, value, file, element="TMAX"):
    return (station, day, element, value, None, None, None, None, file)


def typed(spark, *observations):
    return type_observations(spark.createDataFrame(observations, RAW_OBSERVATION_SCHEMA), keep_source=True)


def test_csv_keeps_spaces_and_tabs_around_values(spark, scratch):
    values = [("A ", " x\t")]
    write_single_csv(spark.createDataFrame(values, "a string, b string"), f"{scratch}/csv")
    assert rows(spark.read.schema("a string, b string").options(**KEEP_SPACES).csv(f"{scratch}/csv")) == values


def test_anomalies_ignore_the_missing_value(spark):
    real = [observation("A", "20100105", 10, "2010.csv.gz"), observation("A", "20110105", 20, "2011.csv.gz")]
    missing = observation("A", "20110106", -9999, "2011.csv.gz")
    found = rows(station_year_anomalies(typed(spark, *real, missing)).select("year", "mean_value", "station_mean", "anomaly"))
    assert found == [(2010, 10.0, 15.0, -5.0), (2011, 20.0, 15.0, 5.0)]


def test_a_trailing_newline_is_no_date(spark):
    days = spark.createDataFrame([("20100101\n",), ("20100101",)], "d string")
    assert [r[0] is None for r in days.select(parse_daily_date("d")).collect()] == [True, False]


def test_an_empty_listing_has_a_total(spark):
    listing = spark.createDataFrame([], "path string, length_bytes long")
    assert rows(archive_size(listing)) == [(None, 0, 0)]
