"""Answers from month tallies against the jobs that read the observations themselves."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from climetric.operators import tallies as ta
from climetric.plans import observations, stations, tallies
from climetric.plans.archive import Archive

TYPED = "station_id string, obs_date date, element string, value int, source_file string"


def rows(df):
    return Counter(tuple(row) for row in df.collect())


def named(df):
    return {row[0]: row[1] for row in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_calendars_answer_day_questions(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    calendars = tallies.station_day_calendars(spark, folder)
    assert rows(ta.completeness_from_calendars(calendars)) == rows(observations.station_year_completeness(spark, folder))
    dated = observations.unpaired_station_days(spark, folder).filter("obs_date IS NOT NULL")
    assert rows(ta.unpaired_days_from_calendars(calendars)) == rows(dated)
    snow = ta.snow_days_from_calendars(calendars).groupBy("year").agg(F.sum("snow_days"))
    assert rows(snow) == rows(observations.country_year_snow_days(spark, folder).groupBy("year").agg(F.sum("snow_days")))


def test_no_observations_still_answer(spark):
    empty = ta.month_tallies(spark.createDataFrame([], TYPED))
    enriched = spark.createDataFrame([], "station_id string, country_code string")
    answers = named(ta.observation_answers(empty, enriched))
    assert {m for m, value in answers.items() if value is None} == {"nz_first_date", "nz_last_date", "china_first_date", "china_last_date"}
    assert {value for value in answers.values() if value is not None} == {0}


def test_a_delivery_needs_only_its_own_file(spark, data_dir, scratch):
    typed = Archive(spark, f"{data_dir}/odd").typed_with_source
    last = typed.agg(F.max("source_file")).first()[0]
    tallies.record_delivery(typed.filter(F.col("source_file") != last), f"{scratch}/years")
    before = rows(tallies.stations_in_saved_periods(spark, f"{scratch}/years"))
    for _ in range(2):
        tallies.record_delivery(typed.filter(F.col("source_file") == last), f"{scratch}/years")
        after = rows(tallies.stations_in_saved_periods(spark, f"{scratch}/years"))
        assert after == rows(ta.stations_in_any_period(ta.reporting_years(typed)))
    assert before != after


def test_a_station_counts_once_in_a_span(spark):
    reported = [("a", "PRCP", "A", 2000), ("b", "PRCP", "A", 2002), ("b", "PRCP", "A", 2000), ("b", "PRCP", "B", 2002), ("b", "PRCP", "C", 2001)]
    spans = ta.stations_in_any_period(spark.createDataFrame(reported, "source_file string, element string, station_id string, year int"))
    assert {(r["first_year"], r["last_year"]): r["stations_estimate"] for r in spans.collect()} == {
        (2000, 2000): 1, (2000, 2001): 2, (2000, 2002): 3, (2001, 2001): 1, (2001, 2002): 3, (2002, 2002): 2,
    }
