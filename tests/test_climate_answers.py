"""Climate statistics of small made-up archives, with answers worked out by hand."""

import datetime

import pytest

from climetric.operators import observations

TYPED = (
    "station_id string, obs_date date, element string, value int, measurement_flag string, "
    "quality_flag string, source_flag string, observation_time string, source_file string"
)


def reading(date, element, value, station="S", quality=None, file=None):
    day = datetime.date.fromisoformat(date)
    return (station, day, element, value, None, quality, None, None, file or f"{day.year}.csv.gz")


@pytest.fixture()
def archive(spark):
    return lambda rows: spark.createDataFrame(rows, TYPED)


def days(start, values, element, **more):
    first = datetime.date.fromisoformat(start)
    return [reading(str(first + datetime.timedelta(i)), element, value, **more) for i, value in enumerate(values)]


def test_readings_too_wide_for_a_line(spark):
    rows = [("ABCDEFGHIJK", "TMAX", value, flag) for value, flag in ((-9999, None), (99999, "x"), (-10000, ""), (1, "xy"))]
    rows += [("ABC", "TMAX", 1, ""), ("ABCDEFGHIJK", "TMA", 1, "")]
    readings = spark.createDataFrame(rows, "station_id string, element string, value int, measurement_flag string")
    flags = readings.selectExpr("*", "'' AS quality_flag", "CAST(NULL AS STRING) AS source_flag")
    assert [r[0] for r in flags.select(observations.fits_station_line()).collect()] == [True, True, False, False, False, False]
