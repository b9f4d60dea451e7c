"""Jumps in records, rainfall maps, climate regions and learned temperatures, on made-up stations and the given tables."""

import datetime
import math

import numpy as np
import pytest

from climetric.operators import homogeneity, regions, temperature_model
from tests.test_climate_answers import TYPED, reading

PLACES = "station_id string, latitude double, longitude double"
FEATURES = "station_id string, mean_tmax double, mean_tmin double, mean_prcp double, tmax_range double"


def test_a_jump_divides_both_records_of_a_cell(spark):
    months = [datetime.date(2000 + i // 12, i % 12 + 1, 1) for i in range(48)]
    rows = [reading(str(m), "TMAX", 100 if i < 24 else 150, station="MOVED") for i, m in enumerate(months)]
    rows += [reading(str(m), "TMAX", 80, station="STILL") for m in months]
    rows += [reading(str(m), "TMAX", i, station="ALONE") for i, m in enumerate(months)]
    stations = spark.createDataFrame([("MOVED", 1.0, 1.0), ("STILL", 2.0, 2.0), ("ALONE", 50.0, 1.0)], PLACES)
    readings = spark.createDataFrame(rows + rows, TYPED)
    found = sorted(tuple(r) for r in homogeneity.station_homogeneous_periods(readings, stations).collect())
    first, second = (months[0], months[23], 24), (months[24], months[47], 24)
    assert found == [
        ("MOVED", "TMAX", *first, -25.0, 0.0), ("MOVED", "TMAX", *second, 25.0, 0.0),
        ("STILL", "TMAX", *first, 25.0, 0.0), ("STILL", "TMAX", *second, -25.0, 0.0),
    ]


def test_strongest_split_tries_every_position():
    random = np.random.default_rng(5)
    for n in (23, 24, 25, 40, 90):
        series = random.normal(size=n) + (np.arange(n) > n // 3)
        scaled = [(x - sum(series) / n) / np.std(series) for x in series]
        tried = [(a * np.mean(scaled[:a]) ** 2 + (n - a) * np.mean(scaled[a:]) ** 2, a) for a in range(12, n - 11)]
        earlier, strength = homogeneity.strongest_split(series)
        if tried:
            assert (strength, earlier) == (pytest.approx(max(tried)[0]), max(tried)[1])
        else:
            assert strength is None
    # Both ends of this series split equally well: the earlier one counts.
    assert homogeneity.strongest_split(np.array([1.0] * 12 + [0.0] * 12 + [1.0] * 12))[0] == 12


def check_regions(features, found, count):
    """Centres are means, and nobody lies over 1% farther from their own centre than from another."""
    points = {row[0]: np.array(row[1:]) for row in features}
    groups = {}
    for row in found:
        groups.setdefault(row["region"], []).append(points[row["station_id"]])
    centres = {region: np.mean(members, axis=0) for region, members in groups.items()}
    assert set(groups) == set(range(count)) and len(found) == len(features)
    for row in found:
        distances = {region: math.dist(points[row["station_id"]], centre) for region, centre in centres.items()}
        assert row["centre_distance"] == pytest.approx(distances[row["region"]], abs=1e-6)
        assert distances[row["region"]] <= 1.01 * min(distances.values()) + 1e-9


@pytest.mark.parametrize("kinds", [0, 1, 3, 5, 6, 300])
def test_regions(spark, kinds):
    random = np.random.default_rng(kinds)
    values = random.normal(size=(kinds, 4)).round(9).tolist()
    features = [(f"S{i}-{copy}", *v) for i, v in enumerate(values) for copy in range(1 + i % 3)]
    found = regions.climate_regions(spark.createDataFrame(features, FEATURES)).collect()
    check_regions(features, found, min(kinds, 5))


def test_one_station_has_nothing_to_learn_from(spark):
    places = spark.createDataFrame([("S", 1, 5.0, 1.0, 1.0, None)], "station_id string, month int, observed double, latitude double, longitude double, elevation double")
    assert [tuple(r) for r in temperature_model.temperature_by_location(places).collect()] == [("S", 1, 5.0, 0.0)]
    assert temperature_model.temperature_by_location(places.filter("month > 1")).count() == 0
