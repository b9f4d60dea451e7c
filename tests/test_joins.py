"""The dimension join gives the same rows whether it broadcasts or shuffles, hot keys included."""

import random

import pytest

from climetric.operators import joins
from climetric.operators import observations as ob
from climetric.operators import quality as qa
from climetric.schema import RAW_OBSERVATION_SCHEMA
from climetric.sources.daily import type_observations


@pytest.fixture()
def hot_archive(spark):
    """Made-up observations where one station holds a third of the rows, plus unknown stations."""
    rnd = random.Random(5)
    rows = []
    for i in range(6000):
        station = "US000000001" if i % 3 == 0 else f"{rnd.choice(['NZ', 'CH', 'QQ'])}{rnd.randint(0, 30):09d}"
        day = f"{rnd.randint(1990, 1995)}{rnd.randint(1, 12):02d}{rnd.randint(1, 28):02d}"
        element = rnd.choice(["PRCP", "TMAX", "TMIN", "SNOW"])
        rows.append((station, day, element, rnd.randint(-100, 300), None, None, "S", None, f"{day[:4]}.csv.gz"))
    typed = type_observations(spark.createDataFrame(rows, RAW_OBSERVATION_SCHEMA))
    stations = spark.createDataFrame(
        [(f"{c}{i:09d}", c) for c in ("NZ", "CH") for i in range(31)] + [("US000000001", "US")],
        "station_id string, country_code string",
    ).selectExpr("station_id", "country_code", "CAST(NULL AS STRING) AS country_name")
    return typed, stations


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_broadcast_and_shuffle_paths_agree(spark, hot_archive, monkeypatch):
    typed, stations = hot_archive

    def run():
        return (
            rows_of(ob.mean_by_country_year(typed, stations)),
            rows_of(qa.orphan_observations(typed, stations)),
            rows_of(ob.enrich_observations(typed, stations)),
        )

    broadcast = run()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    shuffled = run()
    assert broadcast == shuffled
    assert len(broadcast[1]) > 0


def test_size_counts_long_values_and_missing_ones(spark):
    rows = spark.createDataFrame([("a" * 1000, None, [1.5] * 100), (None, None, None)], "name string, code int, points array<double>")
    assert 1000 + 8 * 3 + 100 * 3 < joins.text_bytes(rows) < 2000
    assert joins.text_bytes(rows.limit(0)) == 0


def test_a_larger_table_is_dealt_to_more_tasks(spark, hot_archive, monkeypatch):
    typed, _ = hot_archive
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    assert joins.dealt(typed, "station_id").rdd.getNumPartitions() == 60
    assert joins.dealt(typed.limit(10), "station_id", counted=typed).rdd.getNumPartitions() == 60


def test_versions_move_once_and_unsorted(spark, hot_archive):
    typed, _ = hot_archive
    rows = typed.selectExpr("*", "concat(year(obs_date), '.csv.gz') AS source_file")
    for found, moves in ((qa.latest_per_key(rows), 1), (qa.delivery_revisions(rows), 2)):
        lines = found._jdf.queryExecution().executedPlan().toString().splitlines()
        exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
        assert len(exchanges) == moves
        assert not any("Sort" in line or "Aggregate" in line for line in lines[exchanges[-1] :])
