"""Plan shape: no Python on executors, dimensions broadcast, filters and columns pushed to the scan."""

import pytest

from climetric.plans import observations, stations


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        observations.wettest_country_years,
        observations.tmin_tmax_pairing_report,
        observations.country_year_element_stats,
        observations.enrich_observations,
        observations.orphan_observations,
        stations.closest_station_pairs,
        stations.inventory_station_drift,
    ],
)
def test_no_python_evaluation(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dimension_is_broadcast_and_scan_pruned(spark, data_dir):
    df = observations.wettest_country_years(spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "observations.parquet" in line]
    assert scans
    for line in scans:
        columns = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
        assert set(c.split("#")[0] for c in columns.split(",")) == {"station_id", "obs_date", "element", "value"}
        assert "EqualTo(element,PRCP)" in line


def test_element_filter_reaches_scan(spark, data_dir):
    df = observations.core_observations(spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    assert "PushedFilters: [In(element" in plan or "PushedFilters: [IsNotNull(element), In(element" in plan


@pytest.mark.parametrize(
    "job",
    [
        observations.country_year_element_stats,
        observations.network_element_counts,
        observations.orphan_observations,
        observations.daily_station_check,
        observations.unpaired_network_stations,
        observations.stations_reporting_per_year,
    ],
)
def test_observations_never_shuffled_for_a_dimension(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "job",
    [
        observations.tmin_tmax_pairing_report,
        observations.conflicting_observation_report,
        observations.deduplicate_observations,
        observations.country_year_element_stats,
    ],
)
def test_aggregates_reduce_before_the_shuffle(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    lines = plan.splitlines()
    for scan in (i for i, line in enumerate(lines) if "observations.parquet" in line):
        exchange = max(i for i in range(scan) if "Exchange" in lines[i])
        assert any("Aggregate" in line for line in lines[exchange + 1 : scan])
