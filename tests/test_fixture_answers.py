"""Expected answers on the nine-station fixture, worked out by hand."""

import pytest

from climetric.plans import observations, readers, stations
from tests.fixture_archive import write_fixture_archive


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture_archive(spark, str(tmp_path_factory.mktemp("fixture")))


def metrics(df, value_col):
    return {r["metric"]: r[value_col] for r in df.collect()}


def test_row_counts(spark, folder):
    report = metrics(readers.load_sources_report(spark, folder), "row_count")
    assert report["stations_rows"] == 9
    assert report["countries_rows"] == 5
    assert report["states_rows"] == 3
    assert report["inventory_rows"] == 15
    assert report["daily_rows"] == 15
    assert report["stations_without_wmo"] == 6


def test_files_by_year(spark, folder):
    volume = metrics(observations.daily_volume_report(spark, folder), "observation_count")
    assert (volume["rows_2010"], volume["rows_2017"], volume["rows_2010_2015"]) == (6, 5, 10)
    assert readers.read_daily_range(spark, folder).count() == 10
    assert readers.read_daily_year(spark, folder, 2015).count() == 4


def test_blank_elevation_is_null(spark, folder):
    row = readers.read_stations(spark, folder).filter("station_id = 'US000000002'").first()
    assert row["elevation"] is None
    assert row["state_code"] == "AZ" and row["hcn_crn_flag"] == "CRN" and row["gsn_flag"] is None


def test_census(spark, folder):
    census = metrics(stations.station_census(spark, folder), "station_count")
    assert census["stations"] == 9
    assert census["southern"] == 4
    assert (census["gsn"], census["hcn"], census["crn"], census["multiple_networks"]) == (2, 1, 1, 1)
    assert census["active_2017"] == 4
    assert census["us_territory"] == 3
    assert census["without_wmo"] == 6


def test_inventory_answers(spark, folder):
    assert stations.stations_with_all_core(spark, folder).count() == 1
    prcp_only = {r[0] for r in stations.single_element_stations(spark, folder).collect()}
    assert prcp_only == {"NZ000000002", "RQ000000001"}
    summary = {r["station_id"]: r for r in stations.station_element_summary(spark, folder).collect()}
    assert summary["NZ000000002"]["element_count"] == 1
    assert summary["NZ000000004"]["core_element_count"] == 0
    assert summary["US000000001"]["element_set"] == ["PRCP", "SNOW", "SNWD", "TMAX", "TMIN", "WESD"]
    assert summary["US000000001"]["other_element_count"] == 1


def test_active_strict_start(spark, folder):
    inclusive = {r[0] for r in stations.stations_active_in(spark, folder).collect()}
    strict = {r[0] for r in stations.stations_active_in(spark, folder, strict_start=True).collect()}
    assert inclusive == {"NZ000000001", "NZ000000003", "NZ000000004", "US000000001"}
    assert strict == inclusive - {"NZ000000003"}


def test_unknown_stations(spark, folder):
    check = metrics(observations.daily_station_check(spark, folder), "value")
    assert check == {"unknown_station_rows": 1, "unknown_station_ids": 1}
    assert [r[0] for r in observations.unknown_station_ids(spark, folder).collect()] == ["QQ000000009"]


def test_country_and_state_counts(spark, folder, scratch):
    counts = {r[0]: r[2] for r in stations.country_station_counts_export(spark, folder, out_dir=scratch).collect()}
    assert counts["ZZ"] == 0 and counts["NZ"] == 4 and counts["US"] == 2
    matching = stations.countries_matching(spark, folder).collect()
    assert {r["country_code"] for r in matching} == {"US", "RQ"}
    assert {r["total_station_count"] for r in matching} == {3}
    states = {r[0]: r[2] for r in stations.state_station_counts_export(spark, folder, out_dir=scratch).collect()}
    assert states == {"NE": 1, "AZ": 1}


def test_new_zealand_pairs(spark, folder, scratch):
    pairs = stations.nz_station_distance_export(spark, folder, out_dir=scratch)
    assert pairs.count() == 6
    closest = stations.closest_station_pairs(spark, folder, k=2).collect()
    assert [(r["id1"], r["id2"], r["distance_km"]) for r in closest] == [
        ("NZ000000002", "NZ000000003", 78.626),
        ("NZ000000003", "NZ000000004", 78.626),
    ]


def test_temperature_pairing(spark, folder):
    report = metrics(observations.tmin_tmax_pairing_report(spark, folder), "value")
    assert report["station_days"] == 5
    assert report["with_tmax"] == 2
    assert report["tmin_without_tmax"] == 3
    assert report["stations_tmin_without_tmax"] == 2
    assert report["network_stations_tmin_without_tmax"] == 1


def test_quality_flags(spark, folder):
    flags = {r[0]: r[1] for r in observations.quality_flag_histogram(spark, folder).collect()}
    assert flags == {None: 13, "G": 1, "I": 1}


def test_single_network_and_row_counts(spark, folder):
    from climetric.operators.observations import table_row_counts
    from climetric.operators.stations import stations_in_network
    from climetric.plans.archive import Archive

    a = Archive(spark, folder)
    assert {r[0] for r in stations_in_network(a.stations, "GSN").select("station_id").collect()} == {
        "NZ000000001", "US000000001"
    }
    counts = {r[0]: r[1] for r in table_row_counts({"stations": a.stations, "inventory": a.inventory}).collect()}
    assert counts == {"stations": 9, "inventory": 15}


def test_full_run_outputs(spark, folder, scratch):
    from climetric.plans.analysis import full_analysis_run

    report = {r["output"]: r["row_count"] for r in full_analysis_run(spark, folder, scratch).collect()}
    assert report["observations_by_year"] == 15
    assert report["enriched_stations"] == 9
    assert report["nz_temperatures"] == report["nz_temperatures_csv"] == 5
    assert report["nz_station_distances"] == 6
    volume = {r["metric"]: r["observation_count"] for r in spark.read.parquet(f"{scratch}/daily_volume").collect()}
    assert volume["rows_all"] == 15 and volume["rows_2010"] == 6
    flags = {r[0]: r[1] for r in spark.read.parquet(f"{scratch}/quality_flag_histogram").collect()}
    assert flags == {None: 13, "G": 1, "I": 1}


def test_listing_answers(spark, folder):
    manifest = readers.archive_manifest(spark, folder).first()
    assert (manifest["file_count"], manifest["first_year"], manifest["last_year"], manifest["total_bytes"]) == (3, 2010, 2017, 520)
    sizes = {r["dataset"]: (r["file_count"], r["total_bytes"]) for r in readers.archive_size(spark, folder).collect()}
    assert sizes == {"daily": (4, 520), "stations": (1, 765), None: (5, 1285)}
