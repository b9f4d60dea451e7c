"""Invariants that must hold on any archive; checked on the copy with nulls and repeated rows."""

import pytest
from pyspark.sql import functions as F

from climetric.operators import quality as qa
from climetric.plans import observations, readers, stations
from climetric.plans.archive import Archive


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_quarantine_splits_every_row(spark, odd):
    a = Archive(spark, odd)
    validated = qa.validate_observations(a.raw, a.stations)
    assert qa.passing(validated).count() + qa.quarantined(validated).count() == a.raw.count()


def test_pairing_law(spark, odd):
    days = observations.station_day_elements(spark, odd).count()
    with_tmax = observations.station_days_with(spark, odd).count()
    unpaired = observations.unpaired_station_days(spark, odd).count()
    assert days == with_tmax + unpaired


def test_range_is_sum_of_years(spark, odd):
    total = readers.read_daily_range(spark, odd, 2010, 2015).count()
    assert total == sum(readers.read_daily_year(spark, odd, y).count() for y in range(2010, 2016))


def test_typing_keeps_every_row(spark, odd):
    assert readers.read_daily_all(spark, odd).count() == Archive(spark, odd).raw.count()


def test_summary_counts_add_up(spark, odd):
    summary = stations.station_element_summary(spark, odd)
    bad = summary.filter(
        (F.col("core_element_count") + F.col("other_element_count") != F.col("element_count"))
        | (F.col("other_element_count") < 0)
        | (F.size("element_set") != F.col("element_count"))
    )
    assert bad.count() == 0


def test_enriched_keeps_one_row_per_station(spark, odd, scratch):
    enriched = stations.enriched_stations_build(spark, odd, out_dir=scratch)
    assert enriched.count() == enriched.select("station_id").distinct().count()
    assert enriched.count() == Archive(spark, odd).stations.count()


def test_orphans_match_unknown_ids(spark, odd):
    orphan_ids = {r[0] for r in observations.orphan_observations(spark, odd).select("station_id").distinct().collect()}
    unknown = {r[0] for r in observations.unknown_station_ids(spark, odd).collect()}
    assert orphan_ids == unknown
