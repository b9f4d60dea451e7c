"""Sketch estimates against exact answers computed by brute force on the same rows."""

import math

import pytest
from pyspark.sql import functions as F

from climetric.operators import approx
from climetric.plans.archive import Archive


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, data_dir, scale):
    typed = Archive(spark, f"{data_dir}/{scale}").typed

    exact_days = typed.filter(F.col("element").isin("TMIN", "TMAX")).select("station_id", "obs_date").distinct().count()
    estimate = approx.approx_station_day_count(typed).first()[0]
    assert abs(estimate - exact_days) <= 0.02 * exact_days

    exact = {
        (r[0], r[1]): r[2]
        for r in typed.filter(F.col("obs_date").isNotNull())
        .groupBy(F.substring("station_id", 1, 2), F.year("obs_date"))
        .agg(F.count_distinct("station_id"))
        .collect()
    }
    got = {(r[0], r[1]): r[2] for r in approx.approx_reporting_stations(typed).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    values = (
        typed.filter(F.col("element").isin("PRCP", "SNOW", "SNWD", "TMAX", "TMIN") & F.col("value").isNotNull())
        .groupBy("element")
        .agg(F.sort_array(F.collect_list("value")).alias("v"))
        .collect()
    )
    quantiles = {r["element"]: (r["p50"], r["p90"]) for r in approx.approx_value_percentiles(typed).collect()}
    for row in values:
        v = row["v"]
        for q, got_q in zip((0.5, 0.9), quantiles[row["element"]]):
            share = sum(1 for x in v if x <= got_q) / len(v)
            exact_q = v[max(0, math.ceil(q * len(v)) - 1)]
            assert got_q in v
            assert q - 0.01 <= share <= q + 0.01 or got_q == exact_q
