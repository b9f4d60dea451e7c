"""Made-up readings in, between and outside the years that an inventory claims."""

import datetime

from climetric.operators import quality


def test_years_to_the_nearest_claim(spark):
    claims = [("S", "TMAX", 1990, 1995), ("S", "TMAX", 1990, 1995), ("S", "TMAX", 2000, 2001), ("S", "TMIN", 2005, 2004), ("S", None, 1980, 2020)]
    inventory = spark.createDataFrame(claims, "station_id string, element string, first_year int, last_year int")
    years = [("TMAX", y) for y in (1988, 1990, 1995, 1996, 1996, 1998, 2001, 2004)] + [("TMIN", 2004), ("tmax", 1991), ("TMAX", None)]
    rows = [("S", year and datetime.date(year, 7, 1), element, 1, None, None, None, None) for element, year in years]
    typed = spark.createDataFrame(
        rows,
        "station_id string, obs_date date, element string, value int, measurement_flag string, quality_flag string,"
        " source_flag string, observation_time string",
    )
    found = quality.readings_outside_inventory(typed, inventory).collect()
    assert sorted((r["element"], r["obs_date"].year, r["years_off"] or 0) for r in found) == [
        ("TMAX", 1988, 2), ("TMAX", 1996, 1), ("TMAX", 1996, 1), ("TMAX", 1998, 2), ("TMAX", 2004, 3), ("TMIN", 2004, 0), ("tmax", 1991, 0),
    ]
