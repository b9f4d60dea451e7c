"""A nine-station archive small enough to check by eye, written as the job's tables.

All stations, names and readings are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from climetric.schema import RAW_OBSERVATION_SCHEMA


def station_line(sid, lat, lon, elev, state, name, gsn="", hcn="", wmo="") -> str:
    """A station line laid out by the station file's column positions, cut after the last field."""
    line = (
        f"{sid:<11} {lat:>8} {lon:>9} {elev:>6} {state:<2} {name:<30} {gsn:<3} {hcn:<3} {wmo:<5}"
    )
    return line.rstrip()


STATION_LINES = [
    station_line("NZ000000001", "-41.0000", "175.0000", "10.0", "", "HARBOUR", "GSN", "", "93001"),
    station_line("NZ000000002", "-45.0000", "170.0000", "300.0", "", "RIDGE WEST"),
    station_line("NZ000000003", "-45.0000", "171.0000", "200.0", "", "RIDGE MIDDLE"),
    station_line("NZ000000004", "-45.0000", "172.0000", "100.0", "", "RIDGE EAST"),
    station_line("US000000001", "40.0000", "-100.0000", "700.0", "NE", "PRAIRIE, NORTH", "GSN", "HCN", "07001"),
    station_line("US000000002", "35.0000", "-110.0000", "", "AZ", "MESA", "", "CRN"),
    station_line("RQ000000001", "18.0000", "-66.0000", "5.0", "PR", "LAGOON"),
    station_line("CH000000001", "45.0000", "125.0000", "150.0", "", "STEPPE", "", "", "50001"),
    station_line("XX000000001", "0.0000", "0.0000", "0.0", "", "BUOY"),
]

COUNTRY_LINES = [
    "NZ New Zealand",
    "US United States",
    "RQ Puerto Rico [United States]",
    "CH China",
    "ZZ Nowhere",
]

STATE_LINES = ["NE NEBRASKA", "AZ ARIZONA", "WY WYOMING"]


def inventory_line(sid, lat, lon, element, first, last) -> str:
    return f"{sid:<11} {lat:>8} {lon:>9} {element:<4} {first} {last}"


INVENTORY_LINES = [
    inventory_line("NZ000000001", "-41.0000", "175.0000", "TMAX", 1990, 2017),
    inventory_line("NZ000000001", "-41.0000", "175.0000", "TMIN", 1985, 2017),
    inventory_line("NZ000000002", "-45.0000", "170.0000", "PRCP", 2000, 2010),
    inventory_line("NZ000000002", "-45.0000", "170.0000", "PRCP", 2000, 2010),
    inventory_line("NZ000000003", "-45.0000", "171.0000", "TMIN", 2017, 2017),
    inventory_line("NZ000000004", "-45.0000", "172.0000", "TAVG", 2000, 2017),
    inventory_line("US000000001", "40.0000", "-100.0000", "TMAX", 1950, 2017),
    inventory_line("US000000001", "40.0000", "-100.0000", "TMIN", 1950, 2017),
    inventory_line("US000000001", "40.0000", "-100.0000", "PRCP", 1940, 2017),
    inventory_line("US000000001", "40.0000", "-100.0000", "SNOW", 1950, 2017),
    inventory_line("US000000001", "40.0000", "-100.0000", "SNWD", 1950, 2017),
    inventory_line("US000000001", "40.0000", "-100.0000", "WESD", 1980, 1999),
    inventory_line("RQ000000001", "18.0000", "-66.0000", "PRCP", 2005, 2016),
    inventory_line("CH000000001", "45.0000", "125.0000", "SNOW", 2010, 2015),
    inventory_line("CH000000001", "45.0000", "125.0000", "SNWD", 2010, 2015),
]

DAILY_LINES = [
    "NZ000000001,20100101,TMAX,210,,,S,",
    "NZ000000001,20100101,TMIN,120,,,S,",
    "NZ000000002,20100101,PRCP,10,,,S,0900",
    "NZ000000002,20100102,PRCP,50,,G,S,0900",
    "NZ000000002,20100103,PRCP,,,,S,0900",
    "CH000000001,20100115,SNOW,20,,,S,",
    "CH000000001,20150115,SNWD,80,,,S,",
    "CH000000001,20150116,SNWD,75,,,S,",
    "US000000001,20150601,PRCP,0,T,,S,0700",
    "US000000001,20150601,TMAX,300,,,S,0700",
    "NZ000000001,20170101,TMIN,110,,,S,",
    "NZ000000001,20170102,TMIN,100,,I,S,",
    "NZ000000003,20170701,TMIN,-25,,,S,",
    "NZ000000004,20170701,TAVG,40,,,S,",
    "QQ000000009,20170701,PRCP,90,,,S,",
]


def daily_rows(lines=DAILY_LINES):
    """Raw rows as a headerless CSV reader gives them, each in the file of its year."""
    rows = []
    for line in lines:
        f = line.split(",")
        value = int(f[3]) if f[3] else None
        rows.append(
            (f[0], f[1], f[2], value, f[4] or None, f[5] or None, f[6] or None, f[7] or None, f"{f[1][:4]}.csv.gz")
        )
    return rows


def write_fixture_archive(spark: SparkSession, folder: str) -> str:
    """Write the fixture as ``<folder>/<table>.parquet`` and return ``folder``."""

    def lines(name, values):
        spark.createDataFrame([(v,) for v in values], "line_text string").write.parquet(f"{folder}/{name}.parquet")

    lines("station_lines", STATION_LINES)
    lines("country_lines", COUNTRY_LINES)
    lines("state_lines", STATE_LINES)
    lines("inventory_lines", INVENTORY_LINES)
    spark.createDataFrame(daily_rows(), RAW_OBSERVATION_SCHEMA).write.parquet(f"{folder}/observations.parquet")
    listing = [
        (f"/archive/daily/{year}.csv.gz", size, datetime.datetime(2024, 1, 1), 134217728, 3)
        for year, size in ((2010, 210), (2015, 140), (2017, 170), (2018, 0))
    ] + [("/archive/stations", 765, datetime.datetime(2024, 1, 1), 134217728, 3)]
    spark.createDataFrame(
        listing, "path string, length_bytes bigint, modified_at timestamp, block_size bigint, replication int"
    ).write.parquet(f"{folder}/archive_files.parquet")
    return folder
