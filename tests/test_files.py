"""Round trips through real files: gzip CSV, fixed-width text, Parquet and CSV exports."""

import gzip
import os

from pyspark.sql import functions as F
from climetric.schema import STATION_LAYOUT
from climetric.sources.archive import archive_manifest, archive_size, archive_splits, list_archive
from climetric.sources.daily import read_daily_csv, type_observations
from climetric.sources.fixed_width import parse_fixed_width, read_text_lines
from climetric.sources.sinks import reconcile_export, write_single_csv
from tests.fixture_archive import DAILY_LINES, STATION_LINES, station_line

# Made-up lines with the archive's dirt: a bad day, a bad value, empty fields, a repeat.
ODD_LINES = [
    "AA000000001,20100230,TMAX,12,,,S,",
    "AA000000001,20101231,prcp,abc,,,S,0700",
    "AA000000001,2010-01-01,TMIN,5,,,,",
    "AA000000001,20101231,prcp,abc,,,S,0700",
]


def write_daily_files(root, lines):
    os.makedirs(root, exist_ok=True)
    by_year = {}
    for line in lines:
        by_year.setdefault(line.split(",")[1][:4], []).append(line)
    for year, rows in by_year.items():
        with gzip.open(f"{root}/{year}.csv.gz", "wt", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")
    return sorted(by_year)


def test_daily_csv_round_trip(spark, scratch):
    root = f"{scratch}/daily"
    write_daily_files(root, DAILY_LINES + ODD_LINES)
    raw = read_daily_csv(spark, root)
    assert raw.count() == len(DAILY_LINES) + len(ODD_LINES)
    typed = type_observations(raw, keep_source=True)
    bad = typed.filter(F.col("station_id") == "AA000000001").collect()
    assert all(r["obs_date"] is None or r["obs_date"].isoformat() == "2010-12-31" for r in bad)
    assert sum(1 for r in bad if r["value"] is None) == 2
    assert {r["source_file"] for r in typed.select("source_file").distinct().collect()} == {
        "2010.csv.gz", "2015.csv.gz", "2017.csv.gz"
    }
    # Years choose files by name; a missing year is not an error.
    assert read_daily_csv(spark, root, years=range(2010, 2016)).count() == 14
    assert read_daily_csv(spark, root, years=[2011]).count() == 0


def test_fixed_width_text_round_trip(spark, scratch):
    path = f"{scratch}/stations.txt"
    with open(path, "w", encoding="utf-8") as f:
        odd = station_line("ZZ000000001", "12.5000", "-7.0000", "-999.9", "", "CAFÉ ÅSEN\tX")
        f.write("\n".join(STATION_LINES + [odd]) + "\n")
    parsed = parse_fixed_width(read_text_lines(spark, path), STATION_LAYOUT)
    rows = {r["station_id"]: r for r in parsed.collect()}
    assert len(rows) == len(STATION_LINES) + 1
    assert rows["ZZ000000001"]["elevation"] == -999.9
    assert rows["ZZ000000001"]["station_name"] == "CAFÉ ÅSEN\tX"
    assert rows["US000000001"]["station_name"] == "PRAIRIE, NORTH"
    assert rows["US000000001"]["wmo_id"] == "07001"
    assert rows["RQ000000001"]["wmo_id"] is None


def test_single_csv_export_reconciles(spark, scratch):
    df = spark.range(1000).select(F.col("id").alias("n"), (F.col("id") % 7).alias("k"))
    path = f"{scratch}/export"
    write_single_csv(df, path, order_by=["k", "n"])
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    check = reconcile_export(spark, path, df).first()
    assert check["matches"] and check["exported_lines"] == 1000
    with open(f"{path}/{files[0]}") as f:
        first = [line.strip() for line in f][:2]
    assert first == ["0,0", "7,0"]


def test_listing_from_file_system(spark, scratch):
    root = f"{scratch}/archive"
    os.makedirs(f"{root}/daily")
    for year, rows in (("2010", 3), ("2011", 5)):
        with open(f"{root}/daily/{year}.csv.gz", "w") as f:
            f.write("x" * (10 * rows))
    with open(f"{root}/stations", "w") as f:
        f.write("y" * 86 * 4)
    listing = list_archive(spark, root, block_size=64)
    manifest = archive_manifest(listing).first()
    assert (manifest["file_count"], manifest["first_year"], manifest["last_year"], manifest["total_bytes"]) == (2, 2010, 2011, 80)
    sizes = {r["dataset"]: (r["file_count"], r["total_bytes"]) for r in archive_size(listing).collect()}
    assert sizes == {"daily": (2, 80), "stations": (1, 344), None: (3, 424)}
    splits = {r["path"].rsplit("/", 1)[-1]: (r["blocks"], r["splits"]) for r in archive_splits(listing).collect()}
    assert splits == {"2010.csv.gz": (1, 1), "2011.csv.gz": (1, 1), "stations": (6, 6)}


def test_measured_splits(spark, scratch):
    from climetric.sources.archive import measured_splits

    root = f"{scratch}/files"
    os.makedirs(root)
    line = "US000000001,20100101,TMAX,1,,,S,\n"
    with gzip.open(f"{root}/2010.csv.gz", "wt") as f:
        f.write(line * 20000)
    with open(f"{root}/plain.csv", "w") as f:
        f.write(line * 20000)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = {r["path"].rsplit("/", 1)[-1]: (r["splits"], r["lines"]) for r in measured_splits(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got["2010.csv.gz"] == (1, 20000)
    assert got["plain.csv"][1] == 20000 and got["plain.csv"][0] > 1


def test_named_inventory_summaries(spark):
    from climetric.operators import inventory as inv
    from climetric.sources.fixed_width import read_inventory
    from tests.fixture_archive import INVENTORY_LINES

    lines = spark.createDataFrame([(v,) for v in INVENTORY_LINES], "line_text string")
    parsed = read_inventory(lines)
    counts = {r[0]: r[1] for r in inv.station_element_count(parsed).collect()}
    assert counts["NZ000000002"] == 1 and counts["US000000001"] == 6
    assert {r[0]: r[1] for r in inv.station_core_count(parsed).collect()}["NZ000000004"] == 0
    assert {r[0]: r[1] for r in inv.station_other_count(parsed).collect()}["US000000001"] == 1
    period = {r[0]: (r[1], r[2]) for r in inv.station_active_period(parsed).collect()}
    assert period["US000000001"] == (1940, 2017)
    assert {r[0]: r[1] for r in inv.station_element_set(parsed).collect()}["CH000000001"] == ["SNOW", "SNWD"]
