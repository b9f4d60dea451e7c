"""The current-version table: latest file wins, and reapplying changes nothing."""

from climetric.operators.quality import conflicting_observations, latest_per_key, merge_revisions
from climetric.schema import RAW_OBSERVATION_SCHEMA
from climetric.sources.daily import type_observations

ROWS = [
    ("A", "20100101", "PRCP", 5, None, None, "S", None, "2010.csv.gz"),
    ("A", "20100101", "PRCP", 7, None, "G", "S", None, "2011.csv.gz"),
    ("A", "20100101", "PRCP", 6, None, None, "S", None, "2011.csv.gz"),
    ("A", "20100101", "PRCP", None, None, None, "S", None, "2011.csv.gz"),
    ("A", "20100102", "PRCP", 1, None, None, "S", None, "2010.csv.gz"),
    ("A", "20100102", "PRCP", 1, None, None, "S", None, "2010.csv.gz"),
    ("A", "2010010x", "PRCP", 1, None, None, "S", None, "2012.csv.gz"),
]


def typed(spark, rows):
    return type_observations(spark.createDataFrame(rows, RAW_OBSERVATION_SCHEMA), keep_source=True)


def test_latest_wins_and_ties_take_smallest(spark):
    current = {(r["obs_date"].isoformat()): (r["value"], r["source_file"]) for r in latest_per_key(typed(spark, ROWS)).collect()}
    # The 2011 file wins; among its versions the NULL value sorts first.
    assert current == {"2010-01-01": (None, "2011.csv.gz"), "2010-01-02": (1, "2010.csv.gz")}


def test_reapplying_changes_nothing(spark):
    current = latest_per_key(typed(spark, ROWS))
    older = typed(spark, [r for r in ROWS if r[8] == "2010.csv.gz"])
    again = merge_revisions(current, older)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, current.collect()))


def test_conflicts_ignore_verbatim_repeats(spark):
    report = {r["obs_date"].isoformat(): r for r in conflicting_observations(typed(spark, ROWS).drop("source_file")).collect()}
    assert set(report) == {"2010-01-01"}
    row = report["2010-01-01"]
    assert (row["row_count"], row["version_count"], row["min_value"], row["max_value"]) == (4, 4, 5, 7)


def test_hot_key_holding_a_third_of_rows(spark):
    """One key gets a third of all rows with many versions; results match a brute-force pass."""
    import random

    from pyspark.sql import functions as F

    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        day = "20100101" if hot else f"2010{rnd.randint(1, 12):02d}{rnd.randint(1, 28):02d}"
        station = "HOT00000000" if hot else f"ST{rnd.randint(0, 40):09d}"
        value = rnd.choice([None, -9999, rnd.randint(-50, 50)])
        flag = rnd.choice([None, "G", "I"])
        year = rnd.choice([2010, 2011, 2012])
        rows.append((station, day, "TMAX", value, None, flag, "S", None, f"{year}.csv.gz"))
    df = typed(spark, rows)
    got = {(r[0], r[1].isoformat()): tuple(r[3:]) for r in latest_per_key(df).collect()}

    def order(row):
        def none_first(v):
            return (v is not None, v if v is not None else 0)

        return (-int(row[8][:4]), none_first(row[3]), none_first(row[4]), none_first(row[5]),
                none_first(row[6]), none_first(row[7]), row[8])

    expected = {}
    for row in rows:
        key = (row[0], f"{row[1][:4]}-{row[1][4:6]}-{row[1][6:]}")
        if key not in expected or order(row) < order(expected[key]):
            expected[key] = row
    assert got == {k: (v[3], v[4], v[5], v[6], v[7], v[8]) for k, v in expected.items()}

    report = conflicting_observations(df.drop("source_file")).filter(F.col("station_id") == "HOT00000000").first()
    hot_rows = [r for r in rows if r[0] == "HOT00000000"]
    assert report["row_count"] == len(hot_rows)
    assert report["version_count"] == len({r[3:8] for r in hot_rows})


def test_deduplicate_whole_rows_and_by_key(spark):
    from climetric.operators.observations import deduplicate

    df = typed(spark, ROWS).drop("source_file")
    assert deduplicate(df).count() == len(ROWS) - 1  # one verbatim repeat
    keyed = {r["obs_date"]: r for r in deduplicate(df.filter("obs_date IS NOT NULL"), ["station_id", "obs_date", "element"]).collect()}
    assert len(keyed) == 2
    # The survivor is the smallest remaining row: NULL value first.
    assert min(keyed.items())[1]["value"] is None
