"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

ARCHIVE_TABLES = (
    "observations",
    "station_lines",
    "inventory_lines",
    "country_lines",
    "state_lines",
    "archive_files",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ARCHIVE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows, with the same column names."""
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    if list(spark_df.columns) != names:
        return False, f"columns differ: spark {spark_df.columns} vs sql {names}"
    got = normalized(tuple(r) for r in spark_df.collect())
    exp = normalized(exp_rows)
    if got == exp:
        return True, f"{sum(exp.values())} rows"
    missing = list((exp - got).elements())[:3]
    extra = list((got - exp).elements())[:3]
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(exp.values())} rows; "
        f"only in sql: {missing}; only in spark: {extra}"
    )
