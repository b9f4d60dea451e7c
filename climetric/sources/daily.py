"""Daily observation files: one headerless CSV per year, ``<year>.csv.gz``.

A raw daily row carries the eight declared string/int fields plus
``source_file``, the name of the file it came from.  Typing turns the day text
into a DATE (NULL when it is not a real ``yyyyMMdd`` date) and keeps every
other field unchanged, so the row count never changes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.functions.dates import parse_daily_date
from climetric.schema import DAILY_SCHEMA, OBSERVATION_COLUMNS, RAW_OBSERVATION_SCHEMA


def daily_file_name(year: int) -> str:
    return f"{int(year)}.csv.gz"


def read_daily_csv(
    spark: SparkSession, root: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Read daily CSV files under ``root`` with the declared schema.

    No inference and ``PERMISSIVE`` parsing: an unparseable value becomes NULL
    and the line is kept.  ``years`` selects files by name through a brace glob,
    which tolerates a year that has no file.  Each row gets ``source_file``, the
    name of its file, from the scan's file metadata.
    """
    root = root.rstrip("/")
    if years is None:
        paths = f"{root}/*.csv.gz"
    else:
        names = ",".join(str(int(y)) for y in sorted(set(years)))
        if not names:
            return spark.createDataFrame([], RAW_OBSERVATION_SCHEMA)
        paths = f"{root}/{{{names}}}.csv.gz"
    reader = (
        spark.read.schema(DAILY_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("inferSchema", "false")
    )
    try:
        df = reader.csv(paths)
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() != "PATH_NOT_FOUND":
            raise
        # No file of the requested years exists: an empty read, not an error.
        return spark.createDataFrame([], RAW_OBSERVATION_SCHEMA)
    return df.select(*OBSERVATION_COLUMNS, F.col("_metadata.file_name").alias("source_file"))


def type_observations(raw: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed observations: ``obs_date`` as DATE, NULL when invalid; all else unchanged."""
    cols = [
        F.col("station_id"),
        parse_daily_date("obs_date").alias("obs_date"),
        *[F.col(c) for c in OBSERVATION_COLUMNS[2:]],
    ]
    if keep_source:
        cols.append(F.col("source_file"))
    return raw.select(*cols)


def daily_file(raw: DataFrame, year: int) -> DataFrame:
    """Rows of one year's file, chosen by file name, not by the rows' dates."""
    return raw.filter(F.col("source_file") == daily_file_name(year))


def daily_files(raw: DataFrame, first: int, last: int) -> DataFrame:
    """Rows of the files of an inclusive range of years; missing years are simply absent.

    The membership test is an ``IN`` list of file names, which the Parquet
    scan can push down, rather than an expression over the name.
    """
    names = [daily_file_name(y) for y in range(int(first), int(last) + 1)]
    if not names:
        return raw.limit(0)
    return raw.filter(F.col("source_file").isin(names))
