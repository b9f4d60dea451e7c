"""Strict parsing of the archive's day and file-name years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_in_month(year: Column, month: Column) -> Column:
    """Days in a month of the Gregorian calendar (leap years as usual)."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def parse_daily_date(text: Column | str) -> Column:
    """The calendar date a ``yyyyMMdd`` text denotes, NULL otherwise.

    Only exactly eight digits forming a real date qualify: month 13, day 30 of
    February, dashes or seven characters give NULL instead of an error, so one
    bad line never fails a scan of the whole archive.  The check is plain
    integer arithmetic on the three fields, which stays inside generated code
    and costs far less per row than a pattern-based date parser.
    """
    text = F.col(text) if isinstance(text, str) else text
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 5, 2).try_cast("int")
    day = F.substring(text, 7, 2).try_cast("int")
    valid = (
        text.rlike(r"^[0-9]{8}\z")
        & month.between(1, 12)
        & (day >= 1)
        & (day <= days_in_month(year, month))
    )
    return F.when(valid, F.make_date(year, month, day))


def year_of(date: Column | str) -> Column:
    """Integer year of a date column, NULL with it."""
    date = F.col(date) if isinstance(date, str) else date
    return F.year(date).cast("int")


def file_year(source_file: Column | str) -> Column:
    """Year written in a daily file name ``<year>.csv.gz``; NULL for other names."""
    source_file = F.col(source_file) if isinstance(source_file, str) else source_file
    digits = F.regexp_extract(source_file, r"^([0-9]+)\.csv\.gz\z", 1)
    return F.when(digits != "", digits.try_cast("int"))
