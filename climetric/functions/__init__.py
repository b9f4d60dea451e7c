"""Column expressions shared by the readers and operators; all run inside the JVM."""

from climetric.functions.dates import parse_daily_date, year_of, file_year
from climetric.functions.text import blank_to_null

__all__ = ["parse_daily_date", "year_of", "file_year", "blank_to_null"]
