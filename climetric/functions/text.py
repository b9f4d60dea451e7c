"""Fixed-width field helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: Column) -> Column:
    """Strip leading and trailing spaces (tabs are kept) and map an empty result to NULL."""
    return F.nullif(F.trim(text), F.lit(""))


def fixed_width_field(line: Column, start: int, length: int) -> Column:
    """Characters ``start``..``start+length-1`` (1-based) of a line, blank-stripped.

    A field lying partly or wholly past the end of a short line takes what is
    there, which is empty, hence NULL, when nothing is.
    """
    return blank_to_null(F.substring(line, start, length))
