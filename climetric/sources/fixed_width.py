"""Fixed-width text files: stations, countries, states and inventory.

Each line is sliced by a declared layout in a single ``select``: substring by
1-based character position, strip spaces (tabs are kept), map blank to NULL,
and for number fields require a plain decimal before ``try_cast``, so a
malformed number (including one next to a tab) is NULL instead of a failed
job or a silently trimmed value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from climetric.functions.text import fixed_width_field
from climetric.schema import (
    COUNTRY_LAYOUT,
    INVENTORY_LAYOUT,
    STATE_LAYOUT,
    STATION_LAYOUT,
    Layout,
)

LINE = "line_text"

# What a number field may hold once its spaces are stripped: a plain decimal
# (optional sign, digits, optional point) or, for integer fields, digits only.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file, in column ``line_text``."""
    return spark.read.text(path).withColumnRenamed("value", LINE)


def layout_columns(layout: Layout, line: str = LINE) -> list:
    cols = []
    for f in layout.fields:
        text = fixed_width_field(F.col(line), f.start, f.length)
        if isinstance(f.dtype, (IntegerType, LongType)):
            text = F.when(text.rlike(INTEGER_PATTERN), text.try_cast(f.dtype))
        elif not isinstance(f.dtype, StringType):
            text = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(f.dtype))
        cols.append(text.alias(f.name))
    return cols


def parse_fixed_width(lines: DataFrame, layout: Layout, line: str = LINE) -> DataFrame:
    """Typed rows of ``layout``, one per input line (repeats stay repeated)."""
    return lines.select(*layout_columns(layout, line))


def read_stations(lines: DataFrame) -> DataFrame:
    return parse_fixed_width(lines, STATION_LAYOUT)


def read_countries(lines: DataFrame) -> DataFrame:
    return parse_fixed_width(lines, COUNTRY_LAYOUT)


def read_states(lines: DataFrame) -> DataFrame:
    return parse_fixed_width(lines, STATE_LAYOUT)


def read_inventory(lines: DataFrame) -> DataFrame:
    return parse_fixed_width(lines, INVENTORY_LAYOUT)
