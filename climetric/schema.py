"""Schemas, fixed-width layouts and vocabulary of the daily archive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The five core elements: precipitation, snowfall, snow depth, maximum and minimum temperature.
CORE_ELEMENTS = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")

# The temperature elements that daily pairing looks at.
TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")

# Snow elements of the national snow extract.
SNOW_ELEMENTS = ("SNOW", "SNWD")

# Network names, and the station column that carries each membership flag.
NETWORK_FLAG_COLUMNS = (
    ("GSN", "gsn_flag"),
    ("HCN", "hcn_crn_flag"),
    ("CRN", "hcn_crn_flag"),
)

# Sentinel the archive writes for a missing value.
MISSING_VALUE = -9999

# Mean Earth radius used for great-circle distances, km.
EARTH_RADIUS_KM = 6371.0

# One line of a daily file, as declared: no inference, every field nullable.
DAILY_SCHEMA = StructType(
    [
        StructField("station_id", StringType(), True),
        StructField("obs_date", StringType(), True),
        StructField("element", StringType(), True),
        StructField("value", IntegerType(), True),
        StructField("measurement_flag", StringType(), True),
        StructField("quality_flag", StringType(), True),
        StructField("source_flag", StringType(), True),
        StructField("observation_time", StringType(), True),
    ]
)

# Columns of a typed observation, in order.
OBSERVATION_COLUMNS = tuple(f.name for f in DAILY_SCHEMA.fields)

# A raw daily row together with the name of the file it came from.
RAW_OBSERVATION_SCHEMA = StructType(
    DAILY_SCHEMA.fields + [StructField("source_file", StringType(), True)]
)


@dataclass(frozen=True)
class Field:
    """One fixed-width field: 1-based start character, length and Spark type."""

    name: str
    start: int
    length: int
    dtype: DataType


@dataclass(frozen=True)
class Layout:
    """A fixed-width record layout."""

    name: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f.name, f.dtype, True) for f in self.fields])


STATION_LAYOUT = Layout(
    "stations",
    (
        Field("station_id", 1, 11, StringType()),
        Field("latitude", 13, 8, DoubleType()),
        Field("longitude", 22, 9, DoubleType()),
        Field("elevation", 32, 6, DoubleType()),
        Field("state_code", 39, 2, StringType()),
        Field("station_name", 42, 30, StringType()),
        Field("gsn_flag", 73, 3, StringType()),
        Field("hcn_crn_flag", 77, 3, StringType()),
        Field("wmo_id", 81, 5, StringType()),
    ),
)

COUNTRY_LAYOUT = Layout(
    "countries",
    (
        Field("country_code", 1, 2, StringType()),
        Field("country_name", 4, 47, StringType()),
    ),
)

STATE_LAYOUT = Layout(
    "states",
    (
        Field("state_code", 1, 2, StringType()),
        Field("state_name", 4, 47, StringType()),
    ),
)

INVENTORY_LAYOUT = Layout(
    "inventory",
    (
        Field("station_id", 1, 11, StringType()),
        Field("latitude", 13, 8, DoubleType()),
        Field("longitude", 22, 9, DoubleType()),
        Field("element", 32, 4, StringType()),
        Field("first_year", 37, 4, IntegerType()),
        Field("last_year", 42, 4, IntegerType()),
    ),
)
