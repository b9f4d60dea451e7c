"""How tables saved by year are dealt to tasks and files."""

from contextlib import contextmanager

from pyspark.sql import functions as F

from climetric.plans import tallies
from climetric.schema import RAW_OBSERVATION_SCHEMA

NOT_COALESCED = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def settings(spark, values):
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def save_readings(spark, folder, stations, years):
    """Made-up readings, one for each station and year."""
    rows = spark.range(stations * years).select(
        F.format_string("XX%09d", F.col("id") % stations).alias("station_id"),
        F.concat((2000 + F.col("id") % years).cast("string"), F.lit("0704")).alias("obs_date"),
        F.lit("TMAX").alias("element"),
        F.lit(250).alias("value"),
        *[F.lit(None).cast("string").alias(c) for c in ("measurement_flag", "quality_flag", "source_flag", "observation_time")],
        F.concat((2000 + F.col("id") % years).cast("string"), F.lit(".csv.gz")).alias("source_file"),
    )
    types = {field.name: field.dataType for field in spark.createDataFrame([], RAW_OBSERVATION_SCHEMA).schema}
    rows.select(*[F.col(name).cast(kind) for name, kind in types.items()]).write.parquet(f"{folder}/observations.parquet")


def test_calendars_of_a_large_year_are_written_by_several_tasks(spark, scratch):
    save_readings(spark, scratch, stations=20_000, years=1)
    with settings(spark, NOT_COALESCED | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        calendars = tallies.station_day_calendars(spark, scratch, f"{scratch}/out")
    assert calendars.count() == 20_000 and len(calendars.inputFiles()) > 1
