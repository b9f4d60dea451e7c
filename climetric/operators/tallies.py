"""Month tallies: the observations shrunk to what counting questions need.

A tally stands for the rows of one daily file, station, element and month.  It
keeps how many they are and, as bits of one number per month, on which days
they lie.  Bits of several tallies combine with ``or``, so repeated rows and
files that overlap never count a day twice, and a question about days, years
or files needs no second look at the observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climetric.functions.dates import year_of
from climetric.operators.joins import join_dimension
from climetric.operators.quality import pairing_totals
from climetric.operators.stations import unpivot_counts
from climetric.schema import CORE_ELEMENTS, SNOW_ELEMENTS, TEMPERATURE_ELEMENTS
from climetric.sources.daily import daily_file_name

CALENDARS = ("row_days", "value_days", "positive_days")


def month_tallies(typed_with_source: DataFrame) -> DataFrame:
    """One row per daily file, station, element and month.

    ``row_days``, ``value_days`` and ``positive_days`` hold bit d-1 for each
    day d with a row, with a value, and with a value above 0.  Rows without a
    date share the month NULL and count as one day there.
    """
    day = F.coalesce(F.expr("shiftleft(1, day(obs_date) - 1)"), F.lit(1))
    return typed_with_source.groupBy(
        "source_file", "station_id", "element", F.trunc("obs_date", "month").alias("month")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.bit_or(day).alias("row_days"),
        F.coalesce(F.bit_or(F.when(F.col("value").isNotNull(), day)), F.lit(0)).alias("value_days"),
        F.coalesce(F.bit_or(F.when(F.col("value") > 0, day)), F.lit(0)).alias("positive_days"),
    )


# ---------------------------------------------------------------- calendars


def station_day_calendars(tallies: DataFrame) -> DataFrame:
    """Per station, year and core element, three calendars of twelve numbers, January first."""
    dated = tallies.filter(F.col("month").isNotNull() & F.col("element").isin(*CORE_ELEMENTS))

    def calendar(days: str) -> Column:
        months = [F.bit_or(F.when(F.month("month") == m, F.col(days))) for m in range(1, 13)]
        return F.array(*[F.coalesce(month, F.lit(0)) for month in months]).alias(days)

    return dated.groupBy("station_id", year_of("month").alias("year"), "element").agg(*map(calendar, CALENDARS))


def days_in(calendar: Column | str) -> Column:
    """Number of days a calendar holds."""
    return F.aggregate(calendar, F.lit(0), lambda total, month: total + F.bit_count(month))


def completeness_from_calendars(calendars: DataFrame) -> DataFrame:
    """Days with a value per station, year and element, and their share of the year."""
    days_in_year = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    return calendars.select(
        "station_id", "year", "element", days_in("value_days").cast("long").alias("days_reported"), days_in_year.alias("days_in_year")
    ).filter("days_reported > 0").withColumn("completeness", F.col("days_reported") / F.col("days_in_year"))


def unpaired_days_from_calendars(calendars: DataFrame) -> DataFrame:
    """Dated station-days with TMIN and no TMAX."""
    tmin, tmax = (
        calendars.filter(F.col("element") == e).select("station_id", "year", F.col("row_days").alias(e)) for e in TEMPERATURE_ELEMENTS
    )
    both = tmin.join(tmax, ["station_id", "year"], "left")
    only = F.zip_with("TMIN", F.coalesce("TMAX", F.array_repeat(F.lit(0), 12)), lambda low, high: low.bitwiseAND(F.bitwise_not(high)))
    months = both.select("station_id", "year", F.posexplode(only).alias("month", "days")).filter("days <> 0")
    days = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda d: F.getbit("days", d - 1) == 1)
    return months.select("station_id", "year", "month", F.explode(days).alias("day")).select(
        "station_id", F.make_date("year", F.col("month") + 1, "day").alias("obs_date")
    )


def snow_days_from_calendars(calendars: DataFrame) -> DataFrame:
    """Days with snow on the ground per station and year, for those with any."""
    snow = calendars.filter(F.col("element") == "SNWD")
    return snow.select("station_id", "year", days_in("positive_days").cast("long").alias("snow_days")).filter("snow_days > 0")


# ---------------------------------------------------------------- any period


def reporting_years(typed_with_source: DataFrame) -> DataFrame:
    """Which stations measured which core element in which years, for each daily file."""
    dated = typed_with_source.filter(F.col("obs_date").isNotNull() & F.col("element").isin(*CORE_ELEMENTS))
    return dated.select("source_file", "element", "station_id", year_of("obs_date").alias("year")).distinct()


def stations_in_any_period(reported: DataFrame) -> DataFrame:
    """Stations that measured an element in any span of years with data.

    A station joins the spans that end in one of its years or later if they
    start after its previous year.  So it is enough to count stations by year
    and previous year; the spans follow from those few counts, which the
    length of the archive bounds.  The counts are exact.
    """
    station = Window.partitionBy("element", "station_id").orderBy("year")
    steps = (
        reported.select("element", "station_id", "year").distinct()
        .withColumn("previous", F.lag("year").over(station))
        .groupBy("element", "previous", "year").agg(F.count("*").alias("stations"))
    )
    starts = F.filter(F.collect_set("year").over(Window.partitionBy("element")), lambda start: start <= F.col("year"))
    joins = F.col("previous").isNull() | (F.col("previous") < F.col("first_year"))
    new = steps.withColumn("starts", starts).withColumn("first_year", F.explode("starts")).groupBy(
        "element", "first_year", F.col("year").alias("last_year")
    ).agg(F.sum(F.when(joins, F.col("stations")).otherwise(0)).alias("new"))
    until = Window.partitionBy("element", "first_year").orderBy("last_year")
    return new.select("element", "first_year", "last_year", F.sum("new").over(until).cast("double").alias("stations_estimate"))


# ---------------------------------------------------------------- answers


def whole(date: Column) -> Column:
    """A date as the number yyyymmdd."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.day(date)


def total(rows: Column | str, where: Column) -> Column:
    return F.coalesce(F.sum(F.when(where, F.col(rows) if isinstance(rows, str) else rows)), F.lit(0))


def observation_answers(tallies: DataFrame, enriched: DataFrame) -> DataFrame:
    """Counts over files, elements, unknown stations and the two national extracts, one row per metric."""
    stations = enriched.select("station_id", "country_code", F.lit(True).alias("known"))
    rows = join_dimension(tallies, stations, "station_id", "left")
    name, element, unknown = F.col("source_file"), F.col("element"), F.col("known").isNull()
    answers = {
        "rows_2010": total("row_count", name == daily_file_name(2010)),
        "rows_2017": total("row_count", name == daily_file_name(2017)),
        "rows_2010_2015": total("row_count", name.isin([daily_file_name(y) for y in range(2010, 2016)])),
        "rows_all": total("row_count", F.lit(True)),
        "unknown_station_rows": total("row_count", unknown),
        "unknown_station_ids": F.count_distinct(F.when(unknown, F.col("station_id"))),
    }
    answers |= {f"observations_{e}": total("row_count", element == e) for e in CORE_ELEMENTS}
    for label, country, elements in (("nz", "NZ", TEMPERATURE_ELEMENTS), ("china", "CH", SNOW_ELEMENTS)):
        extract = (F.col("country_code") == country) & element.isin(*elements)
        answers |= {
            f"{label}_rows": total("row_count", extract),
            f"{label}_first_date": whole(F.min(F.when(extract, F.col("first_date")))),
            f"{label}_last_date": whole(F.max(F.when(extract, F.col("last_date")))),
            # A set of years is as small as the archive is long.
            f"{label}_years": F.size(F.collect_set(F.when(extract, year_of("month")))),
        }
    answers |= {f"china_{e}": total("row_count", (F.col("country_code") == "CH") & (element == e)) for e in SNOW_ELEMENTS}
    return unpivot_counts(rows.agg(*[answer.alias(m) for m, answer in answers.items()]), answers, "metric", "value")


def pairing_answers(tallies: DataFrame, stations: DataFrame) -> DataFrame:
    """The totals of ``tmin_tmax_pairing_report`` from tallies."""
    tmin, tmax = (F.coalesce(F.bit_or(F.when(F.col("element") == e, F.col("row_days"))), F.lit(0)).alias(e) for e in TEMPERATURE_ELEMENTS)
    months = tallies.filter(F.col("element").isin(*TEMPERATURE_ELEMENTS)).groupBy("station_id", "month").agg(tmin, tmax)
    per_station = months.groupBy("station_id").agg(
        F.sum(F.expr("bit_count(TMIN | TMAX)")).alias("_days"),
        F.sum(F.expr("bit_count(TMAX)")).alias("_with_tmax"),
        F.sum(F.expr("bit_count(TMIN & ~TMAX)")).alias("_unpaired"),
    )
    return pairing_totals(per_station, stations)


def inventory_answers(inventory: DataFrame, summary: DataFrame) -> DataFrame:
    """Inventory rows per core element, stations with all of them, and stations with precipitation alone."""
    lines = inventory.agg(*[F.count_if(F.col("element") == e).alias(f"inventory_{e}") for e in CORE_ELEMENTS])
    stations = summary.agg(
        F.count_if(F.col("core_element_count") == len(CORE_ELEMENTS)).alias("stations_all_core"),
        F.count_if(F.col("element_set") == F.array(F.lit("PRCP"))).alias("stations_prcp_only"),
    )
    return unpivot_counts(lines, lines.columns, "metric", "value").unionByName(
        unpivot_counts(stations, stations.columns, "metric", "value")
    )


def split_answers(splits: DataFrame, years=(2010, 2017)) -> DataFrame:
    """Blocks and input splits of single daily files."""
    answers = {
        f"{column}_{year}": total(column, F.col("path").endswith(f"/daily/{daily_file_name(year)}"))
        for year in years for column in ("blocks", "splits")
    }
    return unpivot_counts(splits.agg(*[answer.alias(m) for m, answer in answers.items()]), answers, "metric", "value")
