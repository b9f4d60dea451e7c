"""Integrity and pairing checks of the observations.

Station checks join observations to the station ids only (a narrow,
size-checked broadcast).  Station-day questions share one aggregation,
``station_day_elements``, keyed by (station, day): the hot station's rows
spread over its days, and repeats collapse in the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetric.functions.dates import file_year, parse_daily_date, year_of
from climetric.operators.joins import dealt, join_dimension
from climetric.operators.stations import unpivot_counts
from climetric.schema import MISSING_VALUE, OBSERVATION_COLUMNS, TEMPERATURE_ELEMENTS


def station_ids(stations: DataFrame) -> DataFrame:
    return stations.select("station_id").filter(F.col("station_id").isNotNull()).distinct()


def orphan_observations(typed: DataFrame, stations: DataFrame) -> DataFrame:
    """Observations whose station id is not in the station table (exact comparison)."""
    return join_dimension(typed, station_ids(stations), "station_id", "left_anti")


def unknown_station_ids(raw: DataFrame, parsed_stations: DataFrame) -> DataFrame:
    """Distinct observation station ids that no parsed station row carries.

    Ids are made distinct before the anti join, so the join sees one row per id.
    """
    ids = raw.select("station_id").distinct()
    return join_dimension(ids, station_ids(parsed_stations), "station_id", "left_anti")


def daily_station_check(typed: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows and distinct ids of observations whose station is unknown.

    The observations are enriched with a station marker by a left join that
    keeps unmatched rows; both counts come from one aggregation of the result.
    """
    known = station_ids(stations).withColumn("_known", F.lit(True))
    enriched = join_dimension(typed.select("station_id"), known, "station_id", "left")
    unknown = F.col("_known").isNull()
    totals = enriched.agg(
        F.count_if(unknown).alias("unknown_station_rows"),
        F.count_distinct(F.when(unknown, F.col("station_id"))).alias("unknown_station_ids"),
    )
    return unpivot_counts(totals, ("unknown_station_rows", "unknown_station_ids"), "metric", "value")


def station_day_elements(typed: DataFrame, elements=TEMPERATURE_ELEMENTS) -> DataFrame:
    """Per station-day with a TMIN or TMAX row: whether it has each.

    A NULL value still counts; NULL dates form one station-day per station.
    Boolean flags keep the aggregation hash-based (no set collection).
    """
    first, second = elements
    return (
        typed.filter(F.col("element").isin(list(elements)))
        .groupBy("station_id", "obs_date")
        .agg(
            F.bool_or(F.col("element") == first).alias(f"has_{first.lower()}"),
            F.bool_or(F.col("element") == second).alias(f"has_{second.lower()}"),
        )
    )


def station_days_with(day_elements: DataFrame, element: str = "TMAX") -> DataFrame:
    return day_elements.filter(F.col(f"has_{element.lower()}")).select("station_id", "obs_date")


def unpaired_station_days(day_elements: DataFrame) -> DataFrame:
    """Station-days with TMIN and no TMAX."""
    return day_elements.filter(F.col("has_tmin") & ~F.col("has_tmax")).select(
        "station_id", "obs_date"
    )


def unpaired_stations(day_elements: DataFrame) -> DataFrame:
    return unpaired_station_days(day_elements).select("station_id").distinct()


def unpaired_network_stations(day_elements: DataFrame, stations: DataFrame) -> DataFrame:
    """Unpaired stations that are in the station set with a GSN, HCN or CRN flag."""
    flagged = stations.filter(
        F.col("gsn_flag").isNotNull() | F.col("hcn_crn_flag").isNotNull()
    ).select("station_id", "gsn_flag", "hcn_crn_flag")
    return join_dimension(unpaired_stations(day_elements), flagged, "station_id", "inner")


PAIRING_METRICS = (
    "station_days",
    "with_tmax",
    "tmin_without_tmax",
    "stations_tmin_without_tmax",
    "network_stations_tmin_without_tmax",
)


def tmin_tmax_pairing_report(day_elements: DataFrame, stations: DataFrame) -> DataFrame:
    """All pairing totals from one pass: station-days are rolled up per station first."""
    unpaired = F.col("has_tmin") & ~F.col("has_tmax")
    per_station = day_elements.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.count_if(F.col("has_tmax")).alias("_with_tmax"),
        F.count_if(unpaired).alias("_unpaired"),
    )
    return pairing_totals(per_station, stations)


def pairing_totals(per_station: DataFrame, stations: DataFrame) -> DataFrame:
    """Pairing totals from each station's days, days with TMAX and days with TMIN alone.

    The network lookup joins one row per station instead of every station-day.
    """
    flagged = stations.filter(
        F.col("gsn_flag").isNotNull() | F.col("hcn_crn_flag").isNotNull()
    ).select("station_id", F.lit(True).alias("_network"))
    located = join_dimension(per_station, flagged, "station_id", "left")
    totals = located.agg(
        F.coalesce(F.sum("_days"), F.lit(0)).alias("station_days"),
        F.coalesce(F.sum("_with_tmax"), F.lit(0)).alias("with_tmax"),
        F.coalesce(F.sum("_unpaired"), F.lit(0)).alias("tmin_without_tmax"),
        F.count_if(F.col("_unpaired") > 0).alias("stations_tmin_without_tmax"),
        F.count_if((F.col("_unpaired") > 0) & F.col("_network").isNotNull()).alias(
            "network_stations_tmin_without_tmax"
        ),
    )
    return unpivot_counts(totals, PAIRING_METRICS, "metric", "value")


# ---------------------------------------------------------------- validation

QUARANTINE_REASONS = ("bad_date", "bad_element", "null_value", "missing_value", "unknown_station")


def quarantine_reason(known_col: str = "_known"):
    """The first failing check of a raw row, NULL when the row passes."""
    good_element = F.coalesce(F.col("element").rlike(r"^[A-Z0-9]{4}\z"), F.lit(False))
    return (
        F.when(parse_daily_date("obs_date").isNull(), F.lit("bad_date"))
        .when(~good_element, F.lit("bad_element"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("value") == F.lit(MISSING_VALUE), F.lit("missing_value"))
        .when(F.col(known_col).isNull(), F.lit("unknown_station"))
    )


def validate_observations(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: the first failing check, NULL for rows that pass."""
    known = station_ids(stations).withColumn("_known", F.lit(True))
    checked = join_dimension(raw, known, "station_id", "left")
    return checked.select(*raw.columns, quarantine_reason().alias("reason"))


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull())


def passing(validated: DataFrame) -> DataFrame:
    """Rows that pass every check, typed, with their file name."""
    return validated.filter(F.col("reason").isNull()).select(
        "station_id",
        parse_daily_date("obs_date").alias("obs_date"),
        *OBSERVATION_COLUMNS[2:],
        "source_file",
    )


# ---------------------------------------------------------------- revisions

VERSION_COLUMNS = ("value", "measurement_flag", "quality_flag", "source_flag", "observation_time")
KEY_COLUMNS = ("station_id", "obs_date", "element")


def conflicting_observations(typed: DataFrame) -> DataFrame:
    """Keys delivered with more than one distinct version, with rows, versions and value range.

    Verbatim repeats collapse in the first aggregation (map-side first), so a
    heavily repeated key costs one row per task before the shuffle.
    """
    versions = (
        typed.filter(F.col("obs_date").isNotNull())
        .groupBy(*KEY_COLUMNS, *VERSION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        versions.groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("_rows").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("version_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(F.col("version_count") > 1)
    )


def latest_per_key(typed_with_source: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """One current row per (station, date, element): latest file year, then smallest version.

    The rows are moved once, by station and year, and sorted only there.
    ``counted`` is a table of at least as many rows that is cheaper to count.
    """
    return _latest(by_station_year(typed_with_source, counted), "_year")


def by_station_year(typed: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Dated rows with their ``_year``, those of one station and year in one task.

    Rows that lie together in a daily file stay together, which compresses them
    well on the way.  Groups that have both columns among their keys need no
    further exchange.
    """
    dated = typed.filter(F.col("obs_date").isNotNull()).withColumn("_year", year_of("obs_date"))
    return dealt(dated, "station_id", "_year", counted=typed if counted is None else counted)


def _latest(typed_with_source: DataFrame, *more_keys: str) -> DataFrame:
    """The current row of each key; ``more_keys`` follow from the key and only say where its rows lie.

    The choice is a ``min`` over a struct whose first field is the negated
    file year, so it is a plain aggregation; a file name without a year never
    wins over one with a year.
    """
    rank = F.coalesce(-file_year("source_file").cast("long"), F.lit(2**62))
    return (
        typed_with_source.filter(F.col("obs_date").isNotNull())
        .groupBy(*KEY_COLUMNS, *more_keys)
        .agg(
            F.min(F.struct(rank.alias("_rank"), *VERSION_COLUMNS, "source_file")).alias("_best")
        )
        .select(
            *KEY_COLUMNS,
            *[F.col(f"_best.{c}").alias(c) for c in VERSION_COLUMNS],
            F.col("_best.source_file").alias("source_file"),
        )
    )


def merge_revisions(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Upsert typed rows of newly arrived files into a current table: the same reduction again.

    Reapplying it to its own output together with any older file changes nothing.
    """
    cols = [*OBSERVATION_COLUMNS, "source_file"]
    return _latest(current.select(*cols).unionByName(arriving.select(*cols)))


def inventory_daily_consistency(typed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Inventory years against observed years per station and element.

    Both sides are reduced to one row per (station, element) before a full
    outer join, so the join is station-scale.
    """
    inv = (
        inventory.filter(F.col("station_id").isNotNull() & F.col("element").isNotNull())
        .groupBy("station_id", "element")
        .agg(
            F.min("first_year").alias("inv_first_year"),
            F.max("last_year").alias("inv_last_year"),
            F.lit(True).alias("_inv"),
        )
    )
    seen = (
        typed.filter(F.col("obs_date").isNotNull())
        .groupBy("station_id", "element")
        .agg(
            F.min(year_of("obs_date")).alias("obs_first_year"),
            F.max(year_of("obs_date")).alias("obs_last_year"),
        )
        .withColumn("_obs", F.lit(True))
    )
    both = inv.join(seen, ["station_id", "element"], "full_outer")
    status = (
        F.when(F.col("_obs").isNull(), F.lit("inventory_only"))
        .when(F.col("_inv").isNull(), F.lit("daily_only"))
        .when(
            F.coalesce(
                (F.col("inv_first_year") == F.col("obs_first_year"))
                & (F.col("inv_last_year") == F.col("obs_last_year")),
                F.lit(False),
            ),
            F.lit("match"),
        )
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "station_id",
        "element",
        F.col("inv_first_year").cast("int"),
        F.col("inv_last_year").cast("int"),
        F.col("obs_first_year").cast("int"),
        F.col("obs_last_year").cast("int"),
        status.alias("status"),
    )


def station_element_year_gaps(typed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Years inside a station-element's inventory span that have no dated observation of it.

    Spans are expanded one row per year (years are four-character fields, so
    a span is bounded) and anti-joined with the distinct observed
    (station, element, year) triples, which are reduced map-side first.
    """
    spans = (
        inventory.filter(F.col("station_id").isNotNull() & F.col("element").isNotNull())
        .groupBy("station_id", "element")
        .agg(F.min("first_year").alias("_lo"), F.max("last_year").alias("_hi"))
        .filter(F.col("_lo").isNotNull() & F.col("_hi").isNotNull() & (F.col("_lo") <= F.col("_hi")))
        .select("station_id", "element", F.explode(F.sequence("_lo", "_hi")).alias("year"))
    )
    seen = (
        typed.filter(F.col("obs_date").isNotNull())
        .select("station_id", "element", year_of("obs_date").alias("year"))
        .distinct()
    )
    return spans.join(seen, ["station_id", "element", "year"], "left_anti").select(
        "station_id", "element", F.col("year").cast("int")
    )


def element_value_profile(typed_with_source: DataFrame) -> DataFrame:
    """Per element and delivery year: rows, values, sentinel count and the range of real values.

    A change of range or sentinel share between deliveries points at a unit
    or encoding change.  One hash aggregation over the whole archive.
    """
    real = F.when(F.col("value") != F.lit(MISSING_VALUE), F.col("value"))
    return typed_with_source.groupBy(
        "element", file_year("source_file").alias("file_year")
    ).agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.count("value").alias("value_count"),
        F.count_if(F.col("value") == F.lit(MISSING_VALUE)).alias("sentinel_count"),
        F.min(real).alias("min_value"),
        F.max(real).alias("max_value"),
    )


def delivery_timeliness(typed_with_source: DataFrame) -> DataFrame:
    """Per daily file: rows, rows dated before the file's year (late deliveries),
    rows dated after it, and rows without a valid date.  One aggregation."""
    fy = file_year("source_file")
    oy = year_of("obs_date")
    return typed_with_source.groupBy("source_file", fy.alias("file_year")).agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.count_if(oy < fy).alias("late_rows"),
        F.count_if(oy > fy).alias("early_rows"),
        F.count_if(F.col("obs_date").isNull()).alias("undated_rows"),
    )


def delivery_revisions(typed_with_source: DataFrame) -> DataFrame:
    """Per file year: keys it delivers, keys an earlier file already delivered, and how many changed.

    Rows are first reduced to one per (key, file year), the file's smallest
    version; a key then has at most one row per daily file, so the per-key
    window that compares each file with the previous one holds a bounded
    number of rows even for a key repeated millions of times.  All of it
    happens where the rows of a station and year lie, so they move once.
    """
    per_file = (
        by_station_year(typed_with_source.withColumn("file_year", file_year("source_file")).drop("source_file"))
        .filter(F.col("file_year").isNotNull())
        .groupBy(*KEY_COLUMNS, "_year", "file_year")
        .agg(F.min(F.struct(*VERSION_COLUMNS)).alias("_v"))
    )
    by_key = Window.partitionBy(*KEY_COLUMNS, "_year").orderBy("file_year")
    compared = per_file.select(
        "file_year", "_v", F.lag("_v").over(by_key).alias("_prev")
    )
    return compared.groupBy("file_year").agg(
        F.count(F.lit(1)).alias("delivered_keys"),
        F.count_if(F.col("_prev").isNotNull()).alias("redelivered_keys"),
        F.count_if(F.col("_prev").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("_v"))).alias("changed_keys"),
    )


def readings_outside_inventory(typed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Observations from years that no inventory line of their station and element covers.

    ``years_off`` is the distance to the nearest claimed year, NULL without any
    claim.  The claims of a station and element become one row, so repeated or
    overlapping lines add no rows and the observations are not shuffled.
    """
    valid = inventory.filter(
        F.col("station_id").isNotNull() & F.col("element").isNotNull() & (F.col("first_year") <= F.col("last_year"))
    )
    claims = valid.groupBy("station_id", "element").agg(F.collect_set(F.struct("first_year", "last_year")).alias("_claims"))
    year = year_of("obs_date")
    off = F.transform("_claims", lambda c: F.greatest(c["first_year"] - year, year - c["last_year"], F.lit(0)))
    joined = join_dimension(typed.filter(F.col("obs_date").isNotNull()), claims, ["station_id", "element"], "left")
    measured = joined.select(*OBSERVATION_COLUMNS, F.array_min(off).cast("int").alias("years_off"))
    return measured.filter(F.col("years_off").isNull() | (F.col("years_off") > 0))
