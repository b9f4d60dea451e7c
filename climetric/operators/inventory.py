"""The element inventory: which elements each station collects, and over which years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetric.functions.geo import haversine_km
from climetric.schema import CORE_ELEMENTS


def core_inventory(inventory: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    return inventory.filter(F.col("element").isin(list(elements)))


def core_inventory_counts(inventory: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    return (
        core_inventory(inventory, elements)
        .groupBy("element")
        .agg(F.count(F.lit(1)).alias("inventory_rows"))
    )


def station_element_summary(inventory: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    """Per station: element set, element/core/other counts and active years, in one aggregation.

    The set is collected once and counted with ``size`` and a ``filter`` on it,
    so repeated inventory lines count once and no multi-distinct plan is needed.
    The set per station is bounded by the number of element codes.
    """
    core = F.array(*[F.lit(e) for e in elements])
    summary = (
        inventory.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.array_sort(F.collect_set("element")).alias("element_set"),
            F.min("first_year").alias("first_active_year"),
            F.max("last_year").alias("last_active_year"),
        )
    )
    core_count = F.size(F.filter("element_set", lambda e: F.array_contains(core, e)))
    return summary.select(
        "station_id",
        core_count.cast("int").alias("core_element_count"),
        F.size("element_set").cast("int").alias("element_count"),
        (F.size("element_set") - core_count).cast("int").alias("other_element_count"),
        "element_set",
        F.col("first_active_year").cast("int"),
        F.col("last_active_year").cast("int"),
    )


def station_active_period(inventory: DataFrame) -> DataFrame:
    """Earliest first year and latest last year per station."""
    return station_element_summary(inventory).select("station_id", "first_active_year", "last_active_year")


def station_element_count(inventory: DataFrame) -> DataFrame:
    """Number of distinct elements per station (a repeated line counts once)."""
    return station_element_summary(inventory).select("station_id", "element_count")


def station_core_count(inventory: DataFrame) -> DataFrame:
    """Number of distinct core elements per station; 0 when it has none."""
    return station_element_summary(inventory).select("station_id", "core_element_count")


def station_other_count(inventory: DataFrame) -> DataFrame:
    """Number of distinct non-core elements per station."""
    return station_element_summary(inventory).select("station_id", "other_element_count")


def station_element_set(inventory: DataFrame) -> DataFrame:
    """Sorted set of elements per station."""
    return station_element_summary(inventory).select("station_id", "element_set")


def stations_with_all_core(summary: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    return summary.filter(F.col("core_element_count") == len(elements)).select("station_id")


def single_element_stations(inventory: DataFrame, element: str = "PRCP") -> DataFrame:
    """Stations whose distinct non-NULL inventory elements are exactly ``{element}``.

    Two conditional counts per station keep the aggregation hash-based.
    """
    return (
        inventory.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count_if(F.col("element") == element).alias("_this"),
            F.count_if(F.col("element") != element).alias("_other"),
        )
        .filter((F.col("_this") > 0) & (F.col("_other") == 0))
        .select("station_id")
    )


def inventory_station_drift(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Largest distance between a station's inventory coordinates and its station-file point."""
    inv = inventory.distinct().select(
        "station_id", F.col("latitude").alias("inv_lat"), F.col("longitude").alias("inv_lon")
    )
    points = stations.select("station_id", "latitude", "longitude")
    return (
        inv.join(points, "station_id", "inner")
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("inventory_rows"),
            F.max(
                haversine_km(lat1="inv_lat", lon1="inv_lon", lat2="latitude", lon2="longitude")
            ).alias("max_distance_km"),
        )
    )


def inventory_active_stations_by_year(enriched: DataFrame) -> DataFrame:
    """Active stations for every year between the earliest first and latest last active year.

    Each station adds +1 at its first year and -1 after its last (two rows
    per station, whatever its span); the running sum of those changes over
    the years gives the active count.  Years come from four-character
    fields, so the year axis that the running sum orders is at most about
    eleven thousand rows, however many stations there are.
    """
    spans = enriched.select(
        F.col("first_active_year").alias("_lo"), F.col("last_active_year").alias("_hi")
    )
    valid = spans.filter(
        F.col("_lo").isNotNull() & F.col("_hi").isNotNull() & (F.col("_lo") <= F.col("_hi"))
    )
    changes = (
        valid.select(
            F.explode(
                F.array(
                    F.struct(F.col("_lo").alias("year"), F.lit(1).alias("delta")),
                    F.struct((F.col("_hi") + 1).alias("year"), F.lit(-1).alias("delta")),
                )
            ).alias("_c")
        )
        .groupBy(F.col("_c.year").alias("year"))
        .agg(F.sum("_c.delta").alias("delta"))
    )
    bounds = spans.agg(F.min("_lo").alias("lo"), F.max("_hi").alias("hi")).filter(
        F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))
    )
    years = bounds.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        years.join(changes, "year", "left")
        .select(
            F.col("year").cast("int").alias("year"),
            F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("active_stations"),
        )
    )
