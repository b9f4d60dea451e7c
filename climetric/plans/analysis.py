"""The whole analysis as one submitted job: load, enrich, analyse, save every output.

Run it with ``spark-submit -m climetric.plans.analysis <archive folder> <output folder>``
or call ``full_analysis_run``.  The observations are converted first to
Parquet partitioned by year and every observation analysis reads that copy:
it splits across many tasks (a gzip daily file is read whole by one task),
reads only the columns each analysis needs, and cuts the lineage.  The
station dimension is likewise built once, saved and read back.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.operators import geo
from climetric.operators import inventory as inv
from climetric.operators import observations as ob
from climetric.operators import quality as qa
from climetric.operators import stations as st
from climetric.plans.archive import Archive
from climetric.plans.exports import SERIES_ORDER, convert_to_parquet_by_year
from climetric.schema import SNOW_ELEMENTS, TEMPERATURE_ELEMENTS
from climetric.session import shared_output_root
from climetric.sources import archive as listing_ops
from climetric.sources.sinks import reconcile_export, refuse_existing, write_parquet, write_single_csv

CSV_EXPORTS = ("nz_temperatures_csv", "china_snow_csv", "country_year_rainfall_csv")


def full_analysis_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run every analysis and save its output under ``out_dir``.

    Returns one row per saved output: ``output``, ``path`` and ``row_count``
    (the rows read back from what was written).  A folder that already holds
    the CSV exports of a run is refused before anything is written.
    """
    out = out_dir or shared_output_root(spark)
    refuse_existing(spark, *(f"{out}/{name}" for name in CSV_EXPORTS))
    saved: list[tuple[str, str]] = []

    converted = f"{out}/observations_by_year"
    convert_to_parquet_by_year(Archive(spark, folder).typed_with_source, converted)
    saved.append(("observations_by_year", converted))
    a = Archive(spark, folder, typed_table=converted)
    rows = spark.read.parquet(converted)

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        write_parquet(df, path)
        saved.append((name, path))
        return spark.read.parquet(path)

    def export(name: str, df: DataFrame, order) -> None:
        path = f"{out}/{name}"
        write_single_csv(df, path, order_by=order)
        check = reconcile_export(spark, path, df).first()
        if not check["matches"]:
            raise RuntimeError(f"{path}: {check['exported_lines']} lines for {check['source_rows']} rows")
        saved.append((name, path))

    # Archive listing and sources.
    save("archive_manifest", listing_ops.archive_manifest(a.listing))
    save("archive_size", listing_ops.archive_size(a.listing))
    save("archive_splits", listing_ops.archive_splits(a.listing))

    # Station dimension, saved once and reused.
    enriched = save("enriched_stations", a.enriched)
    stations = enriched.select(*st.STATION_COLUMNS)
    save("station_census", st.station_census(enriched))
    save("core_inventory_counts", inv.core_inventory_counts(a.inventory))
    save("stations_with_all_core", inv.stations_with_all_core(a.summary))
    save("precipitation_only_stations", inv.single_element_stations(a.inventory))
    counts = save("country_station_counts", st.country_station_counts(stations, a.countries))
    save("state_station_counts", st.state_station_counts(stations, a.states))
    save("us_territories", st.countries_matching(counts))
    pairs = geo.country_station_pairs(stations, "NZ")
    save("nz_station_distances", pairs.orderBy(*geo.nearest_first(pairs)))
    save("nearest_station_within_country", geo.nearest_station_within_country(stations))

    # Observations.
    typed = a.typed
    save("daily_volume", ob.observation_counts(rows))
    save("core_element_volume", ob.core_element_volume(typed))
    save("daily_station_check", qa.daily_station_check(typed, stations))
    days = qa.station_day_elements(typed)
    save("tmin_tmax_pairing", qa.tmin_tmax_pairing_report(days, stations))
    save("quality_flag_histogram", ob.quality_flag_histogram(rows))

    nz = save("nz_temperatures", ob.country_extract(typed, enriched, "NZ", TEMPERATURE_ELEMENTS))
    export("nz_temperatures_csv", ob.series_for_export(nz), SERIES_ORDER)
    save("nz_date_coverage", ob.date_coverage(nz))
    save("nz_years_covered", ob.years_covered(ob.series_for_export(nz), "NZ"))
    ch = save("china_snow", ob.country_extract(typed, enriched, "CH", SNOW_ELEMENTS))
    snow = ob.series_for_export(ch)
    export("china_snow_csv", snow, SERIES_ORDER)
    save("china_snow_element_counts", ob.element_counts(snow))
    save("china_snow_date_coverage", ob.date_coverage(ch))
    save("china_snow_years_covered", ob.years_covered(snow, "CH"))

    rainfall = save("country_year_rainfall", ob.mean_by_country_year(typed, enriched))
    export(
        "country_year_rainfall_csv",
        rainfall,
        [F.col("mean_value").desc_nulls_last(), F.col("country_code").asc_nulls_first(), F.col("year").asc_nulls_first()],
    )

    report = None
    for name, path in saved:
        reader = spark.read.text(path) if name.endswith("_csv") else spark.read.parquet(path)
        row = reader.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("output"), F.lit(path).alias("path"), "row_count"
        )
        report = row if report is None else report.unionByName(row)
    return report


def main(argv: list[str]) -> None:
    """Command-line entry: archive folder, then an optional output folder."""
    from climetric.session import build_session

    spark = build_session("climetric-full-analysis")
    folder = argv[1]
    out_dir = argv[2] if len(argv) > 2 else None
    full_analysis_run(spark, folder, out_dir).show(100, truncate=False)


if __name__ == "__main__":
    main(sys.argv)
