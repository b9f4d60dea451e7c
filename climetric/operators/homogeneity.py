"""Jumps in temperature records, as a moved or replaced sensor leaves them.

A station is compared with the others of its cell, so weather that they share
cancels out and what changes at the station alone stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetric.operators.climate import monthly_anomalies, stations_in_cells
from climetric.operators.joins import join_dimension

LEAST_MONTHS = 12
LEAST_STRENGTH = 12.0
EQUAL_VALUES = 1e-6
EQUAL_STRENGTHS = 1e-9

PERIOD_SCHEMA = (
    "station_id string, element string, first_month date, last_month date, "
    "months long, mean_difference double, strength double"
)


def neighbour_differences(typed_with_source: DataFrame, stations: DataFrame) -> DataFrame:
    """Each station's monthly temperature anomalies minus the mean of the other stations of its cell.

    Months in which no other station of the cell reports the element are left out.
    """
    anomalies = monthly_anomalies(typed_with_source, ("TMAX", "TMIN"))
    placed = join_dimension(anomalies, stations_in_cells(stations), "station_id", "inner")
    cell = Window.partitionBy("element", "year", "month", "row", "column")
    others = F.nullif(F.count("*").over(cell) - 1, F.lit(0))
    difference = F.col("anomaly") - (F.sum("anomaly").over(cell) - F.col("anomaly")) / others
    return placed.select(
        "station_id", "element", F.make_date("year", "month", F.lit(1)).alias("month"), difference.alias("difference")
    ).filter(F.col("difference").isNotNull())


def strongest_split(series: np.ndarray) -> tuple[int, float | None]:
    """Length of the earlier part and strength of the split that sets the parts' means furthest apart.

    Of equally strong splits the earliest counts.  A series too short to split has no strength.
    """
    n = len(series)
    if n < 2 * LEAST_MONTHS:
        return 0, None
    if np.ptp(series) <= EQUAL_VALUES:
        return LEAST_MONTHS, 0.0
    sums = np.cumsum((series - series.mean()) / series.std())
    earlier = np.arange(LEAST_MONTHS, n - LEAST_MONTHS + 1)
    before = sums[earlier - 1]
    strengths = before**2 / earlier + (sums[-1] - before) ** 2 / (n - earlier)
    first = int(np.argmax(strengths >= strengths.max() - EQUAL_STRENGTHS))
    return int(earlier[first]), float(strengths[first])


def periods_of(series: pd.DataFrame) -> pd.DataFrame:
    """One station and element's periods without a jump."""
    series = series.sort_values("month")
    months, differences = series["month"].to_numpy(), series["difference"].to_numpy()
    periods, open_parts = [], [(0, len(series))]
    while open_parts:
        start, end = open_parts.pop()
        part = differences[start:end]
        earlier, strength = strongest_split(part)
        if strength is not None and strength > LEAST_STRENGTH:
            open_parts += [(start, start + earlier), (start + earlier, end)]
        else:
            periods.append((months[start], months[end - 1], end - start, part.mean(), strength))
    found = pd.DataFrame(periods, columns=["first_month", "last_month", "months", "mean_difference", "strength"])
    found.insert(0, "station_id", series["station_id"].iloc[0])
    found.insert(1, "element", series["element"].iloc[0])
    return found


def station_homogeneous_periods(typed_with_source: DataFrame, stations: DataFrame) -> DataFrame:
    """Every station's temperature record, divided where it jumps against its neighbours.

    A cut can open further ones on either side, which no single plan of
    built-in functions expresses.  Each group is one station and element's
    months, at most as many as the archive is long.
    """
    differences = neighbour_differences(typed_with_source, stations)
    return differences.groupBy("station_id", "element").applyInPandas(periods_of, PERIOD_SCHEMA)
