"""Regions of similar climate, learned from the stations' normals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.operators.joins import attach_scalar

FEATURES = ("mean_tmax", "mean_tmin", "mean_prcp", "tmax_range")
# Features are rounded to this many decimals, so stations with equal normals have equal features.
DECIMALS = 9
# Grouping ends once no centre moves by more than this share of the smallest gap between two centres.
# A station that was nearest to its centre is then at most 1% farther from it than from another.
SETTLED = 1 / 500


def climate_features(normals: DataFrame) -> DataFrame:
    """Scaled mean temperatures, precipitation and yearly range of the stations with all normals of all months."""
    full = normals.dropna(subset=["normal_tmax", "normal_tmin", "normal_prcp"]).groupBy("station_id").agg(
        F.avg("normal_tmax").alias("mean_tmax"),
        F.avg("normal_tmin").alias("mean_tmin"),
        F.avg("normal_prcp").alias("mean_prcp"),
        (F.max("normal_tmax") - F.min("normal_tmax")).alias("tmax_range"),
        F.count("*").alias("months"),
    ).filter("months = 12")
    spread = full.agg(
        *[F.avg(f).alias(f"{f}_usual") for f in FEATURES], *[F.stddev_pop(f).alias(f"{f}_spread") for f in FEATURES]
    )

    def scaled(feature: str) -> Column:
        deviation = F.when(F.col(f"{feature}_spread") > 10.0**-DECIMALS, F.col(f"{feature}_spread"))
        return F.coalesce(F.round((F.col(feature) - F.col(f"{feature}_usual")) / deviation, DECIMALS), F.lit(0.0))

    return attach_scalar(full, spread).select("station_id", *[scaled(f).alias(f) for f in FEATURES])


def distance_to(centre) -> Column:
    return F.sqrt(sum((F.pow(F.col(f) - F.lit(float(at)), F.lit(2.0)) for f, at in zip(FEATURES, centre)), F.lit(0.0)))


def nearest_of(centres) -> Column:
    """Distance and number of the nearest centre, the first of equally near ones."""
    return F.array_min(F.array(*[
        F.struct(distance_to(c).alias("distance"), F.lit(i).alias("region")) for i, c in enumerate(centres)
    ]))


def regroup(features: DataFrame, centres, regions: int) -> list[tuple]:
    """The means of the stations nearest to each centre.

    A centre without stations is dropped.  While there are fewer than
    ``regions``, the station farthest from its centre becomes one.
    """
    groups = features.withColumn("nearest", nearest_of(centres)).groupBy("nearest.region").agg(
        *[F.avg(f).alias(f) for f in FEATURES], F.max(F.struct("nearest.distance", *FEATURES)).alias("farthest")
    ).orderBy("region").collect()
    means = [tuple(g[f] for f in FEATURES) for g in groups]
    distance, *farthest = max(g["farthest"] for g in groups)
    if len(means) < regions and distance > 10.0**-DECIMALS / 10:
        means.append(tuple(farthest))
    return means


def climate_regions(features: DataFrame, regions: int = 5) -> DataFrame:
    """Each station's region and its distance from the region's centre, by k-means.

    ``features`` is read once per step, so pass a saved table.  The first
    centres are quantiles, so a rerun finds the same regions.  Only the centres
    come to the driver.  With fewer different stations than ``regions``, each
    kind is a region of its own.
    """
    shares = [(i + 0.5) / regions for i in range(regions)]
    quantiles = features.agg(*[F.percentile_approx(f, shares).alias(f) for f in FEATURES]).first()
    if quantiles[0] is None:
        return features.select("station_id", F.lit(0).alias("region"), F.lit(0.0).alias("centre_distance"))
    centres = list(zip(*quantiles))
    means = regroup(features, centres, regions)
    while not settled(centres, means):
        centres, means = means, regroup(features, means, regions)
    region = nearest_of(centres)["region"]
    distances = F.array(*[distance_to(m) for m in means])
    return features.withColumn("region", region).select(
        "station_id", "region", F.get(distances, F.col("region")).alias("centre_distance")
    )


def settled(centres, means) -> bool:
    """Whether every centre kept its stations and hardly moved."""
    if len(centres) != len(means):
        return False
    gaps = [math.dist(a, b) for i, a in enumerate(means) for b in means[:i]]
    return max(map(math.dist, centres, means)) <= SETTLED * min(gaps, default=math.inf)
