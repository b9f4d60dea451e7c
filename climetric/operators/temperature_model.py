"""Usual temperatures as a function of place, height and season."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.operators.climate import located_stations
from climetric.operators.joins import join_dimension

FOLDS = 5
UNKNOWN_ELEVATION = -999.9

# What temperatures depend on.  Seasons are turned round south of the equator and grow with latitude.
NORTH = "sin(radians(latitude))"
SEASON = {"winter": "cos(radians(30 * month))", "spring": "sin(radians(30 * month))"}
HEIGHT_KNOWN = f"elevation IS NOT NULL AND elevation <> {UNKNOWN_ELEVATION}"
TERMS = {
    "height": f"CASE WHEN {HEIGHT_KNOWN} THEN elevation / 1000 ELSE 0.0 END",
    "height_unknown": f"CASE WHEN {HEIGHT_KNOWN} THEN 0.0 ELSE 1.0 END",
    "north": NORTH,
    "from_equator": f"abs({NORTH})",
    "from_equator_squared": f"pow({NORTH}, 2)",
    "towards_greenwich": "cos(radians(latitude)) * cos(radians(longitude))",
    "towards_east": "cos(radians(latitude)) * sin(radians(longitude))",
    **SEASON,
    **{f"{name}_by_hemisphere": f"sign(latitude) * {wave}" for name, wave in SEASON.items()},
    **{f"{name}_by_latitude": f"{NORTH} * {wave}" for name, wave in SEASON.items()},
}


def learn_temperatures(places: DataFrame) -> PipelineModel:
    """A model that predicts from latitude, longitude, elevation and month alone.

    ``places`` has these and ``observed``.  The slight penalty keeps a model of few stations sane.
    """
    terms = ", ".join(f"CAST({term} AS DOUBLE) AS {name}" for name, term in TERMS.items())
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {terms} FROM __THIS__"),
        VectorAssembler(inputCols=list(TERMS), outputCol="terms"),
        LinearRegression(featuresCol="terms", labelCol="observed", predictionCol="predicted", regParam=1.0, solver="normal"),
    ]).fit(places)


def normals_with_places(normals: DataFrame, stations: DataFrame) -> DataFrame:
    places = located_stations(stations).select("station_id", "latitude", "longitude", "elevation")
    observed = normals.filter(F.col("normal_tmax").isNotNull()).select("station_id", "month", F.col("normal_tmax").alias("observed"))
    return join_dimension(observed, places, "station_id", "inner")


def temperature_by_location(places: DataFrame) -> DataFrame:
    """Each station's normals beside what other stations say of its place.

    Stations are dealt into folds, and each fold is predicted by a model of the
    others.  With all stations in one fold there is nothing to learn from, and
    0 is predicted.  ``places`` is read several times, so pass a saved table.
    """
    fold = F.pmod(F.xxhash64("station_id"), F.lit(FOLDS))

    def predicted(number: int) -> DataFrame:
        others, own = places.filter(fold != number), places.filter(fold == number)
        answers = own.withColumn("predicted", F.lit(0.0)) if others.isEmpty() else learn_temperatures(others).transform(own)
        return answers.select("station_id", "month", "observed", "predicted")

    return reduce(DataFrame.unionByName, map(predicted, range(FOLDS)))
