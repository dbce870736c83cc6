"""Cluster station-days into weather regimes by temperature, humidity, wind speed and shortwave radiation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from stationqc.channels import AIR, HUMIDITY, SHORTWAVE_IN, WIND_SPEED
from stationqc.functions.statistics import stable_mean
from stationqc.functions.times import calendar_date
from stationqc.plans.readings import range_checked_readings
from stationqc.sources.scratch import materialize

DAILY_FEATURES = {
    "air_c": AIR,
    "rh": HUMIDITY,
    "wind": WIND_SPEED,
    "shortwave": SHORTWAVE_IN,
}


def daily_weather(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the daily means of :data:`DAILY_FEATURES` for the station-days that have all of them."""
    readings = range_checked_readings(
        records, dictionary, list(DAILY_FEATURES.values())
    )
    means = (
        stable_mean(channel).alias(name) for name, channel in DAILY_FEATURES.items()
    )
    return (
        readings.groupBy("station", calendar_date("ts").alias("day"))
        .agg(*means)
        .dropna()
    )


def weather_regimes(
    daily: DataFrame, n_regimes: int = 6, n_init: int = 2, seed: int = 0
) -> DataFrame:
    """Add ``regime`` to :func:`daily_weather` output using k-means on standardized features; 0 is the coldest.

    Runs ``n_init`` initializations and keeps the model with the lowest sum of squared errors.
    """
    daily = materialize(daily, "daily-weather")
    if daily.select(*DAILY_FEATURES).distinct().limit(2).count() < 2:
        return daily.withColumn("regime", lit(0))
    vectors = VectorAssembler(
        inputCols=list(DAILY_FEATURES), outputCol="values"
    ).transform(daily)
    scaled = (
        StandardScaler(withMean=True, inputCol="values", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )
    models = (
        KMeans(k=n_regimes, seed=seed + i, maxIter=300, tol=1e-3).fit(scaled)
        for i in range(n_init)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centers = best_model.clusterCenters()
    coldest_first = sorted(
        range(len(centers)), key=lambda cluster: tuple(centers[cluster])
    )
    regime = (array_position(lit(coldest_first), col("prediction")) - 1).cast("int")
    return best_model.transform(scaled).select(*daily.columns, regime.alias("regime"))
