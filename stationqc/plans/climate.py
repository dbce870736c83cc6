"""Weather and climate summaries per station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    day,
    expr,
    floor,
    hour,
    lit,
    max_by,
    month,
    pmod,
    sqrt,
    try_divide,
    var_pop,
    when,
    year,
)

from stationqc.channels import (
    AIR,
    DIRECTION_CHANNELS,
    HUMIDITY,
    LONGWAVE_IN,
    LONGWAVE_OUT,
    PRESSURE,
    SHORTWAVE_IN,
    SHORTWAVE_OUT,
    SOIL_MOISTURE,
    SOIL_TEMPERATURE,
    WIND_DIRECTION,
    WIND_SPEED,
)
from stationqc.functions.angles import circular_mean, mean_resultant_length
from stationqc.functions.physics import albedo
from stationqc.functions.times import calendar_date, month_start
from stationqc.operators.columns import drop_missing, melt
from stationqc.operators.runs import day_runs
from stationqc.plans.readings import range_checked_readings

WEATHER_CHANNELS = (AIR, HUMIDITY, WIND_SPEED, SHORTWAVE_IN)

WIND_SECTORS = 16
# Lower bounds, in m/s, of the wind speed classes above "calm".
SPEED_CLASS_EDGES = (0.5, 2.0, 5.0, 10.0)


def daily_summary(hourly: DataFrame) -> DataFrame:
    """Aggregate the hourly product into daily weather statistics per station, weighting all hours equally."""
    hour_with_depth = when(col("snow_depth_filtered").isNotNull(), col("ts"))
    return hourly.groupBy("station", calendar_date("ts").alias("day")).agg(
        count(AIR).alias("air_hours"),
        F.min(AIR).alias("air_min"),
        avg(AIR).alias("air_mean"),
        F.max(AIR).alias("air_max"),
        avg(HUMIDITY).alias("rh_mean"),
        avg(PRESSURE).alias("pressure_mean"),
        avg(WIND_SPEED).alias("wind_mean"),
        F.max(WIND_SPEED).alias("wind_max"),
        avg(SOIL_MOISTURE).alias("soil_moisture_mean"),
        max_by("snow_depth_filtered", hour_with_depth).alias("snow_depth_last"),
    )


def radiation_budget(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute daily net radiation and albedo from readings where all four components pass the range check."""
    components = [SHORTWAVE_IN, SHORTWAVE_OUT, LONGWAVE_IN, LONGWAVE_OUT]
    complete_readings = drop_missing(
        range_checked_readings(records, dictionary, components), components
    )
    daily_stats = complete_readings.groupBy(
        "station", calendar_date("ts").alias("day")
    ).agg(
        count("*").alias("readings"),
        avg(col(SHORTWAVE_IN) - col(SHORTWAVE_OUT)).alias("net_shortwave"),
        avg(col(LONGWAVE_IN) - col(LONGWAVE_OUT)).alias("net_longwave"),
        albedo(col(SHORTWAVE_IN), col(SHORTWAVE_OUT)).alias("albedo"),
    )
    net_radiation = (col("net_shortwave") + col("net_longwave")).alias("net_radiation")
    return daily_stats.select(
        "station",
        "day",
        "readings",
        "net_shortwave",
        "net_longwave",
        net_radiation,
        "albedo",
    )


def prevailing_wind(
    records: DataFrame,
    dictionary: DataFrame,
    directions: Sequence[str] = DIRECTION_CHANNELS,
) -> DataFrame:
    """Compute the mean wind direction, in [0, 360), and its steadiness per station, month and direction channel."""
    readings = range_checked_readings(records, dictionary, directions).withColumn(
        "month_start", month_start("ts")
    )
    return (
        melt(readings, ["station", "month_start"], directions)
        .filter("value IS NOT NULL")
        .groupBy("station", "month_start", "channel")
        .agg(
            count("*").alias("readings"),
            circular_mean("value", wrap=True).alias("direction_deg"),
            mean_resultant_length("value").alias("steadiness"),
        )
    )


def wind_rose(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count each station's readings by speed class and compass sector; sector 0 is north and -1 is calm."""
    wind_channels = [WIND_SPEED, WIND_DIRECTION]
    sector_width = 360 / WIND_SECTORS
    speed = col(WIND_SPEED)
    speed_class = sum((speed >= edge).cast("int") for edge in SPEED_CLASS_EDGES)
    compass_sector = (
        floor((pmod(col(WIND_DIRECTION), lit(360.0)) + sector_width / 2) / sector_width)
        % WIND_SECTORS
    )
    sector = when(speed < SPEED_CLASS_EDGES[0], -1).otherwise(
        compass_sector.cast("int")
    )
    counts = (
        drop_missing(
            range_checked_readings(records, dictionary, wind_channels), wind_channels
        )
        .groupBy("station", sector.alias("sector"), speed_class.alias("speed_class"))
        .agg(count("*").alias("readings"))
    )
    return counts.withColumn(
        "share", col("readings") / F.sum("readings").over(Window.partitionBy("station"))
    )


def diurnal_climatology(
    records: DataFrame,
    dictionary: DataFrame,
    channels: Sequence[str] = WEATHER_CHANNELS,
) -> DataFrame:
    """Compute each station's mean and standard deviation by month of year and hour of day, across all years.

    Each calendar month is pre-aggregated, counting distinct days with a bitmask, so no task holds per-date state.
    """
    keys = ["station", "channel", "month_of_year", "hour_of_day"]
    date_parts = {
        "year": year("ts"),
        "month_of_year": month("ts"),
        "day": day("ts"),
        "hour_of_day": hour("ts"),
    }
    readings = range_checked_readings(records, dictionary, channels).withColumns(
        date_parts
    )
    monthly_stats = (
        melt(readings, ["station", *date_parts], channels)
        .filter("value IS NOT NULL")
        .groupBy(*keys, "year")
        .agg(
            count("*").alias("n"),
            expr("bit_count(bit_or(shiftleft(1L, day)))").alias("n_days"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
    )
    n = col("n")
    mean = col("mean")
    window = Window.partitionBy(*keys)
    pooled = monthly_stats.withColumn(
        "pooled_mean", F.sum(n * mean).over(window) / F.sum(n).over(window)
    )
    deviation = mean - col("pooled_mean")
    between_year_sum_sq = when(F.min(mean) == F.max(mean), 0.0).otherwise(
        F.sum(n * deviation * deviation)
    )
    return pooled.groupBy(*keys).agg(
        F.sum(n).alias("readings"),
        F.sum("n_days").alias("n_days"),
        F.max("pooled_mean").alias("mean_value"),
        sqrt(
            try_divide(F.sum(n * col("variance")) + between_year_sum_sq, F.sum(n) - 1)
        ).alias("std_value"),
    )


def soil_freeze_spells(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find runs of frozen and unfrozen days; a day is frozen if the topsoil stayed below 0 degrees Celsius."""
    daily_stats = (
        range_checked_readings(records, dictionary, [SOIL_TEMPERATURE, SOIL_MOISTURE])
        .groupBy("station", calendar_date("ts").alias("day"))
        .agg(
            (F.max(SOIL_TEMPERATURE) < 0).alias("frozen"),
            F.min(SOIL_TEMPERATURE).alias("min_soil_c"),
            F.sum(SOIL_MOISTURE).alias("moisture_sum"),
            count(SOIL_MOISTURE).alias("moisture_count"),
        )
        .filter("frozen IS NOT NULL")
    )
    measures = {"min_soil_c": F.min, "moisture_sum": F.sum, "moisture_count": F.sum}
    mean_moisture = try_divide("moisture_sum", "moisture_count").alias("mean_moisture")
    spells = day_runs(daily_stats, ["station", "frozen"], measures)
    return spells.select(
        "station",
        "first_day",
        "last_day",
        "frozen",
        "n_days",
        "min_soil_c",
        mean_moisture,
    )
