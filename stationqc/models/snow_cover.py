"""Classify snow cover versus bare ground from station readings, using field observations as labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dayofyear, expr, stddev_samp

from stationqc.channels import (
    AIR,
    INFRARED,
    LONGWAVE_OUT,
    SHORTWAVE_IN,
    SHORTWAVE_OUT,
    SOIL_MOISTURE,
    SOIL_TEMPERATURE,
)
from stationqc.functions.masks import mask_range
from stationqc.functions.physics import albedo
from stationqc.functions.times import calendar_date
from stationqc.models.classifier import is_held_out, train_and_score
from stationqc.plans.readings import latest_readings
from stationqc.sources.scratch import materialize

# Wide physical limits, intended only to keep logger error codes out of the daily aggregates.
_SURFACE_LIMITS = {
    SHORTWAVE_IN: (-20.0, 1500.0),
    SHORTWAVE_OUT: (-20.0, 1500.0),
    LONGWAVE_OUT: (100.0, 700.0),
    INFRARED: (-60.0, 80.0),
    AIR: (-60.0, 50.0),
    SOIL_TEMPERATURE: (-40.0, 60.0),
    SOIL_MOISTURE: (0.0, 1.0),
}


def _surface_features() -> dict[str, Column]:
    """Return the feature aggregates: snow has high albedo, is never above freezing and stabilizes soil temperature."""
    return {
        "albedo": albedo(col(SHORTWAVE_IN), col(SHORTWAVE_OUT)),
        "emitted_wm2": avg(LONGWAVE_OUT),
        "surface_c": avg(INFRARED),
        "surface_max_c": F.max(INFRARED),
        "air_c": avg(AIR),
        "soil_c": avg(SOIL_TEMPERATURE),
        "soil_std_c": stddev_samp(SOIL_TEMPERATURE),
        "soil_moisture": avg(SOIL_MOISTURE),
    }


def daily_surface(records: DataFrame) -> DataFrame:
    """Aggregate snow cover features per station and day, with ``hours_logged`` as a bitmask of clock hours."""
    readings = latest_readings(records, list(_SURFACE_LIMITS))
    masked = readings.withColumns(
        {name: mask_range(name, *limits) for name, limits in _SURFACE_LIMITS.items()}
    )
    # Cast to single precision to drop the last digits of the sums, which depend on row order.
    features = (
        agg_expr.cast("float").alias(name)
        for name, agg_expr in _surface_features().items()
    )
    hour_bitmask = expr("bit_or(shiftleft(1, hour(ts))) AS hours_logged")
    return masked.groupBy("station", calendar_date("ts").alias("day")).agg(
        hour_bitmask, *features
    )


def classify_snow_cover(
    records: DataFrame, observations: DataFrame, model_path: str
) -> DataFrame:
    """Train on daily features and score every observation made in an hour in which its station logged data."""
    labels = observations.select(
        "obs_id", "station", "observed_at", "snow_present"
    ).distinct()
    labels = labels.withColumns(
        {"day": calendar_date("observed_at"), "held_out": is_held_out("observed_at")}
    )
    daily = daily_surface(records).withColumn("day_of_year", dayofyear("day"))
    examples = labels.join(daily, ["station", "day"]).filter(
        "bit_get(hours_logged, hour(observed_at)) = 1"
    )
    features = [*_surface_features(), "day_of_year"]
    scored = train_and_score(
        materialize(examples, "snow-features"), features, "snow_present", model_path
    )
    return scored.select(
        "obs_id", "station", "held_out", "snow_present", "probability", "predicted"
    )
