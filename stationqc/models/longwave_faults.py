"""Detect faulty longwave readings with a classifier trained on manual review verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by

from stationqc.channels import (
    AIR,
    INFRARED,
    LONGWAVE_CHANNELS,
    LONGWAVE_IN,
    LONGWAVE_OUT,
    SHORTWAVE_IN,
)
from stationqc.functions.masks import mask_range
from stationqc.functions.physics import blackbody_emission
from stationqc.models.classifier import is_held_out, train_and_score
from stationqc.operators.columns import drop_missing
from stationqc.plans.readings import latest_readings
from stationqc.sources.scratch import materialize

_UPPER_AIR = "airtc_20ft_avg"
_INPUTS = (*LONGWAVE_CHANNELS, LONGWAVE_IN, SHORTWAVE_IN, INFRARED, AIR, _UPPER_AIR)
_TEMPERATURE_RANGE_C = (-60.0, 80.0)


def fault_features() -> dict[str, Column]:
    """Return the fault features, such as within-slot variability and radiation above what the temperatures imply."""
    value = col(LONGWAVE_OUT)
    air_temp = coalesce(
        *(mask_range(name, *_TEMPERATURE_RANGE_C) for name in (AIR, _UPPER_AIR))
    )
    return {
        "value": value,
        "deviation_in_slot": col("ldnco_std"),
        "range_in_slot": col("ldnco_max") - col("ldnco_min"),
        "distance_from_sample": F.abs(value - col("ldnco")),
        "excess_over_surface": value
        - blackbody_emission(mask_range(INFRARED, *_TEMPERATURE_RANGE_C)),
        "excess_over_air": value - blackbody_emission(air_temp),
        "excess_over_sky": value - col(LONGWAVE_IN),
        "sunshine": col(SHORTWAVE_IN),
    }


def classify_longwave_faults(
    records: DataFrame, verdicts: DataFrame, model_path: str
) -> DataFrame:
    """Score every longwave reading with a model trained on the latest verdict for each reviewed reading."""
    features = fault_features()
    readings = drop_missing(latest_readings(records, _INPUTS), [LONGWAVE_OUT])
    readings = readings.withColumns({**features, "held_out": is_held_out("ts")})
    labels = (
        verdicts.filter("is_faulty IS NOT NULL")
        .groupBy("ts", "station")
        .agg(max_by("is_faulty", "review_id").alias("is_faulty"))
    )
    base_cols = ["station", "ts", "held_out", "is_faulty"]
    examples = readings.join(labels, ["ts", "station"], "left").select(
        *base_cols, *features
    )
    scored = train_and_score(
        materialize(examples, "longwave-features"),
        list(features),
        "is_faulty",
        model_path,
    )
    return scored.select(*base_cols, "probability", "predicted")
