"""Daily, per-event and seasonal snowpack aggregates, and validation against field observations.

The window functions here run over one row per station and day, so partition size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from stationqc.functions.masks import null_to_false
from stationqc.functions.times import HOUR, calendar_date, water_year
from stationqc.operators.joins import asof_join
from stationqc.operators.runs import day_runs

_DEPTH_TOLERANCE_M = 1e-9


def daily_snow_depth(depths: DataFrame) -> DataFrame:
    """Aggregate the ten-minute output of :func:`stationqc.plans.snow.snow_depth` by station and day."""
    return depths.groupBy("station", calendar_date("ts").alias("day")).agg(
        count("snow_depth").alias("valid_slots"),
        F.min("snow_depth").alias("min_depth"),
        avg("snow_depth").alias("mean_depth"),
        F.max("snow_depth").alias("max_depth"),
        avg("snow_depth_filtered").alias("mean_filtered"),
        count("no_snow").alias("snow_free_slots"),
    )


def season_summary(
    daily_depths: DataFrame, depth_threshold_m: float = 0.05
) -> DataFrame:
    """Compute peak depth, snow day count and longest continuous snow cover per station and water year.

    ``daily_depths`` is the output of :func:`daily_snow_depth`.
    """
    depth = col("mean_filtered")
    day = col("day")
    has_snow = col("snowy")
    season_window = Window.partitionBy("station", "water_year")
    running_window = season_window.orderBy("day")
    flagged = daily_depths.withColumns(
        {
            "water_year": water_year("day"),
            "snowy": null_to_false(depth > depth_threshold_m),
        }
    )
    day_after_snow_free = date_add(F.max(when(~has_snow, day)).over(running_window), 1)
    with_cover_start = flagged.withColumns(
        {
            "peak": F.max(depth).over(season_window),
            "covered_since": coalesce(
                day_after_snow_free, F.min(day).over(running_window)
            ),
        }
    )
    longest_then_earliest = when(has_snow, struct(datediff("covered_since", day), day))
    return with_cover_start.groupBy("station", "water_year").agg(
        F.max(depth).alias("peak_depth"),
        F.min(when(col("peak") - depth <= _DEPTH_TOLERANCE_M, day)).alias("peak_day"),
        count_if(has_snow).alias("snow_days"),
        min_by("covered_since", longest_then_earliest).alias("cover_start"),
        min_by(day, longest_then_earliest).alias("cover_end"),
    )


def snowfall_events(
    daily_depths: DataFrame, gain_threshold_m: float = 0.02
) -> DataFrame:
    """Find runs of consecutive days in :func:`daily_snow_depth` whose depth gain exceeds ``gain_threshold_m``."""
    depth = col("mean_filtered")
    gains = daily_depths.withColumn(
        "gain_m", depth - lag(depth).over(Window.partitionBy("station").orderBy("day"))
    )
    snowfall_days = gains.filter(col("gain_m") > gain_threshold_m).withColumns(
        {"max_rise_m": col("gain_m"), "latest": struct("day", depth)}
    )
    events = day_runs(
        snowfall_days,
        ["station"],
        {"gain_m": F.sum, "max_rise_m": F.max, "latest": F.max},
    )
    return events.selectExpr(
        "station",
        "first_day",
        "last_day",
        "n_days",
        "gain_m",
        "max_rise_m",
        "latest.mean_filtered AS end_depth",
    )


def depth_validation(
    depths: DataFrame, observations: DataFrame, tolerance: timedelta = HOUR
) -> DataFrame:
    """As-of join each observed depth to the latest derived ``snow_depth`` at most ``tolerance`` before it."""
    observed = observations.filter("observed_at IS NOT NULL AND depth_m IS NOT NULL")
    observed = observed.select("obs_id", "station", "observed_at", "depth_m").distinct()
    derived = depths.filter("snow_depth IS NOT NULL").select(
        "station", "ts", "snow_depth"
    )
    return asof_join(observed, derived, "observed_at", tolerance).selectExpr(
        *observed.columns,
        "ts AS slot_ts",
        "snow_depth",
        "snow_depth - depth_m AS error_m",
    )


def score_warmth_thresholds(
    mean_temperatures: DataFrame,
    observations: DataFrame,
    candidates: Sequence[int] = range(21),
) -> DataFrame:
    """Count the field observations that each candidate snow-free temperature threshold misclassifies.

    ``mean_temperatures`` is the output of :func:`stationqc.plans.snow.two_week_mean_temperature`. For each rule
    kind, ``best`` flags the candidate with the fewest errors, with ties going to the lowest threshold.
    """
    observed = observations.filter("snow_present IS NOT NULL")
    observed = observed.select(
        "obs_id", "station", calendar_date("observed_at").alias("day"), "snow_present"
    ).distinct()
    period_days = explode(sequence(date_sub("period_end", 13), "period_end"))
    labeled = observed.join(
        mean_temperatures.filter("mean_c IS NOT NULL").withColumn("day", period_days),
        ["station", "day"],
    )
    predicted_snow_free = col("mean_c") > col("candidate")
    snow_present = col("snow_present")
    scores = (
        labeled.withColumn("candidate", explode(lit(list(candidates))))
        .groupBy("kind", "candidate")
        .agg(
            count("*").alias("observations"),
            count_if(predicted_snow_free & snow_present).alias("snow_hidden"),
            count_if(~predicted_snow_free & ~snow_present).alias("bare_missed"),
        )
    )
    by_errors = Window.partitionBy("kind").orderBy(
        col("snow_hidden") + col("bare_missed"), "candidate"
    )
    return scores.withColumn("best", row_number().over(by_errors) == 1)
