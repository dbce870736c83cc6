"""Sensor fault detection based on each station's own readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lag, lit, min_by, when

from stationqc.channels import LONGWAVE_OUT, PRESSURE, SNOW_CHANNELS
from stationqc.functions.angles import angle_difference
from stationqc.functions.masks import null_to_false
from stationqc.functions.statistics import root_mean_square
from stationqc.functions.times import (
    TEN_MINUTES,
    calendar_date,
    interval_literal,
    month_start,
)
from stationqc.operators.blocks import (
    block_window,
    with_block_overlap,
    drop_block_overlap,
)
from stationqc.operators.columns import drop_missing, melt
from stationqc.operators.grid import GRID_COLUMNS, regularize, stored_grid
from stationqc.operators.quantiles import exact_median
from stationqc.operators.rules import BLACKOUT
from stationqc.operators.runs import slot_runs, state_runs
from stationqc.plans.longwave import screen_longwave
from stationqc.plans.readings import latest_readings, range_checked_readings
from stationqc.plans.snow import screen_distance

# Quantities measured at two heights, mapped to their (10 ft, 20 ft) channels.
TOWER_PAIRS = {
    "airtc": ("airtc_10ft_avg", "airtc_20ft_avg"),
    "rh": ("rh_10ft", "rh_20ft"),
    "wsms": ("wsms_10ft_avg", "wsms_20ft_avg"),
    "winddir": ("winddir_10ft_sd1_wvt", "winddir_20ft_sd1_wvt"),
}
TOWER_CHANNELS = tuple(name for pair in TOWER_PAIRS.values() for name in pair)

_EQUAL_SCORE_RATIO = 1 - 1e-12


def stuck_runs(
    records: DataFrame, channels: Sequence[str] = TOWER_CHANNELS, min_slots: int = 18
) -> DataFrame:
    """Find runs where a channel is constant for at least ``min_slots`` slots (two or more)."""
    window = block_window()
    repeat_exprs = {
        name: when(col(name) == lag(name).over(window), col(name)) for name in channels
    }
    compared = drop_block_overlap(
        with_block_overlap(regularize(records, channels), before=1).withColumns(
            repeat_exprs
        )
    )
    repeats = melt(compared, GRID_COLUMNS, channels, "stuck_value").filter(
        "stuck_value IS NOT NULL"
    )
    # Repeats start one slot after the value first appears, so extend each run back by one slot.
    runs = slot_runs(
        repeats, ["station", "channel"], {"stuck_value": F.min}
    ).withColumns(
        {
            "first_ts": col("first_ts") - interval_literal(TEN_MINUTES),
            "slots": col("slots") + 1,
        }
    )
    long_runs = runs.filter(col("slots") >= min_slots)
    return long_runs.select(
        "station", "channel", "first_ts", "last_ts", "slots", "stuck_value"
    )


def low_pressure_episodes(records: DataFrame, threshold_kpa: float = 55.0) -> DataFrame:
    """Find runs of consecutive, implausibly low pressure readings. Missing readings do not end a run."""
    readings = drop_missing(
        latest_readings(records, [PRESSURE]), [PRESSURE]
    ).withColumns(
        {
            "low": col(PRESSURE) < threshold_kpa,
            "readings": lit(1),
            "min_kpa": col(PRESSURE),
        }
    )
    episodes = state_runs(
        readings, "low", {"readings": F.sum, "min_kpa": F.min}
    ).filter("low")
    return episodes.selectExpr(
        "station", "first_ts", "last_ts", "readings", "min_kpa", "is_last AS ongoing"
    )


def pressure_drop_onset(
    records: DataFrame, rules: DataFrame, min_drop_kpa: float = 10.0
) -> DataFrame:
    """Detect stations whose daily median pressure is best fit by one sustained drop, and return its onset day.

    The change point is the split of the days that maximizes the between-group sum of squares.
    ``has_rule`` indicates whether the station's pressure channel already has a blackout rule.
    """
    readings = latest_readings(records, [PRESSURE]).withColumn(
        "day", calendar_date("ts")
    )
    daily_medians = exact_median(readings, ["station", "day"], PRESSURE)
    station_window = Window.partitionBy("station")
    before_window = station_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = station_window.orderBy(desc("day"))
    splits = daily_medians.withColumns(
        {
            "before_kpa": avg("median").over(before_window),
            "after_kpa": avg("median").over(after_window),
            "weight": count("*").over(before_window) * count("*").over(after_window),
        }
    )
    drop = col("before_kpa") - col("after_kpa")
    scored = splits.withColumn("score", col("weight") * drop * drop).withColumn(
        "best", F.max("score").over(station_window)
    )
    onsets = (
        scored.filter(col("score") >= col("best") * _EQUAL_SCORE_RATIO)
        .groupBy("station")
        .agg(
            F.min("day").alias("onset_day"),
            min_by("before_kpa", "day").alias("before_kpa"),
            min_by("after_kpa", "day").alias("after_kpa"),
        )
        .filter(drop > min_drop_kpa)
    )
    blackouts = rules.filter((col("kind") == BLACKOUT) & (col("channel") == PRESSURE))
    blackouts = blackouts.select("station", lit(True).alias("has_rule")).distinct()
    return onsets.join(blackouts, "station", "left").withColumn(
        "has_rule", null_to_false(col("has_rule"))
    )


def tower_level_consistency(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Summarize the differences between the upper and lower sensors per station, day and quantity."""
    differences = {
        quantity: col(upper) - col(lower)
        for quantity, (lower, upper) in TOWER_PAIRS.items()
    }
    lower_vane, upper_vane = TOWER_PAIRS["winddir"]
    differences["winddir"] = angle_difference(col(upper_vane), col(lower_vane))
    readings = range_checked_readings(records, dictionary, TOWER_CHANNELS)
    melted = melt(
        readings.withColumns({**differences, "day": calendar_date("ts")}),
        ["station", "day"],
        list(differences),
    )
    return (
        melted.filter("value IS NOT NULL")
        .groupBy("station", "day", col("channel").alias("quantity"))
        .agg(
            count("*").alias("pairs"),
            avg("value").alias("mean_diff"),
            root_mean_square(col("value")).alias("rms_diff"),
            F.max(F.abs("value")).alias("max_abs_diff"),
        )
    )


def filter_attrition(records: DataFrame) -> DataFrame:
    """Compute the count and share of slots masked by each distance and longwave check, per station and month."""
    grid = stored_grid(records, [*SNOW_CHANNELS, LONGWAVE_OUT])
    screened = screen_longwave(
        screen_distance(grid).withColumnRenamed("status", "distance")
    )
    statuses = screened.withColumns(
        {"longwave": col("status"), "month_start": month_start("ts")}
    )
    counts = (
        melt(statuses, ["station", "month_start"], ["distance", "longwave"], "status")
        .groupBy("station", "month_start", col("channel").alias("series"), "status")
        .agg(count("*").alias("slots"))
    )
    month_window = Window.partitionBy("station", "month_start", "series")
    return counts.withColumn("share", col("slots") / F.sum("slots").over(month_window))
