"""Snow depth from a down-facing ultrasonic sensor mounted on the mast.

The steps are: correct the distance for air temperature, screen it, find the distance to bare ground,
subtract, interpolate gaps, and mask snow-free periods. ``grid`` is a ten-minute grid
of :data:`stationqc.channels.SNOW_CHANNELS`, and ``screened`` is the result of :func:`screen_distance`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofyear, expr, min_by, struct, when

from stationqc.channels import (
    AIR,
    SNOW_DISTANCE,
    SNOW_DISTANCE_STD,
    INFRARED,
    SNOW_CHANNELS,
    require_columns,
)
from stationqc.functions.masks import (
    NEAR_ZERO,
    NOISE_LIMIT,
    null_to_false,
    is_above_tolerance,
    has_low_stddev,
    passes_step_check,
    mask_range,
)
from stationqc.functions.physics import sound_speed_ratio
from stationqc.functions.times import in_season, water_year
from stationqc.operators.blocks import (
    block_window,
    materialize_blocks,
    with_block_overlap,
    drop_block_overlap,
)
from stationqc.operators.gaps import fill_gaps_measured_on, interpolate
from stationqc.operators.grid import GRID_COLUMNS
from stationqc.operators.resample import (
    STATION,
    multiweek_mean,
    slots_of_days,
    upsample_periods,
    weekly_median,
)
from stationqc.operators.rules import WARM_AIR, with_warmth_rule
from stationqc.operators.spans import join_spans
from stationqc.operators.windows import mask_rows
from stationqc.session import run_concurrently
from stationqc.sources.scratch import materialize

DEPTH_COLUMNS = ("snow_depth", "snow_depth_filtered")


@dataclass(frozen=True)
class SnowLimits:
    """Thresholds for the snow-depth pipeline. Comparisons on measured values are strict."""

    step_m: float = 0.15
    noise_m: float = NOISE_LIMIT
    near_zero_m: float = NEAR_ZERO
    max_gap_slots: int = 432
    infrared_floor_c: float = -20.0
    snow_free_after_day: int = 182
    snow_free_through_day: int = 259


def correct_distance(grid: DataFrame) -> DataFrame:
    """Add ``sonic_factor``, interpolated where the temperature is missing, and the corrected ``distance_m``."""
    factors = interpolate(
        grid.withColumn("sonic_factor", sound_speed_ratio(col(AIR))), ["sonic_factor"]
    )
    return factors.withColumn("distance_m", col(SNOW_DISTANCE) * col("sonic_factor"))


def screen_distance(grid: DataFrame, limits: SnowLimits = SnowLimits()) -> DataFrame:
    """Correct the distance, then mask it and both temperatures where ``status`` reports a failed check.

    Jumps indicate spurious echoes, a high standard deviation within the slot indicates blowing snow,
    and a near-zero distance indicates a lost echo.
    """
    distance = col("distance_m")
    status = (
        when(distance.isNull(), "missing")
        .when(~passes_step_check(distance, limits.step_m, block_window()), "step")
        .when(~has_low_stddev(col(SNOW_DISTANCE_STD), limits.noise_m), "noisy")
        .when(~is_above_tolerance(distance, limits.near_zero_m), "near_zero")
        .otherwise("kept")
    )
    checked = drop_block_overlap(
        correct_distance(with_block_overlap(grid, before=1)).withColumn(
            "status", status
        )
    )
    return mask_rows(checked, col("status") == "kept", ["distance_m", AIR, INFRARED])


def materialize_screened_distance(
    grid: DataFrame, limits: SnowLimits = SnowLimits()
) -> DataFrame:
    """Materialize the result of :func:`screen_distance`, since each downstream step reads it several times."""
    require_columns(grid, SNOW_CHANNELS, "ten-minute grid")
    return materialize_blocks(
        screen_distance(grid, limits).select(
            *GRID_COLUMNS, "distance_m", AIR, INFRARED
        ),
        "distance",
    )


def ground_level(screened: DataFrame) -> DataFrame:
    """Return the distance to bare ground (the largest weekly median) and its week, per station and water year."""
    largest_then_earliest = when(
        col("median").isNotNull(), struct(-col("median"), "week_end")
    )
    return (
        weekly_median(screened, "distance_m")
        .groupBy("station", "water_year")
        .agg(
            count("median").alias("n_weeks"),
            F.max("median").alias("ground_m"),
            min_by("week_end", largest_then_earliest).alias("ground_week"),
        )
    )


def depth_from_ground(screened: DataFrame, ground_levels: DataFrame) -> DataFrame:
    """Add ``water_year`` and ``raw_depth``, that year's ground distance minus the slot's distance."""
    year_bounds = slots_of_days(
        expr("make_date(water_year - 1, 10, 1)"), expr("make_date(water_year, 9, 30)")
    )
    ground_spans = ground_levels.withColumns(year_bounds).select(
        "station", *year_bounds, "ground_m"
    )
    with_ground = join_spans(
        screened.withColumn("water_year", water_year("ts")), ground_spans
    )
    return with_ground.withColumn(
        "raw_depth", col("ground_m") - col("distance_m")
    ).drop("ground_m")


def unfiltered_depth(
    screened: DataFrame, limits: SnowLimits = SnowLimits()
) -> DataFrame:
    """Add ``raw_depth``, its gap length ``gap_slots``, and the gap-filled, positive ``snow_depth``.

    Non-positive depths are replaced by interpolation but do not count as gaps, so the gap limit does not apply.
    """
    depths = depth_from_ground(screened, ground_level(screened))
    positive_depths = depths.withColumn(
        "snow_depth", mask_range("raw_depth", above=0.0)
    )
    return fill_gaps_measured_on(
        positive_depths, "snow_depth", "raw_depth", limits.max_gap_slots
    )


def two_week_mean_temperature(
    screened: DataFrame, rules: DataFrame, limits: SnowLimits = SnowLimits()
) -> DataFrame:
    """Compute each station's two-week mean air or surface temperature, as selected by its warmth rule."""
    interpolated = interpolate(
        screened.withColumn(INFRARED, mask_range(INFRARED, limits.infrared_floor_c)),
        [INFRARED],
    )
    periods = with_warmth_rule(multiweek_mean(interpolated, [AIR, INFRARED]), rules)
    mean = when(col("kind") == WARM_AIR, col(AIR)).otherwise(col(INFRARED))
    return periods.select(
        "station", "period_end", "kind", "threshold", mean.alias("mean_c")
    )


def flag_snow_free(
    grid: DataFrame, mean_temperatures: DataFrame, limits: SnowLimits = SnowLimits()
) -> DataFrame:
    """Add ``in_season``, ``mean_c``, ``warm`` and ``no_snow`` (1 if either flag is set, otherwise null)."""
    flagged = upsample_periods(grid, mean_temperatures.drop("kind")).withColumns(
        {
            "in_season": in_season(
                "ts", limits.snow_free_after_day, limits.snow_free_through_day
            ),
            "warm": null_to_false(col("mean_c") > col("threshold")),
        }
    )
    return flagged.withColumn("no_snow", when(col("in_season") | col("warm"), 1)).drop(
        "threshold"
    )


def snow_depth(
    grid: DataFrame,
    rules: DataFrame,
    limits: SnowLimits = SnowLimits(),
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Compute ten-minute snow depth, plus a filtered version that is null (never zero) in snow-free slots.

    Pass ``keys=BLOCK_KEYS`` to retain the block column so the result can be resampled without a shuffle.
    """
    screened = materialize_screened_distance(grid, limits)
    depths, mean_temperatures = run_concurrently(
        grid.sparkSession,
        lambda: unfiltered_depth(screened, limits),
        lambda: materialize(
            two_week_mean_temperature(screened, rules, limits), "warmth"
        ),
    )
    return flag_snow_free(depths, mean_temperatures, limits).select(
        *keys,
        "ts",
        "distance_m",
        "water_year",
        dayofyear("ts").alias("day_of_year"),
        "snow_depth",
        "no_snow",
        when(col("no_snow").isNull(), col("snow_depth")).alias("snow_depth_filtered"),
    )
