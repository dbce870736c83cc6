"""Gap-filled and smoothed series at full time resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stationqc.channels import AIR, DIRECTION_CHANNELS, LINEAR_CHANNELS
from stationqc.functions.masks import count_non_null
from stationqc.operators.gaps import (
    SHORT_GAP_SLOTS,
    fill_gaps,
    fill_gaps_circular,
    interpolate,
)
from stationqc.operators.grid import stored_grid
from stationqc.operators.windows import rolling_mean

TWO_DAY_SLOTS = 288


def interpolated_channels(
    records: DataFrame, channels: Sequence[str] = LINEAR_CHANNELS
) -> DataFrame:
    """Return the ten-minute grid with gaps of any length interpolated."""
    return interpolate(stored_grid(records, channels), channels).select(
        "station", "ts", *channels
    )


def short_gaps_filled(
    records: DataFrame,
    channels: Sequence[str] = LINEAR_CHANNELS,
    max_gap: int = SHORT_GAP_SLOTS,
) -> DataFrame:
    """Interpolate gaps of up to ``max_gap`` slots in the ten-minute grid; ``filled`` counts imputed values per row."""
    non_null_count = count_non_null(channels)
    filled = fill_gaps(
        stored_grid(records, channels).withColumn("given", non_null_count),
        channels,
        max_gap,
    )
    return filled.select(
        "station", "ts", *channels, (non_null_count - col("given")).alias("filled")
    )


def fill_direction_gaps(
    records: DataFrame,
    directions: Sequence[str] = DIRECTION_CHANNELS,
    max_gap: int = SHORT_GAP_SLOTS,
    wrap: bool = False,
) -> DataFrame:
    """Fill short gaps in ten-minute wind directions by interpolating along the shortest arc."""
    filled = fill_gaps_circular(
        stored_grid(records, directions), directions, max_gap, wrap
    )
    return filled.select("station", "ts", *directions)


def two_day_rolling_mean(records: DataFrame, channel: str = AIR) -> DataFrame:
    """Compute trailing two-day means after filling short gaps.

    ``mean_2d`` requires a value in every slot; ``partial_mean`` requires at least one.
    """
    filled = fill_gaps(stored_grid(records, [channel]), [channel])
    smoothed = rolling_mean(filled, channel, TWO_DAY_SLOTS, min_periods=1)
    mean = col("rolling_mean")
    full_window_mean = when(col("valid_slots") == TWO_DAY_SLOTS, mean)
    return smoothed.select(
        "station",
        "ts",
        "valid_slots",
        full_window_mean.alias("mean_2d"),
        mean.alias("partial_mean"),
    )
