"""Sliding-window computations and masks over the slots of a grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    try_divide,
    when,
    zeroifnull,
)

from stationqc.functions.masks import (
    NEAR_ZERO,
    NOISE_LIMIT,
    PEAK_LIMIT,
    diff_from_previous,
    flag_extreme,
    follows_peak,
    is_above_tolerance,
    has_low_stddev,
    passes_step_check,
)
from stationqc.operators.blocks import (
    BLOCK_KEYS,
    block_window,
    with_block_overlap,
    drop_block_overlap,
)


def difference(grid: DataFrame, channel: str) -> DataFrame:
    """Add ``difference``, the channel's value minus its value in the previous slot."""
    diff = diff_from_previous(col(channel), block_window())
    return drop_block_overlap(
        with_block_overlap(grid, before=1).withColumn("difference", diff)
    )


def mask_rows(df: DataFrame, keep: Column, channels: Sequence[str]) -> DataFrame:
    """Set all ``channels`` to null in rows where ``keep`` is false or null."""
    flagged = df.withColumn("_keep", keep)
    return flagged.withColumns(
        {name: when(col("_keep"), col(name)) for name in channels}
    ).drop("_keep")


def mask_noisy(
    df: DataFrame, stddev_col: str, channels: Sequence[str], limit: float = NOISE_LIMIT
) -> DataFrame:
    """Mask ``channels`` unless the logger-reported standard deviation for the slot is below ``limit``."""
    return mask_rows(df, has_low_stddev(col(stddev_col), limit), channels)


def mask_near_zero(
    df: DataFrame, check_col: str, channels: Sequence[str], tolerance: float = NEAR_ZERO
) -> DataFrame:
    """Mask ``channels`` unless ``check_col`` is above ``tolerance``."""
    return mask_rows(df, is_above_tolerance(col(check_col), tolerance), channels)


def mask_steps(
    grid: DataFrame, check_col: str, limit: float, channels: Sequence[str] | None = None
) -> DataFrame:
    """Mask ``channels`` (default: ``check_col``) unless ``check_col`` changed by less than ``limit`` in one slot."""
    is_valid = passes_step_check(col(check_col), limit, block_window())
    return drop_block_overlap(
        mask_rows(with_block_overlap(grid, before=1), is_valid, channels or [check_col])
    )


def mask_after_peak(
    grid: DataFrame, channel: str, limit: float = PEAK_LIMIT, slots: int = 6
) -> DataFrame:
    """Mask each value whose magnitude exceeds ``limit``, along with the next ``slots - 1`` slots."""
    in_peak_window = follows_peak(
        flag_extreme(col(channel), limit), slots, block_window()
    )
    return drop_block_overlap(
        mask_rows(
            with_block_overlap(grid, before=slots - 1), ~in_peak_window, [channel]
        )
    )


def rolling_mean(
    grid: DataFrame, channel: str, slots: int = 288, min_periods: int | None = None
) -> DataFrame:
    """Add ``valid_slots`` and ``rolling_mean`` over each slot and the preceding ``slots - 1`` slots.

    The mean is null with fewer than ``min_periods`` non-null values, which defaults to the window size.

    A sliding frame would recompute the sum for every window. Instead the series is split into
    window-sized chunks, so each window is a suffix of one chunk plus a prefix of the next. Nothing
    is subtracted, so one huge value cannot cause precision loss in later windows.
    """
    chunk_window = Window.partitionBy(*BLOCK_KEYS, "_chunk")
    prefix_window = chunk_window.orderBy("slot").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = chunk_window.orderBy(desc("slot")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunked = with_block_overlap(grid, before=slots).withColumn(
        "_chunk", expr(f"(slot - first_slot) DIV {slots}")
    )
    partial_sums = chunked.withColumns(
        {
            "_head_sum": F.sum(channel).over(prefix_window),
            "_head_count": count(channel).over(prefix_window),
            "_tail_sum": F.sum(channel).over(suffix_window),
            "_tail_count": count(channel).over(suffix_window),
        }
    )

    def combine_partials(measure: str) -> Column:
        return zeroifnull(f"_head_{measure}") + zeroifnull(
            lag(f"_tail_{measure}", slots).over(block_window())
        )

    totals = drop_block_overlap(
        partial_sums.withColumns(
            {"valid_slots": combine_partials("count"), "_sum": combine_partials("sum")}
        )
    )
    has_min_periods = col("valid_slots") >= (
        slots if min_periods is None else min_periods
    )
    mean = when(has_min_periods, try_divide("_sum", "valid_slots"))
    return totals.select(*grid.columns, "valid_slots", mean.alias("rolling_mean"))
