"""Quality checks for the down-facing longwave sensor, which intermittently reports bursts of spuriously high values.

Three checks use individual slots and their predecessors: range, step and after-peak. During a station's
faulty period, despiking adds a fourth: an upper envelope around the smoothed daily median.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lag,
    least,
    lit,
    nvl2,
    sequence,
    when,
    zeroifnull,
)

from stationqc.channels import LONGWAVE_OUT
from stationqc.functions.masks import (
    PEAK_LIMIT,
    flag_extreme,
    follows_peak,
    null_to_false,
    passes_step_check,
    mask_above_envelope,
    mask_range,
)
from stationqc.functions.times import DAY, TEN_MINUTES, calendar_date, interval_offset
from stationqc.operators.blocks import (
    BLOCK_KEYS,
    block_of,
    block_window,
    materialize_blocks,
    with_block_overlap,
    with_slot_and_block,
    drop_block_overlap,
)
from stationqc.operators.grid import regularize
from stationqc.operators.resample import resample_median_std, upsample_days
from stationqc.operators.rules import filter_to_despike_period

DAY_SLOTS = DAY // TEN_MINUTES


@dataclass(frozen=True)
class LongwaveLimits:
    """Thresholds for the longwave checks. Comparisons are strict, and radiation is in W/m2.

    The envelope baseline requires a daily median in at least ``min_periods`` of its 288 slots.
    """

    magnitude: float = 600.0
    step: float = 20.0
    peak: float = PEAK_LIMIT
    slots_after_peak: int = 5
    envelope_width: float = 2.0
    min_periods: int = 2 * DAY_SLOTS


def screen_longwave(
    grid: DataFrame, limits: LongwaveLimits = LongwaveLimits()
) -> DataFrame:
    """Mask longwave values that fail a check, adding ``raw_value`` and ``status`` (the first failed check)."""
    raw = col(LONGWAVE_OUT)
    in_range = mask_range(LONGWAVE_OUT, -limits.magnitude, limits.magnitude)
    status = (
        when(raw.isNull(), "missing")
        .when(in_range.isNull(), "range")
        .when(~passes_step_check(in_range, limits.step, block_window()), "step")
        .when(
            follows_peak(
                flag_extreme(raw, limits.peak),
                limits.slots_after_peak + 1,
                block_window(),
            ),
            "peak",
        )
        .otherwise("kept")
    )
    with_overlap = with_block_overlap(grid, before=max(1, limits.slots_after_peak))
    checked = drop_block_overlap(
        with_overlap.withColumns({"raw_value": raw, "status": status})
    )
    return checked.withColumn(LONGWAVE_OUT, when(col("status") == "kept", raw))


def flag_longwave_readings(
    readings: DataFrame, limits: LongwaveLimits = LongwaveLimits()
) -> DataFrame:
    """Return the readings that fail a check, with the ``reason``. Use when a station's grid is not yet known.

    A reading's predecessors are those exactly 10, 20, ... minutes earlier, regardless of grid alignment.
    """
    lookback_slots = max(1, limits.slots_after_peak)
    values = with_slot_and_block(
        readings.filter(col(LONGWAVE_OUT).isNotNull()), TEN_MINUTES
    )
    with_overlap = values.withColumn(
        "block", explode(sequence("block", block_of(f"slot + {lookback_slots}")))
    )
    window = Window.partitionBy(
        *BLOCK_KEYS, interval_offset("ts", TEN_MINUTES)
    ).orderBy("slot")
    raw = col(LONGWAVE_OUT)
    in_range = mask_range(LONGWAVE_OUT, -limits.magnitude, limits.magnitude)
    has_predecessor = null_to_false(lag("slot").over(window) == col("slot") - 1)
    reason = (
        when(in_range.isNull(), "range")
        .when(
            ~(has_predecessor & passes_step_check(in_range, limits.step, window)),
            "step",
        )
        .when(
            F.max(flag_extreme(raw, limits.peak)).over(
                window.rangeBetween(-limits.slots_after_peak, 0)
            )
            == 1,
            "peak",
        )
    )
    flagged = drop_block_overlap(with_overlap.withColumn("reason", reason)).filter(
        "reason IS NOT NULL"
    )
    return flagged.select("station", "ts", raw.alias("raw_value"), "reason")


def daily_longwave_stats(screened: DataFrame) -> DataFrame:
    """Compute the daily median and standard deviation of screened longwave, and each station's mean daily deviation."""
    return resample_median_std(screened, LONGWAVE_OUT, DAY, BLOCK_KEYS).select(
        "station",
        calendar_date("ts").alias("day"),
        "valid_slots",
        col("median").alias("median_wm2"),
        col("std").alias("std_wm2"),
        avg("std").over(Window.partitionBy("station")).alias("mean_daily_std"),
    )


def _two_day_baseline(min_periods: int) -> Column:
    """Return the trailing two-day mean of the daily medians upsampled to slots.

    The period covers today so far, all of yesterday and the rest of the day before, so the mean can be
    computed from three medians weighted by time of day, without a window over slots.
    """
    medians = [col(f"median_{day}") for day in ("today", "yesterday", "earlier")]
    slots_today = col("slot") % DAY_SLOTS + 1
    elapsed_slots = col("slot") - col("first_slot") + 1
    day_offsets = (lit(0), slots_today, slots_today + DAY_SLOTS, lit(2 * DAY_SLOTS))
    bounds = [least(offset, elapsed_slots) for offset in day_offsets]
    weights = [
        nvl2(median, end - start, lit(0))
        for median, (start, end) in zip(medians, pairwise(bounds))
    ]
    # Sum deviations from a reference median so the mean is exact when all medians are equal.
    reference = coalesce(medians[1], medians[0], medians[2])
    deviation_sum = sum(
        zeroifnull(weight * (median - reference))
        for weight, median in zip(weights, medians)
    )
    return when(
        sum(weights) >= max(min_periods, 1), reference + deviation_sum / sum(weights)
    )


def despike(grid: DataFrame, limits: LongwaveLimits = LongwaveLimits()) -> DataFrame:
    """Screen longwave and mask values at or above ``baseline + envelope_width * spread``.

    Adds the ``baseline`` and ``spread`` columns. Values without a baseline are also masked: by default,
    the first two days of a series and the two days after a day with no data.
    """
    screened = materialize_blocks(screen_longwave(grid, limits), "longwave")
    day_window = Window.partitionBy("station").orderBy("day")
    daily_stats = daily_longwave_stats(screened).select(
        "station",
        "day",
        col("median_wm2").alias("median_today"),
        lag("median_wm2", 1).over(day_window).alias("median_yesterday"),
        lag("median_wm2", 2).over(day_window).alias("median_earlier"),
        col("mean_daily_std").alias("spread"),
    )
    baseline = _two_day_baseline(limits.min_periods).alias("baseline")
    slots = upsample_days(screened, daily_stats).select(
        *screened.columns, baseline, "spread"
    )
    despiked = mask_above_envelope(
        col(LONGWAVE_OUT), col("baseline"), col("spread"), limits.envelope_width
    )
    return slots.withColumn(LONGWAVE_OUT, despiked)


def despike_faulty_periods(
    records: DataFrame, rules: DataFrame, limits: LongwaveLimits = LongwaveLimits()
) -> DataFrame:
    """Despike each station that has a despike rule, using a grid restricted to the rule's period."""
    return despike(
        regularize(filter_to_despike_period(records, rules), [LONGWAVE_OUT]), limits
    )
