"""Resampling between slots and hours, days, weeks or longer periods.

Aggregates ignore nulls. On a dense grid, a period without values is kept as a row of nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    median,
    sequence,
    stddev_samp,
)

from stationqc.functions.angles import circular_mean
from stationqc.functions.times import (
    DAY,
    HOUR,
    TEN_MINUTES,
    calendar_date,
    floor_timestamp,
    interval_literal,
    period_end,
    interval_index,
    interval_start,
    water_year,
    week_end,
)
from stationqc.operators.blocks import BLOCK_KEYS, block_of, with_slot_and_block
from stationqc.operators.spans import join_spans

STATION = ("station",)


def resample(
    df: DataFrame,
    aggregations: Mapping[str, Column],
    interval: timedelta,
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Compute ``aggregations`` per station and clock-aligned interval; ``ts`` is the interval's start.

    For hours or days of a ten-minute grid, ``keys=BLOCK_KEYS`` gives the same rows without a shuffle.
    """
    grouped = df.groupBy(*keys, floor_timestamp("ts", interval).alias("ts"))
    return grouped.agg(*(agg.alias(name) for name, agg in aggregations.items())).select(
        "station", "ts", *aggregations
    )


def resample_mean(
    df: DataFrame,
    channels: Sequence[str],
    interval: timedelta = HOUR,
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Compute the mean of each channel per interval, requiring only one non-null value."""
    return resample(df, {name: avg(name) for name in channels}, interval, keys)


def resample_circular(
    df: DataFrame,
    directions: Sequence[str],
    interval: timedelta = HOUR,
    wrap: bool = False,
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Compute the circular mean of each direction per interval."""
    return resample(
        df, {name: circular_mean(name, wrap) for name in directions}, interval, keys
    )


def resample_median_std(
    grid: DataFrame,
    channel: str,
    interval: timedelta = DAY,
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Compute a channel's ``valid_slots``, exact ``median`` and sample standard deviation ``std`` per interval."""
    aggregations = {
        "valid_slots": count(channel),
        "median": median(channel),
        "std": stddev_samp(channel),
    }
    return resample(grid, aggregations, interval, keys)


def weekly_median(grid: DataFrame, channel: str) -> DataFrame:
    """Compute the exact ``median`` per Monday-to-Sunday week of a ten-minute grid, split at water year boundaries."""
    weeks = grid.groupBy(
        *BLOCK_KEYS,
        water_year("ts").alias("water_year"),
        week_end("ts").alias("week_end"),
    )
    return weeks.agg(
        count(channel).alias("valid_slots"), median(channel).alias("median")
    ).drop("block")


def _first_sunday() -> Column:
    return week_end(interval_start("first_slot", TEN_MINUTES))


def multiweek_mean(
    grid: DataFrame, channels: Sequence[str], weeks: int = 2
) -> DataFrame:
    """Average each channel of a ten-minute grid over periods labeled by their last Sunday.

    A station's first period ends on its first Sunday, and subsequent periods end every ``weeks`` weeks.
    """
    end_date = period_end(calendar_date("ts"), _first_sunday(), weeks).alias(
        "period_end"
    )
    return grid.groupBy("station", end_date).agg(
        *(avg(name).alias(name) for name in channels)
    )


def slots_of_days(first_day: Column, last_day: Column) -> dict[str, Column]:
    """Return the ten-minute ``from_slot`` and ``to_slot`` covering ``first_day`` through ``last_day`` inclusive."""
    first, last = (
        interval_index(day.cast("timestamp_ntz"), TEN_MINUTES)
        for day in (first_day, last_day)
    )
    return {"from_slot": first, "to_slot": last + DAY // TEN_MINUTES - 1}


def upsample_days(grid: DataFrame, daily: DataFrame) -> DataFrame:
    """Join each slot to the row for its ``day``; missing days are not forward-filled."""
    return join_spans(
        grid, daily.withColumns(slots_of_days(col("day"), col("day"))).drop("day")
    )


def upsample_periods(grid: DataFrame, periods: DataFrame, weeks: int = 2) -> DataFrame:
    """Backward-fill each slot from the :func:`multiweek_mean` period that ends next.

    For this lookup a period ends at 00:00 on its last Sunday, so the rest of that day matches the
    following period. Slots before the first period end, or after the last, get nulls.

    Each period is replicated to the blocks it overlaps, so a grid partitioned by block is not shuffled.
    """
    duration = 7 * weeks * DAY
    end_ts = col("period_end").cast("timestamp_ntz")
    covered_blocks = explode(
        sequence(block_of(f"slot - {duration // TEN_MINUTES}"), "block")
    )
    replicated = (
        with_slot_and_block(periods, TEN_MINUTES, "period_end")
        .withColumn("block", covered_blocks)
        .drop("slot")
    )
    key_aliases = {name: f"_{name}" for name in BLOCK_KEYS}
    same_block = [col(name) == col(alias) for name, alias in key_aliases.items()]
    # Calendar arithmetic is slow, so compute the bounds once per period rather than per slot.
    bounds = {"_after": end_ts - interval_literal(duration), "_through": end_ts}
    period_lookup = (
        replicated.withColumns(bounds)
        .drop("period_end")
        .withColumnsRenamed(key_aliases)
    )
    day_slots = DAY // TEN_MINUTES
    in_period = expr(
        f"ts > _after AND ts <= _through AND slot >= first_slot - first_slot % {7 * day_slots} + {6 * day_slots}"
    )
    return grid.join(period_lookup, [*same_block, in_period], "left").drop(
        *bounds, *key_aliases.values()
    )
