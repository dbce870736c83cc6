"""Hourly aggregations, from simple means to the quality-controlled product."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    split,
    url_decode,
    url_encode,
    when,
)

from stationqc.channels import (
    DIRECTION_CHANNELS,
    LINEAR_CHANNELS,
    LONGWAVE_OUT,
    MET_CHANNELS,
    SNOW_CHANNELS,
    require_columns,
)
from stationqc.functions.times import HOUR, TEN_MINUTES, interval_start
from stationqc.operators.blocks import BLOCK_KEYS, materialize_blocks
from stationqc.operators.columns import melt
from stationqc.operators.dedup import RECORD_ORDER, Keep
from stationqc.operators.directions import component_names, with_angles, with_components
from stationqc.operators.gaps import SHORT_GAP_SLOTS, fill_gaps
from stationqc.operators.grid import (
    GRID_COLUMNS,
    is_step_aligned,
    regularize,
    subgrid,
    time_extent,
)
from stationqc.operators.joins import attach_columns, join_summary, overlay
from stationqc.operators.resample import resample, resample_circular
from stationqc.operators.rules import (
    RULE_COLUMNS,
    filter_to_despike_period,
    unless_blacked_out,
    with_blackout_channels,
)
from stationqc.operators.strays import (
    StrayLimits,
    classify_timestamps,
    filter_valid_records,
)
from stationqc.plans.longwave import LongwaveLimits, despike
from stationqc.plans.snow import DEPTH_COLUMNS, SnowLimits, snow_depth
from stationqc.session import run_concurrently
from stationqc.sources.scratch import materialize

PRODUCT_INPUTS = tuple(dict.fromkeys([*MET_CHANNELS, *SNOW_CHANNELS]))
PRODUCT_COLUMNS = (*MET_CHANNELS, *DEPTH_COLUMNS)
AVERAGED_PARTS = (*LINEAR_CHANNELS, *component_names(DIRECTION_CHANNELS))

_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ProductOptions:
    """Options for building the hourly product.

    Attributes:
        fill: Interpolate short gaps in the weather and soil channels before averaging.
        max_gap: Maximum gap length, in slots, that ``fill`` interpolates.
        wrap: Return wind directions in [0, 360) instead of [-180, 180].
        order: Columns that sort rows with a duplicate timestamp into logging order.
        keep: Which duplicate to keep when deduplicating.
        origin: Align the ten-minute grid to this timestamp instead of each station's first reading.
        max_span: Fail if a station's time span exceeds this, which suggests an invalid timestamp.
        strays: If set, drop readings with a wrong year or a misaligned timestamp and process the rest.
        longwave: Thresholds for despiking.
        snow: Thresholds for snow depth.
    """

    fill: bool = False
    max_gap: int = SHORT_GAP_SLOTS
    wrap: bool = False
    order: Sequence[str] = RECORD_ORDER
    keep: Keep = "last"
    origin: datetime | None = None
    max_span: timedelta | None = None
    strays: StrayLimits | None = None
    longwave: LongwaveLimits = LongwaveLimits()
    snow: SnowLimits = SnowLimits()


def hourly_means(
    records: DataFrame, channels: Sequence[str] = LINEAR_CHANNELS
) -> DataFrame:
    """Compute hourly means of the ten-minute grid and count the observed slots per hour."""
    aggregations = {
        "observed_slots": count_if("observed"),
        **{name: avg(name) for name in channels},
    }
    return resample(regularize(records, channels), aggregations, HOUR, BLOCK_KEYS)


def hourly_wind_direction(
    records: DataFrame,
    directions: Sequence[str] = DIRECTION_CHANNELS,
    wrap: bool = False,
) -> DataFrame:
    """Compute hourly circular means of wind direction in [-180, 180], or in [0, 360) if ``wrap`` is set."""
    return resample_circular(
        regularize(records, directions), directions, HOUR, wrap, BLOCK_KEYS
    )


def product_records(records: DataFrame, options: ProductOptions) -> DataFrame:
    """Drop timestamp outliers if ``options.strays`` is set; otherwise return all records."""
    return (
        filter_valid_records(
            classify_timestamps(records, options.strays, options.order)
        )
        if options.strays
        else records
    )


def product_grid(
    records: DataFrame,
    options: ProductOptions = ProductOptions(),
    record_stats: DataFrame | None = None,
) -> DataFrame:
    """Build the ten-minute grid of all product inputs, materialized by block to avoid downstream shuffles."""
    grid_options = {
        name: getattr(options, name) for name in ("order", "keep", "origin", "max_span")
    }
    return materialize_blocks(
        regularize(records, PRODUCT_INPUTS, census=record_stats, **grid_options), "grid"
    )


def screened_slots(
    grid: DataFrame, records: DataFrame, rules: DataFrame, options: ProductOptions
) -> list[DataFrame]:
    """Return two DataFrames partitioned by block: the weather and soil channels, and the snow depths.

    Longwave is despiked, with the original values kept in ``raw_longwave``. Each step selects only
    the columns it needs, so the grid's wide rows are never shuffled.
    """

    def build_weather() -> DataFrame:
        periods = time_extent(
            filter_to_despike_period(records, rules).filter(
                is_step_aligned(options.origin)
            )
        )
        longwave = despike(
            subgrid(grid.select(*GRID_COLUMNS, LONGWAVE_OUT), periods), options.longwave
        )
        measured = grid.select(
            *GRID_COLUMNS, *MET_CHANNELS, col(LONGWAVE_OUT).alias("raw_longwave")
        )
        return overlay(measured, longwave, LONGWAVE_OUT)

    def build_snow_depths() -> DataFrame:
        return snow_depth(
            grid.select(*GRID_COLUMNS, *SNOW_CHANNELS),
            rules,
            options.snow,
            (*BLOCK_KEYS, "slot"),
        )

    return run_concurrently(grid.sparkSession, build_weather, build_snow_depths)


def _hourly_block_means(slots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute hourly means, keeping the block and each hour's first slot as keys for shuffle-free joins."""
    by_hour = slots.groupBy(
        *BLOCK_KEYS, expr(f"slot - slot % {HOUR // TEN_MINUTES}").alias("slot")
    )
    return by_hour.agg(*(avg(name).alias(name) for name in columns)).withColumn(
        "ts", interval_start("slot", TEN_MINUTES)
    )


def _hourly_weather_means(
    grid: DataFrame, weather: DataFrame, options: ProductOptions
) -> DataFrame:
    """Compute hourly means of ``weather``, with directions as vector components.

    ``weather`` must be the :func:`screened_slots` output for the same ``grid``.
    """
    if options.fill:
        filled = fill_gaps(
            with_components(weather, DIRECTION_CHANNELS),
            AVERAGED_PARTS,
            options.max_gap,
        )
        return _hourly_block_means(filled, AVERAGED_PARTS)
    # Only longwave differs from the grid, so aggregate the other channels directly from it to avoid a sort.
    other_columns = [name for name in AVERAGED_PARTS if name != LONGWAVE_OUT]
    other_means = _hourly_block_means(
        with_components(grid, DIRECTION_CHANNELS), other_columns
    )
    return attach_columns(
        other_means, _hourly_block_means(weather, [LONGWAVE_OUT]), [LONGWAVE_OUT]
    )


def hourly_product(
    records: DataFrame,
    rules: DataFrame,
    options: ProductOptions = ProductOptions(),
    grid: DataFrame | None = None,
) -> DataFrame:
    """Build the quality-controlled table of 19 weather and soil channels and two snow depths per station and hour.

    Longwave is despiked where a rule applies, directions are averaged as vectors, and blackouts are applied
    last. Pass ``grid`` if :func:`product_grid` has already been computed for these records.
    """
    require_columns(rules, RULE_COLUMNS, "site rules")
    records = product_records(records, options)
    grid = product_grid(records, options) if grid is None else grid
    weather, depths = screened_slots(grid, records, rules, options)
    means = attach_columns(
        _hourly_weather_means(grid, weather, options),
        _hourly_block_means(depths, DEPTH_COLUMNS),
        DEPTH_COLUMNS,
    )
    hourly = with_blackout_channels(
        with_angles(means, DIRECTION_CHANNELS, options.wrap), rules
    )
    return hourly.select(
        "station", "ts", *map(unless_blacked_out, MET_CHANNELS), *DEPTH_COLUMNS
    )


def hourly_products_by_group(
    records: DataFrame,
    group_column: str,
    rules: DataFrame,
    options: ProductOptions = ProductOptions(),
) -> DataFrame:
    """Compute :func:`hourly_product` independently for each value of the string column ``group_column``.

    All groups are processed together, with each (group, station) pair as a separate series using the station's rules.
    """
    require_columns(rules, RULE_COLUMNS, "site rules")
    series_key = concat(url_encode(group_column), lit(" "), "station")
    rules = rules.select(*RULE_COLUMNS)
    series_rules = rules.join(
        records.select("station", group_column).distinct(), "station"
    ).withColumn("station", series_key)
    all_rules = materialize(
        series_rules.select(*RULE_COLUMNS).union(rules.filter("station IS NULL")),
        "rules",
    )
    key_parts = split("station", " ", 2)
    hourly = hourly_product(
        records.withColumn("station", series_key), all_rules, options
    )
    return hourly.select(
        url_decode(key_parts[0]).alias(group_column),
        key_parts[1].alias("station"),
        "ts",
        *PRODUCT_COLUMNS,
    )


def product_audit(
    product: DataFrame, dictionary: DataFrame, channels: Sequence[str] = LINEAR_CHANNELS
) -> DataFrame:
    """Summarize the product's null and out-of-range hours per station and channel."""
    bounds = dictionary.filter(col("channel").isin(*channels)).select(
        "channel", "valid_above", "valid_below"
    )
    value = col("value")
    is_implausible = (value < col("valid_above") - _BOUND_TOLERANCE) | (
        value > col("valid_below") + _BOUND_TOLERANCE
    )
    implausible_hour = when(is_implausible, col("ts"))
    return (
        join_summary(
            melt(product, ["station", "ts"], channels),
            bounds,
            ["channel"],
            "left",
            at_most=len(channels),
        )
        .groupBy("station", "channel")
        .agg(
            count("*").alias("n_hours"),
            count_if(value.isNull()).alias("null_hours"),
            count(implausible_hour).alias("implausible_hours"),
            F.min(implausible_hour).alias("first_ts"),
            F.max(implausible_hour).alias("last_ts"),
        )
    )
