"""Timestamp outlier detection that infers each station's time range and sampling offset from timestamp density.

A grid spans a station's first to last reading, so a single wrong year inflates it, and a misaligned first reading
shifts it away from all the others. This module uses the majority of a station's distinct timestamps instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, least, lit, struct, when

from stationqc.functions.times import (
    DAY,
    TEN_MINUTES,
    interval_literal,
    interval_index,
    interval_offset,
)
from stationqc.operators.dedup import RECORD_ORDER
from stationqc.operators.joins import join_summary
from stationqc.sources.scratch import materialize

KEPT = "kept"

_PERIOD_KEYS = ["station", "_period"]


@dataclass(frozen=True)
class StrayLimits:
    """Thresholds for detecting outliers among a station's timestamps.

    Attributes:
        max_pause: A longer gap between consecutive timestamps starts a new segment.
        min_times: A segment with fewer distinct timestamps is an outlier, unless no other segment has more.
        step: The station's sampling interval.
    """

    max_pause: timedelta = 30 * DAY
    min_times: int = DAY // TEN_MINUTES
    step: timedelta = TEN_MINUTES

    def __post_init__(self) -> None:
        if min(self.max_pause, self.step) <= timedelta(0):
            raise ValueError("max_pause and step must be positive")


def _flag_outlier_periods(offset_stats: DataFrame, limits: StrayLimits) -> DataFrame:
    """Flag periods in outlier segments as ``_far``. A period is ``max_pause`` long, so it never spans two segments."""
    periods = offset_stats.groupBy(*_PERIOD_KEYS).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("times").alias("times"),
    )
    window = Window.partitionBy("station").orderBy("_period")
    starts_segment = col("first_ts") - lag("last_ts").over(window) > interval_literal(
        limits.max_pause
    )
    with_segment_size = (
        periods.withColumn("opens", starts_segment)
        .withColumn("stretch", count_if("opens").over(window))
        .withColumn(
            "times", F.sum("times").over(Window.partitionBy("station", "stretch"))
        )
    )
    min_size = least(
        F.max("times").over(Window.partitionBy("station")), lit(limits.min_times)
    )
    return with_segment_size.select(
        *_PERIOD_KEYS, (col("times") < min_size).alias("_far")
    )


def _dominant_offset_extents(inlier_stats: DataFrame) -> DataFrame:
    """Return each station's most common sampling offset and its first and last timestamp with that offset."""
    offsets = inlier_stats.groupBy("station", "offset").agg(
        F.sum("times").alias("times"),
        F.min("first_ts").alias("grid_start"),
        F.max("last_ts").alias("grid_end"),
    )
    sort_key = struct(
        -col("times"), col("offset").alias("_beat"), "grid_start", "grid_end"
    )
    dominant_offsets = offsets.groupBy("station").agg(F.min(sort_key).alias("best"))
    return dominant_offsets.select(
        "station", "best._beat", "best.grid_start", "best.grid_end"
    )


def classify_timestamps(
    records: DataFrame,
    limits: StrayLimits = StrayLimits(),
    order: Sequence[str] = RECORD_ORDER,
) -> DataFrame:
    """Add ``status``, plus the station's first and last valid timestamp as ``grid_start`` and ``grid_end``.

    The status is ``far`` in an outlier segment. Otherwise it is ``off_beat`` if the timestamp's offset within the
    sampling interval differs from the most common one outside outlier segments (the smallest on ties), and ``kept``
    if it matches. Duplicate timestamps count once, timestamps are never modified, and every station keeps at least
    one row. Window functions process at most one row per station and ``max_pause`` period.
    """
    bucketed = records.withColumn("_period", interval_index("ts", limits.max_pause))
    offset = interval_offset("ts", limits.step)
    offset_stats = (
        bucketed.select(*_PERIOD_KEYS, "ts")
        .distinct()
        .groupBy(*_PERIOD_KEYS, offset.alias("offset"))
    )
    offset_stats = offset_stats.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("times"),
    )
    offset_stats = materialize(offset_stats, "times")
    periods = _flag_outlier_periods(offset_stats, limits)
    extents = _dominant_offset_extents(
        join_summary(
            offset_stats, periods.filter("NOT _far"), _PERIOD_KEYS, spread_by=["offset"]
        )
    )
    status = (
        when(col("_far"), "far")
        .when(offset != col("_beat"), "off_beat")
        .otherwise(KEPT)
    )
    joined = join_summary(
        bucketed, periods.join(extents, "station"), _PERIOD_KEYS, spread_by=order
    )
    return joined.withColumn("status", status).drop("_period", "_far", "_beat")


def filter_valid_records(classified: DataFrame) -> DataFrame:
    """Return the records that :func:`classify_timestamps` labels ``kept``, with their original columns."""
    return classified.filter(col("status") == KEPT).drop(
        "status", "grid_start", "grid_end"
    )
