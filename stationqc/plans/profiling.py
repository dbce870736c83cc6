"""Network-wide data profiling with fixed-size sketches, and sampling for manual review.

Profiles count every row, including duplicate timestamps, and shuffle only their sketches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    month,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
)

from stationqc.channels import MET_CHANNELS
from stationqc.functions.times import (
    HOUR,
    calendar_date,
    month_start,
    interval_index,
    water_year,
)
from stationqc.operators.columns import melt, cast_to_numeric

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# 2**14 registers give a standard error of 0.8% in at most 8 kB.
COVERAGE_SKETCH_BITS = 14


def channel_quantiles(
    records: DataFrame, channels: Sequence[str] = MET_CHANNELS, accuracy: int = 2000
) -> DataFrame:
    """Estimate quantiles per channel and month of year, with a relative rank error of at most ``1 / accuracy``."""
    levels = lit(list(QUANTILES.values()))
    aggregations = (
        struct(
            count(name).alias("n"),
            percentile_approx(name, levels, accuracy).alias("quantiles"),
        ).alias(name)
        for name in channels
    )
    monthly_stats = (
        cast_to_numeric(records, channels)
        .groupBy(month("ts").alias("month_of_year"))
        .agg(*aggregations)
    )
    quantile_exprs = (
        f"value.quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES)
    )
    melted = melt(monthly_stats, ["month_of_year"], channels).filter("value.n > 0")
    return melted.selectExpr(
        "channel", "month_of_year", "value.n AS n_values", *quantile_exprs
    )


def frequent_values(
    records: DataFrame, channels: Sequence[str] = MET_CHANNELS, support: float = 0.01
) -> DataFrame:
    """Find each channel's values with a relative frequency of at least ``support``.

    False positives are possible, but none below half of ``support``: the sketch's error is less than
    a quarter of ``support``, and the cutoff is midway between the two bounds.
    """
    k = math.ceil(2 / support)
    max_items_tracked = math.ceil(40 / support)
    # Adding zero normalizes -0.0 to 0.0.
    top_k = expr(f"approx_top_k(value + 0D, {k}, {max_items_tracked})")
    sketches = (
        melt(cast_to_numeric(records, channels), [], channels)
        .filter("value IS NOT NULL")
        .groupBy("channel")
        .agg(top_k.alias("top"), count("*").alias("n_values"))
    )
    candidates = sketches.selectExpr(
        "channel", "inline(top) AS (reading, occurrences)", "n_values"
    )
    return candidates.filter(col("occurrences") >= col("n_values") * (0.75 * support))


def coverage_summaries(
    records: DataFrame, channels: Sequence[str] = MET_CHANNELS
) -> DataFrame:
    """Count valid cells and build an HLL sketch of their station-hours per channel, water year and month received."""
    readings = cast_to_numeric(records, channels).withColumn(
        "hour", xxhash64("station", interval_index("ts", HOUR))
    )
    station_hour_hash = col("hour")
    aggregations = (
        struct(
            count(name).alias("valid_cells"),
            hll_sketch_agg(
                when(isnotnull(name), station_hour_hash), COVERAGE_SKETCH_BITS
            ).alias("sketch"),
        ).alias(name)
        for name in channels
    )
    keys = {
        "water_year": water_year("ts"),
        "received_month": month_start("received_at"),
    }
    melted = melt(
        readings.withColumns(keys).groupBy(*keys).agg(*aggregations),
        list(keys),
        channels,
    )
    return melted.select("channel", *keys, "value.*").filter("valid_cells > 0")


def water_year_coverage(summaries: DataFrame) -> DataFrame:
    """Merge :func:`coverage_summaries`, counting a station-hour once even if it was received in several months."""
    return summaries.groupBy("channel", "water_year").agg(
        F.sum("valid_cells").alias("valid_cells"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("station_hours"),
    )


def sample_days(records: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Sample ``size`` days per station uniformly, regardless of each day's row count.

    Days are ranked by a hash of the seed, station and date, so the sample is reproducible.
    """
    days = records.groupBy("station", calendar_date("ts").alias("day")).agg(
        count_distinct("ts").alias("readings")
    )
    station_window = Window.partitionBy("station")
    hash_window = station_window.orderBy(xxhash64(lit(seed), "station", "day"), "day")
    ranked = days.withColumns(
        {
            "lot": row_number().over(hash_window),
            "days_available": count("*").over(station_window),
        }
    )
    sample_number = row_number().over(station_window.orderBy("day")).alias("pick_no")
    return ranked.filter(col("lot") <= size).select(
        "station", sample_number, "day", "readings", "days_available"
    )
