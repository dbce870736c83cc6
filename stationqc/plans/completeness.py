"""Data completeness reports: gaps per channel, outages per station and site, and their totals.

``grid`` is the output of :func:`stationqc.operators.grid.regularize` and must include the requested channels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    date_format,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from stationqc.channels import MET_CHANNELS
from stationqc.functions.masks import count_non_null
from stationqc.functions.text import identifier, string_array_literal
from stationqc.functions.times import (
    DAY,
    TEN_MINUTES,
    calendar_date,
    interval_literal,
    month_start,
    interval_index,
    interval_start,
)
from stationqc.operators.blocks import (
    BLOCK_KEYS,
    block_window,
    with_block_overlap,
    drop_block_overlap,
)
from stationqc.operators.columns import melt
from stationqc.operators.gaps import SHORT_GAP_SLOTS
from stationqc.operators.grid import GRID_COLUMNS
from stationqc.operators.pairs import join_sites
from stationqc.operators.runs import merge_spans, null_runs, slot_runs

# One hour, two hours, just under three hours, one day and three days, in slots.
CANDIDATE_GAP_LIMITS = (6, 12, 17, 144, 432)

_SWEEP_BLOCK = 14 * DAY


def gap_runs(
    grid: DataFrame,
    channels: Sequence[str] = MET_CHANNELS,
    max_gap: int = SHORT_GAP_SLOTS,
) -> DataFrame:
    """Return the null runs per station and channel, with their position (``place``) and a ``fillable`` flag."""
    at_start = col("at_start")
    at_end = col("at_end")
    position = (
        when(at_start & at_end, "whole")
        .when(at_start, "leading")
        .when(at_end, "trailing")
        .otherwise("inner")
    )
    fillable = ~at_start & (col("slots") <= max_gap)
    return null_runs(grid, channels).select(
        "station",
        "channel",
        "first_ts",
        "last_ts",
        "slots",
        position.alias("place"),
        fillable.alias("fillable"),
    )


def longest_gap(grid: DataFrame, channels: Sequence[str] = MET_CHANNELS) -> DataFrame:
    """Return the ``longest_gap``, in slots, for each station and channel that has a gap."""
    return (
        gap_runs(grid, channels)
        .groupBy("station", "channel")
        .agg(F.max("slots").alias("longest_gap"))
    )


def quality_report(
    grid: DataFrame,
    timestamp_profile: DataFrame,
    channels: Sequence[str] = MET_CHANNELS,
) -> DataFrame:
    """Join the longest gap per station and channel to the station's counts from ``profile_timestamps``."""
    counts = timestamp_profile.select(
        "station",
        explode(string_array_literal(channels)).alias("channel"),
        "duplicates",
        "missing_slots",
        "off_grid_rows",
    )
    return counts.join(longest_gap(grid, channels), ["station", "channel"], "left")


def run_report(
    deliveries: DataFrame,
    clean_records: DataFrame,
    quality: DataFrame,
    published: DataFrame,
) -> DataFrame:
    """Report ingested files and records, quality metrics and published hours per station and channel.

    ``published`` is the output of ``summarize_published_values``. Every station with a delivery is included;
    those without records get zero counts and a null longest gap.
    """
    files = deliveries.join(
        clean_records.groupBy("file_id").agg(count("*").alias("n")), "file_id", "left"
    )
    ingest_counts = files.groupBy("station").agg(
        count("*").alias("files"),
        count_if(isnull("n")).alias("unusable_files"),
        F.sum("n").alias("records"),
    )
    station_channels = ingest_counts.withColumn(
        "channel", explode(string_array_literal(MET_CHANNELS))
    )
    hours = published.selectExpr(
        "station", "channel", "records AS hours", "records - n_values AS empty_hours"
    )
    report = station_channels.join(quality, ["station", "channel"], "left").join(
        hours, ["station", "channel"], "left"
    )
    return report.fillna(0, [name for name in report.columns if name != "longest_gap"])


def gap_limit_sensitivity(
    grid: DataFrame,
    channels: Sequence[str] = MET_CHANNELS,
    limits: Sequence[int] = CANDIDATE_GAP_LIMITS,
) -> DataFrame:
    """Report how much missing data gap filling would restore across all stations, per channel and candidate limit."""
    gaps = gap_runs(grid, channels).selectExpr(
        "channel", "slots", "place IN ('inner', 'trailing') AS follows_value"
    )
    # Add a zero-length gap per channel so that channels without gaps still appear in the report.
    placeholder_gaps = grid.sparkSession.range(1).select(
        explode(string_array_literal(channels)), lit(0), lit(False)
    )
    gaps_by_limit = gaps.union(placeholder_gaps).withColumn(
        "max_gap", explode(lit(list(limits)))
    )
    fillable = col("follows_value") & (col("slots") <= col("max_gap"))
    totals = gaps_by_limit.groupBy("channel", "max_gap").agg(
        F.sum("slots").alias("missing_slots"),
        count_if(fillable).alias("filled_gaps"),
        F.sum(when(fillable, col("slots")).otherwise(0)).alias("filled_slots"),
    )
    return totals.withColumn(
        "filled_share", try_divide("filled_slots", "missing_slots")
    )


def isolated_readings(
    grid: DataFrame, channels: Sequence[str] = MET_CHANNELS
) -> DataFrame:
    """Count the values with a null slot on both sides, per station, channel and day."""
    flags = ", ".join(f"{identifier(name)} IS NOT NULL" for name in channels)
    presence = with_block_overlap(
        grid.selectExpr(*GRID_COLUMNS, f"array({flags}) AS present"), before=1, after=1
    )
    with_neighbors = presence.withColumns(
        {
            "before": lag("present").over(block_window()),
            "after": lead("present").over(block_window()),
        }
    )
    exploded = (
        drop_block_overlap(with_neighbors)
        .withColumn("day", calendar_date("ts"))
        .selectExpr("*", "posexplode(present) AS (i, valid)")
    )
    daily_counts = (
        exploded.filter("valid")
        .groupBy(*BLOCK_KEYS, "day", "i")
        .agg(
            expr(
                "count_if(before[i] IS NOT TRUE AND after[i] IS NOT TRUE) AS isolated"
            ),
            count("*").alias("valid_slots"),
        )
    )
    channel = get(string_array_literal(channels), "i").alias("channel")
    return daily_counts.filter("isolated > 0").select(
        "station", channel, "day", "isolated", "valid_slots"
    )


def monthly_completeness(
    grid: DataFrame, channels: Sequence[str] = MET_CHANNELS
) -> DataFrame:
    """Compute the fraction of non-null slots per station and channel, by month and overall (period ``all``)."""
    monthly_counts = grid.groupBy("station", month_start("ts").alias("month")).agg(
        count("*").alias("slots"),
        count_if("observed").alias("observed_slots"),
        *(count(name).alias(name) for name in channels),
    )
    unpivoted = melt(
        monthly_counts,
        ["station", "month", "slots", "observed_slots"],
        channels,
        "valid_slots",
    )
    periods = unpivoted.withColumn(
        "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
    )
    totals = periods.groupBy("station", "channel", "period").agg(
        *(
            F.sum(name).alias(name)
            for name in ("slots", "observed_slots", "valid_slots")
        )
    )
    return totals.withColumn("completeness", col("valid_slots") / col("slots"))


def missing_patterns(
    grid: DataFrame, channels: Sequence[str] = MET_CHANNELS
) -> DataFrame:
    """Count how often each combination of channels is missing in the same slot, per station."""
    pattern = concat_ws(",", *(when(isnull(name), name) for name in channels))
    n_missing = len(channels) - count_non_null(channels)
    return grid.groupBy(
        "station", pattern.alias("pattern"), n_missing.alias("n_channels")
    ).agg(
        count("*").alias("slots"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def station_outages(grid: DataFrame) -> DataFrame:
    """Return every run of slots in which a station logged no records."""
    return slot_runs(grid.filter("NOT observed"), ["station"])


def concurrent_site_outages(
    outages: DataFrame, stations: DataFrame, min_stations: int = 2
) -> DataFrame:
    """Find continuous periods when at least ``min_stations`` stations at a site were down.

    ``outages`` is the output of :func:`station_outages`. Outages are split at block boundaries, so the running
    count of stations that are down can be computed independently per block.
    """
    site_outages = join_sites(outages, stations, "first_ts").withColumn(
        "end_ts", col("last_ts") + interval_literal(TEN_MINUTES)
    )
    blocks = sequence(
        interval_index("first_ts", _SWEEP_BLOCK), interval_index("end_ts", _SWEEP_BLOCK)
    )
    split_outages = site_outages.withColumn("block", explode(blocks)).withColumns(
        {
            "start_ts": greatest("first_ts", interval_start("block", _SWEEP_BLOCK)),
            "end_ts": least("end_ts", interval_start(col("block") + 1, _SWEEP_BLOCK)),
        }
    )
    deltas = (
        split_outages.selectExpr(
            "site", "block", "stack(2, start_ts, 1, end_ts, -1) AS (first_ts, change)"
        )
        .groupBy("site", "block", "first_ts")
        .agg(F.sum("change").alias("change"))
    )
    window = Window.partitionBy("site", "block").orderBy("first_ts")
    running_counts = deltas.withColumns(
        {
            "peak_stations": F.sum("change").over(window),
            "last_ts": lead("first_ts").over(window),
        }
    )
    periods = merge_spans(
        running_counts.filter(col("peak_stations") >= min_stations),
        ["site"],
        measures={"peak_stations": F.max},
    )
    return periods.withColumnsRenamed({"first_ts": "start_ts", "last_ts": "end_ts"})
