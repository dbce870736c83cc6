"""Regular time grids: one row per station and slot, from the station's first reading to its last.

A grid is aligned to the first reading, not to clock boundaries. Off-grid readings are dropped, never
snapped to a slot. Every grid has :data:`GRID_COLUMNS`, which the gap, window and run operators rely on.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lead,
    lit,
    min_by,
    sequence,
    when,
    zeroifnull,
)

from stationqc.channels import select_channels
from stationqc.functions.times import (
    DAY,
    TEN_MINUTES,
    interval_literal,
    interval_index,
    interval_offset,
    intervals_between,
    timestamp_literal,
)
from stationqc.operators.blocks import (
    BLOCK_KEYS,
    BLOCK_SLOTS,
    block_of,
    materialize_blocks,
    with_slot_and_block,
)
from stationqc.operators.columns import pack, unpack, cast_to_numeric
from stationqc.operators.dedup import RECORD_ORDER, Keep, deduplicate, dedup_sort_keys
from stationqc.operators.joins import join_summary
from stationqc.operators.spans import join_spans
from stationqc.sources.scratch import materialize_with_metrics

GRID_COLUMNS = ("station", "block", "slot", "first_slot", "last_slot", "ts")

BLOCK_ROWS_SETTING = "spark.stationqc.blockRows"
DEFAULT_BLOCK_ROWS = 100_000

_BLOCK_END = f"least((block + 1) * {BLOCK_SLOTS} - 1, last_slot)"


def slice_dates(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Filter to the dates ``first_day`` through ``last_day`` inclusive, allowing predicate pushdown."""
    return df.filter(
        (col("ts") >= timestamp_literal(first_day))
        & (col("ts") < timestamp_literal(last_day + DAY))
    )


def time_extent(df: DataFrame) -> DataFrame:
    """Return each station's ``first_ts``, ``last_ts`` and ``n_rows``."""
    return df.groupBy("station").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_rows"),
    )


def is_step_aligned(
    origin: datetime | None, step: timedelta = TEN_MINUTES, time_col: str = "ts"
) -> Column:
    """Check whether ``time_col`` is a whole number of steps from ``origin``; always true without an origin."""
    return (
        lit(True)
        if origin is None
        else interval_offset(time_col, step)
        == interval_offset(timestamp_literal(origin), step)
    )


def profile_timestamps(
    records: DataFrame, step: timedelta = TEN_MINUTES, origin: datetime | None = None
) -> DataFrame:
    """Count each station's ``slots``, ``duplicates``, ``missing_slots`` and ``off_grid_rows`` without building a grid.

    ``missing_slots`` is the slot count minus the distinct timestamp count, so off-grid timestamps reduce it.
    With ``origin``, the slots match those of :func:`regularize`, and a station may have none.
    """
    ts_counts = records.groupBy("station", "ts").agg(F.count("*").alias("n_rows"))
    phase_stats = ts_counts.groupBy("station", interval_offset("ts", step)).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_times"),
    )
    first_ts, last_ts = (
        when(is_step_aligned(origin, step, name), col(name))
        for name in ("first_ts", "last_ts")
    )
    n_slots = zeroifnull(intervals_between(F.min(first_ts), F.max(last_ts), step) + 1)
    n_times = F.sum("n_times")
    return phase_stats.groupBy("station").agg(
        F.min(first_ts).alias("first_ts"),
        F.max(last_ts).alias("last_ts"),
        n_slots.alias("slots"),
        (F.sum("n_rows") - n_times).alias("duplicates"),
        (n_slots - n_times).alias("missing_slots"),
        (n_times - zeroifnull(min_by("n_times", first_ts))).alias("off_grid_rows"),
    )


def _with_slot_range(extents: DataFrame, step: timedelta) -> DataFrame:
    first_slot = interval_index("first_ts", step)
    return extents.withColumns(
        {
            "first_slot": first_slot,
            "last_slot": first_slot + intervals_between("first_ts", "last_ts", step),
        }
    )


def _block_starts(extents: DataFrame) -> DataFrame:
    """Return one row per station and block, with ``slot`` set to the station's first slot in that block."""
    block = explode(sequence(block_of("first_slot"), block_of("last_slot"))).alias(
        "block"
    )
    blocks = extents.select("station", "first_ts", "first_slot", "last_slot", block)
    return blocks.withColumn(
        "slot", expr(f"greatest(block * {BLOCK_SLOTS}, first_slot)")
    )


def _with_slot_time(slots: DataFrame, step: timedelta) -> DataFrame:
    return slots.withColumn(
        "ts", col("first_ts") + interval_literal(step) * expr("slot - first_slot")
    )


def time_grid(extents: DataFrame, step: timedelta = TEN_MINUTES) -> DataFrame:
    """Build an empty grid from the output of :func:`time_extent`, generating its blocks in parallel."""
    n_partitions = extents.sparkSession.sparkContext.defaultParallelism
    blocks = _block_starts(_with_slot_range(extents, step)).repartition(
        n_partitions, *BLOCK_KEYS
    )
    slots = blocks.withColumn("slot", explode(expr(f"sequence(slot, {_BLOCK_END})")))
    return _with_slot_time(slots, step).select(*GRID_COLUMNS)


def reindex(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Align deduplicated readings to a grid: missing slots get nulls, and off-grid readings are dropped."""
    return grid.join(readings, ["station", "ts"], "left")


def subgrid(
    grid: DataFrame, extents: DataFrame, step: timedelta = TEN_MINUTES
) -> DataFrame:
    """Slice the full ``grid`` down to the grid that the records within ``extents`` would produce.

    A station whose extent starts off-grid shares no slots with ``grid`` and is dropped.
    """
    bounds = _with_slot_range(extents, step).select(
        "station",
        "first_slot",
        "last_slot",
        interval_offset("first_ts", step).alias("phase"),
    )
    spans = bounds.selectExpr("*", "first_slot AS from_slot", "last_slot AS to_slot")
    joined = join_spans(grid.drop("first_slot", "last_slot"), spans, "inner")
    # A plain equality would become a join key, and the grid would lose its partitioning.
    return joined.filter(interval_offset("ts", step) - col("phase") == 0).select(
        grid.columns
    )


def regularize(
    records: DataFrame,
    channels: Sequence[str],
    step: timedelta = TEN_MINUTES,
    order: Sequence[str] = RECORD_ORDER,
    keep: Keep = "last",
    origin: datetime | None = None,
    max_span: timedelta | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Build a grid of numeric ``channels`` from raw ``records``; ``observed`` marks the slots with a reading.

    Equivalent to deduplicating, reindexing and casting to numeric, but shuffles the channels only
    once and leaves the result partitioned by block.

    One bad timestamp can shift or inflate a grid. With ``origin``, only readings a whole number of
    steps from that time are kept. With ``max_span``, a station spanning longer raises ``ValueError``. Passing
    a materialized :func:`profile_timestamps` result for the same records as ``census`` saves one scan.
    """
    records = pack(select_channels(records, channels, keep=order), channels).filter(
        is_step_aligned(origin, step)
    )
    extents = time_extent(records) if census is None else _extents_from_profile(census)
    extents = _with_slot_range(extents, step).withColumn(
        "phase", interval_offset("first_ts", step)
    )
    extents, n_stations, max_station_rows = materialize_with_metrics(
        extents, "extents", zeroifnull(F.max("n_rows"))
    )
    if max_span is not None:
        _validate_max_span(extents, max_span)

    joined = join_summary(records, extents, spread_by=order, at_most=n_stations)
    aligned = with_slot_and_block(
        joined.filter(interval_offset("ts", step) == col("phase")), step
    )
    readings = _limit_block_rows(aligned, max_station_rows, order, keep).withColumn(
        "observed", lit(True)
    )
    # Add a placeholder at the start of each block so that blocks with no readings are generated too.
    padded = readings.unionByName(
        _block_starts(extents).withColumn("observed", lit(False)),
        allowMissingColumns=True,
    )
    dedup_window = Window.partitionBy(*BLOCK_KEYS).orderBy(
        "slot", "observed", *dedup_sort_keys(order, keep, False)
    )
    deduped = padded.withColumn("next_slot", lead("slot").over(dedup_window)).filter(
        "NOT next_slot <=> slot"
    )
    # Explode each deduplicated row into its own slot plus the empty slots before the next row.
    offsets = expr(f"sequence(0, coalesce(next_slot - 1, {_BLOCK_END}) - slot)")
    dense = deduped.withColumn("ahead", explode(offsets)).withColumns(
        {
            "slot": expr("slot + ahead"),
            "observed": expr("observed AND ahead = 0"),
            "packed": expr("if(ahead = 0, packed, NULL)"),
        }
    )
    return cast_to_numeric(
        unpack(
            _with_slot_time(dense, step).select(*GRID_COLUMNS, "observed", "packed")
        ),
        channels,
    )


def stored_grid(records: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Materialize the result of :func:`regularize` for steps that read the grid several times."""
    return materialize_blocks(regularize(records, channels), "grid")


def _extents_from_profile(census: DataFrame) -> DataFrame:
    n_rows = "slots - missing_slots + duplicates AS n_rows"
    return census.filter("slots > 0").selectExpr(
        "station", "first_ts", "last_ts", n_rows
    )


def _limit_block_rows(
    readings: DataFrame, max_station_rows: int, order: Sequence[str], keep: Keep
) -> DataFrame:
    """Deduplicate early if a block is too large for one task; ``max_station_rows`` bounds the rows per station."""
    # Only duplicate timestamps can make a block oversized. A count over two columns detects this, and only
    # then is deduplicating first worth the extra shuffle.
    limit = int(
        readings.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
    )
    if (
        max_station_rows > limit
        and not readings.groupBy(*BLOCK_KEYS)
        .count()
        .filter(f"count > {limit}")
        .isEmpty()
    ):
        return deduplicate(readings, order, keep)
    return readings


def _validate_max_span(extents: DataFrame, max_span: timedelta) -> None:
    violations = extents.filter(
        col("last_ts") - col("first_ts") > interval_literal(max_span)
    )
    count, example = violations.agg(F.count("*"), F.min("station")).first()
    if count:
        raise ValueError(
            f"{count} station(s), such as {example}, have records longer than {max_span}"
        )
