"""Gaps-and-islands operators that find maximal runs without sorting a whole series in one task.

Runs are first computed within blocks. Only the partial runs that touch a block boundary, at most two
per block, are then shuffled to one task per series and merged.

``measures`` maps a column to the function that aggregates it over a run. It is applied to rows and
again to partial runs, so it must support re-aggregation, as ``F.min``, ``F.max`` and ``F.sum`` do.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lead,
    posexplode,
    sequence,
    when,
)

from stationqc.functions.masks import null_to_false
from stationqc.functions.text import identifier, string_array_literal
from stationqc.functions.times import DAY, interval_literal, interval_index
from stationqc.operators.blocks import block_of, block_window, with_slot_and_block
from stationqc.operators.grid import GRID_COLUMNS

Measures = Mapping[str, Callable[[str], Column]]

_SPAN_MEASURES: Measures = {"first_ts": F.min, "last_ts": F.max}
_MASK_BITS = 63


def _measure_aggregates(measures: Measures) -> list[Column]:
    return [aggregate(name).alias(name) for name, aggregate in measures.items()]


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    continues_run: Callable[[WindowSpec], Column],
    measures: Measures,
) -> DataFrame:
    """Merge each partial run into the previous one where ``continues_run`` is true, per key and block."""
    window = Window.partitionBy(*keys, "block").orderBy(*order_by)
    flagged = partial_runs.withColumn(
        "_opens", (~null_to_false(continues_run(window))).cast("int")
    )
    with_run_id = flagged.withColumn("_run", F.sum("_opens").over(window))
    return (
        with_run_id.groupBy(*keys, "block", "_run")
        .agg(*_measure_aggregates(measures))
        .drop("_run")
    )


def _pool_boundary_runs(partial_runs: DataFrame, is_interior: Column) -> DataFrame:
    """Set ``block`` to null for partial runs that may cross a block boundary, so they are grouped together."""
    return partial_runs.withColumn("block", when(is_interior, col("block")))


def _merge_across_blocks(
    partial_runs: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge partial runs, spanning slots ``_from`` to ``_to``, that are adjacent across block boundaries."""
    runs = _merge_adjacent_runs(
        _pool_boundary_runs(partial_runs, block_of("_from - 1") == block_of("_to + 1")),
        keys,
        ["_from"],
        lambda window: col("_from") == lag("_to").over(window) + 1,
        {"_from": F.min, "_to": F.max, **measures},
    )
    return runs.select(*keys, *measures, expr("_to - _from + 1 AS slots"))


def slot_runs(
    df: DataFrame, keys: Sequence[str], measures: Measures | None = None
) -> DataFrame:
    """Find the maximal runs of consecutive slots in a subset of grid rows, grouped by ``keys``.

    Returns ``keys``, ``first_ts``, ``last_ts``, the measures and the run length ``slots``.
    """
    measures = {**_SPAN_MEASURES, **(measures or {})}
    row_number = F.row_number().over(Window.partitionBy(*keys, "block").orderBy("slot"))
    with_run_id = df.withColumns(
        {"_run": col("slot") - row_number, "first_ts": col("ts"), "last_ts": col("ts")}
    )
    partial_runs = with_run_id.groupBy(*keys, "block", "_run").agg(
        F.min("slot").alias("_from"),
        F.max("slot").alias("_to"),
        *_measure_aggregates(measures),
    )
    return _merge_across_blocks(partial_runs, keys, measures)


def null_runs(grid: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Find the runs of null slots per ``channel``, in the same format as :func:`slot_runs`.

    ``at_start`` and ``at_end`` flag runs at either end of the series. Run boundaries are detected with a
    bitmask of one bit per channel, so the slots inside a run are never exploded into rows.
    """
    if len(channels) > _MASK_BITS:
        return null_runs(grid, channels[:_MASK_BITS]).union(
            null_runs(grid, channels[_MASK_BITS:])
        )
    mask_sql = " | ".join(
        f"if({identifier(name)} IS NULL, {1 << bit}L, 0L)"
        for bit, name in enumerate(channels)
    )
    masks = grid.selectExpr(*GRID_COLUMNS, f"{mask_sql} AS nulls")
    masks = masks.withColumns(
        {
            "before": lag("nulls", 1, 0).over(block_window()),
            "after": lead("nulls", 1, 0).over(block_window()),
        }
    )
    boundaries = (
        masks.selectExpr("*", "nulls & ~before AS opens", "nulls & ~after AS closes")
        .filter("opens | closes != 0")
        .select("*", posexplode(string_array_literal(channels)).alias("bit", "channel"))
        .filter("bit_get(opens | closes, bit) = 1")
    )

    def build_run_end_sql(name: str) -> str:
        lead_sql = f"lead({name}) OVER (PARTITION BY station, block, bit ORDER BY slot)"
        return f"if(bit_get(closes, bit) = 1, {name}, {lead_sql})"

    partial_runs = boundaries.selectExpr(
        "*",
        f"{build_run_end_sql('slot')} AS _to",
        f"{build_run_end_sql('ts')} AS last_ts",
    )
    partial_runs = partial_runs.filter("bit_get(opens, bit) = 1").selectExpr(
        "*",
        "slot AS _from",
        "ts AS first_ts",
        "slot = first_slot AS at_start",
        "_to = last_slot AS at_end",
    )
    return _merge_across_blocks(
        partial_runs,
        ["station", "channel"],
        {**_SPAN_MEASURES, "at_start": F.max, "at_end": F.max},
    )


def day_runs(
    days: DataFrame, keys: Sequence[str], measures: Measures | None = None
) -> DataFrame:
    """Find the maximal runs of consecutive dates in ``day``, with ``first_day``, ``last_day`` and ``n_days``."""
    runs = slot_runs(
        with_slot_and_block(days, DAY, "day").withColumn("ts", col("day")),
        keys,
        measures,
    )
    return runs.withColumnsRenamed(
        {"first_ts": "first_day", "last_ts": "last_day", "slots": "n_days"}
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta = timedelta(0),
    measures: Measures | None = None,
    block: timedelta = 14 * DAY,
) -> DataFrame:
    """Merge the spans from ``first_ts`` to ``last_ts`` that overlap or are at most ``max_gap`` apart."""
    measures = measures or {}
    first_block = interval_index("first_ts", block)
    last_block = interval_index(col("last_ts") + interval_literal(max_gap), block)
    # Replicate each span to every block it reaches. Only the first copy keeps the measures, to avoid double counting.
    exploded = spans.withColumn("block", explode(sequence(first_block, last_block)))
    exploded = exploded.withColumns(
        {name: when(col("block") == first_block, col(name)) for name in measures}
    )

    def continues_run(window: WindowSpec) -> Column:
        max_previous_end = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return col("first_ts") <= max_previous_end + interval_literal(max_gap)

    all_measures = {**_SPAN_MEASURES, **measures}
    partial_runs = _merge_adjacent_runs(
        exploded, keys, ["first_ts"], continues_run, all_measures
    )
    return _merge_adjacent_runs(
        _pool_boundary_runs(partial_runs, first_block == last_block),
        keys,
        ["first_ts"],
        continues_run,
        all_measures,
    ).drop("block")


def state_runs(
    readings: DataFrame,
    state: str,
    measures: Measures | None = None,
    block: timedelta = DAY,
) -> DataFrame:
    """Find each station's maximal runs of consecutive readings with the same ``state``, ignoring time gaps.

    ``readings`` must have unique timestamps per station. ``is_last`` flags each station's final run.
    """
    all_measures = {**_SPAN_MEASURES, state: F.min, **(measures or {})}

    def continues_run(window: WindowSpec) -> Column:
        return col(state) == lag(state).over(window)

    points = readings.withColumns(
        {
            "block": interval_index("ts", block),
            "first_ts": col("ts"),
            "last_ts": col("ts"),
        }
    )
    partial_runs = _merge_adjacent_runs(
        points, ["station"], ["first_ts"], continues_run, all_measures
    )
    per_block_window = Window.partitionBy("station", "block").orderBy("first_ts")
    has_previous, has_next = (
        offset_fn("first_ts").over(per_block_window).isNotNull()
        for offset_fn in (lag, lead)
    )
    # Two boundary runs from the same block are separated by a state change, so they must not be merged.
    pooled = _pool_boundary_runs(
        partial_runs.withColumn("_cut_off", has_previous), has_previous & has_next
    )
    runs = _merge_adjacent_runs(
        pooled,
        ["station"],
        ["first_ts"],
        lambda window: continues_run(window) & ~col("_cut_off"),
        all_measures,
    )
    return runs.withColumn("is_last", col("block").isNull() & ~has_next).drop("block")
