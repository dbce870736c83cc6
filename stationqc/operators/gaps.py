"""Gap length calculation and gap filling on a time grid.

Interpolation is linear in slot position. Trailing nulls are forward-filled, and leading nulls
stay null. All channels share one sort per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lead, lit, struct, when

from stationqc.functions.text import identifier
from stationqc.operators.blocks import (
    BLOCK_KEYS,
    block_window,
    with_block_overlap,
    drop_block_overlap,
)
from stationqc.operators.directions import component_names, with_angles, with_components
from stationqc.operators.spans import lookup_slots

SHORT_GAP_SLOTS = 12

_CHANNELS_PER_MASK = 63
_SLOTS_OF_BLOCK = "PARTITION BY station, block ORDER BY slot"
_BLOCKS_OF_STATION = "PARTITION BY station ORDER BY block"


class _Bracket(NamedTuple):
    """Column names or SQL expressions for the nearest non-null point on each side of a slot."""

    slot_before: str
    value_before: str
    slot_after: str
    value_after: str

    @classmethod
    def names(cls, channel: str, scope: str = "near") -> _Bracket:
        return cls(*(f"_{channel}_{scope}_{field}" for field in cls._fields))

    @classmethod
    def sql(cls, channel: str, scope: str = "near") -> _Bracket:
        return cls(*map(identifier, cls.names(channel, scope)))

    def nearest(self, window: str) -> _Bracket:
        """Return SQL for each field's nearest non-null value in a preceding or following row of ``window``."""
        # An UNBOUNDED FOLLOWING frame would be rescanned for every row; lead() needs only one pass.
        preceding = f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return _Bracket(
            f"last({self.slot_before}) IGNORE NULLS {preceding}",
            f"last({self.value_before}) IGNORE NULLS {preceding}",
            f"lead({self.slot_after}) IGNORE NULLS OVER ({window})",
            f"lead({self.value_after}) IGNORE NULLS OVER ({window})",
        )

    def select_as(self, channel: str, scope: str) -> list[str]:
        return [
            f"{expr} AS {name}" for expr, name in zip(self, self.sql(channel, scope))
        ]


def _valid_slot(channel: str) -> str:
    return f"if({identifier(channel)} IS NULL, NULL, slot)"


def _with_intra_block_brackets(
    grid: DataFrame, channels: Sequence[str], scope: str
) -> DataFrame:
    columns = []
    for name in channels:
        point = (_valid_slot(name), identifier(name))
        columns += (
            _Bracket(*point, *point).nearest(_SLOTS_OF_BLOCK).select_as(name, scope)
        )
    return grid.selectExpr("*", *columns)


def _cross_block_brackets(
    grid: DataFrame, channels: Sequence[str], scope: str
) -> DataFrame:
    """Return each block's nearest non-null points in other blocks (26 rows per station per year)."""
    boundary_aggs, bracket_exprs = [], []
    for name in channels:
        value, slot = identifier(name), _valid_slot(name)
        boundary = _Bracket(
            f"max({slot})",
            f"max_by({value}, {slot})",
            f"min({slot})",
            f"min_by({value}, {slot})",
        )
        boundary_aggs += boundary.select_as(name, "end")
        bracket_exprs += (
            _Bracket.sql(name, "end").nearest(_BLOCKS_OF_STATION).select_as(name, scope)
        )
    return (
        grid.groupBy(*BLOCK_KEYS)
        .agg(*map(F.expr, boundary_aggs))
        .selectExpr(*BLOCK_KEYS, *bracket_exprs)
    )


def with_brackets(grid: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Add the helper columns required by :func:`interpolated` and :func:`gap_length`.

    They hold each channel's nearest non-null point on either side of a slot, at any distance.
    ``grid`` is read twice, so materialize it first if it is expensive to compute.
    """
    intra_block = _with_intra_block_brackets(grid, channels, "inside")
    cross_block = _cross_block_brackets(grid, channels, "outside")
    bracket_exprs = []
    for name in channels:
        candidates = zip(_Bracket.sql(name, "inside"), _Bracket.sql(name, "outside"))
        bracket_exprs += _Bracket(
            *(f"coalesce({intra}, {cross})" for intra, cross in candidates)
        ).select_as(name, "near")
    return intra_block.join(cross_block, list(BLOCK_KEYS)).selectExpr(
        *map(identifier, grid.columns), *bracket_exprs
    )


def _interpolation_sql(channel: str) -> str:
    slot_before, value_before, slot_after, value_after = _Bracket.sql(channel)
    slope = f"({value_after} - {value_before}) / ({slot_after} - {slot_before})"
    return (
        f"coalesce({slope} * (slot - {slot_before}) + {value_before}, {value_before})"
    )


def _gap_length_sql(channel: str) -> str:
    bracket = _Bracket.sql(channel)
    return f"coalesce({bracket.slot_after} - 1, last_slot) - coalesce({bracket.slot_before}, first_slot - 1)"


def interpolated(channel: str) -> Column:
    """Return the channel with gaps of any length filled. Requires :func:`with_brackets`."""
    return F.expr(f"coalesce({identifier(channel)}, {_interpolation_sql(channel)})")


def gap_length(channel: str) -> Column:
    """Return the gap length where the channel is null, otherwise null. Requires :func:`with_brackets`."""
    return F.expr(
        f"if({identifier(channel)} IS NULL, {_gap_length_sql(channel)}, NULL)"
    )


def interpolate(grid: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Fill gaps of any length in ``channels``, including in any block overlap rows."""
    filled = with_brackets(grid, channels).withColumns(
        {name: interpolated(name) for name in channels}
    )
    return filled.select(grid.columns)


def gap_lengths(grid: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Add ``<channel>_gap``: for each null slot, the number of slots in its run of nulls."""
    lengths = (gap_length(name).alias(f"{name}_gap") for name in channels)
    return with_brackets(grid, channels).select(*grid.columns, *lengths)


def _run_boundaries(grid: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Return ``place`` (the channel index) and ``value`` for each value adjacent to a null or a block boundary.

    Non-null flags are packed into one bitmask per slot, so two window expressions cover all channels.
    """
    flags = (
        f"if({identifier(name)} IS NULL, 0L, {1 << i}L)"
        for i, name in enumerate(channels)
    )
    values = f"array({', '.join(map(identifier, channels))}) AS values"
    slots = grid.selectExpr(
        *BLOCK_KEYS,
        "slot",
        "first_slot",
        "last_slot",
        f"{' | '.join(flags)} AS present",
        values,
    )
    prev_mask, next_mask = (
        offset_fn("present", 1, 0).over(block_window()) for offset_fn in (lag, lead)
    )
    with_neighbors = slots.withColumns({"before": prev_mask, "after": next_mask})
    boundaries = with_neighbors.withColumn(
        "ends", F.expr("present & ~(before & after)")
    ).filter("ends != 0")
    exploded = boundaries.selectExpr("*", "posexplode(values) AS (place, value)")
    return exploded.filter("getbit(ends, place) = 1").selectExpr(
        *BLOCK_KEYS,
        "slot",
        "first_slot",
        "last_slot",
        "place",
        "value",
        "getbit(after, place) = 0 AS closes_run",
    )


def _short_gap_values(boundaries: DataFrame, max_gap: int) -> DataFrame:
    """Compute the fill ``value`` for each slot in a gap of at most ``max_gap`` slots after a non-null run."""
    channel_window = Window.partitionBy(*BLOCK_KEYS, "place").orderBy("slot")
    overlapped = with_block_overlap(boundaries, max_gap, max_gap).repartition(
        *BLOCK_KEYS
    )
    paired = overlapped.withColumn(
        "next", lead(struct("slot", "value")).over(channel_window)
    )
    gaps = paired.withColumn(
        "length", F.expr("coalesce(next.slot - 1, last_slot) - slot")
    )
    short_gaps = gaps.filter(f"closes_run AND length BETWEEN 1 AND {max_gap}")
    fill_sql = (
        "coalesce((next.value - value) / (next.slot - slot) * ahead + value, value)"
    )
    slots = short_gaps.withColumn("ahead", explode(F.expr("sequence(1L, length)")))
    return drop_block_overlap(
        slots.selectExpr(
            *BLOCK_KEYS, "slot + ahead AS slot", "place", f"{fill_sql} AS value"
        )
    )


def fill_gaps(
    grid: DataFrame, channels: Sequence[str], max_gap: int = SHORT_GAP_SLOTS
) -> DataFrame:
    """Fill gaps of at most ``max_gap`` slots in ``channels``; longer gaps stay entirely null.

    Only the boundaries of non-null runs are shuffled. Values are interpolated between them and joined back to
    the slots within each block. ``grid`` is read twice, so materialize it first if it is expensive to compute.
    """
    if max_gap < 0:
        raise ValueError("max_gap cannot be negative")
    filled = grid
    for start in range(0, len(channels), _CHANNELS_PER_MASK):
        batch = channels[start : start + _CHANNELS_PER_MASK]
        pivot_sql = ", ".join(
            f"max(if(place = {i}, value, NULL))" for i in range(len(batch))
        )
        gap_values = _short_gap_values(_run_boundaries(grid, batch), max_gap)
        slot_fills = gap_values.groupBy(*BLOCK_KEYS, "slot").agg(
            F.expr(f"array({pivot_sql}) AS _fill")
        )
        fill_exprs = {
            name: F.expr(f"coalesce({identifier(name)}, get(_fill, {i}))")
            for i, name in enumerate(batch)
        }
        filled = (
            lookup_slots(filled, slot_fills, col("_fill"), "_fill")
            .withColumns(fill_exprs)
            .drop("_fill")
        )
    return filled


def fill_gaps_measured_on(
    grid: DataFrame, channel: str, gaps_from: str, max_gap: int
) -> DataFrame:
    """Fill ``channel`` everywhere except in the gaps of ``gaps_from`` that are longer than ``max_gap``.

    Adds ``gap_slots``, the gap lengths of ``gaps_from``. Values that were masked in
    ``channel`` but are present in ``gaps_from`` are interpolated regardless of duration.
    """
    with_gaps = with_brackets(grid, [channel, gaps_from]).withColumn(
        "gap_slots", gap_length(gaps_from)
    )
    fill_expr = when(coalesce("gap_slots", lit(0)) <= max_gap, interpolated(channel))
    return with_gaps.withColumn(channel, fill_expr).select(*grid.columns, "gap_slots")


def fill_gaps_circular(
    grid: DataFrame,
    directions: Sequence[str],
    max_gap: int = SHORT_GAP_SLOTS,
    wrap: bool = False,
) -> DataFrame:
    """Fill short gaps in directions by interpolating sine and cosine, which handles wraparound at north."""
    filled = fill_gaps(
        with_components(grid, directions), component_names(directions), max_gap
    )
    return with_angles(filled, directions, wrap).select(grid.columns)
