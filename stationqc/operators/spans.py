"""Joins that attach narrow tables to a block-partitioned grid without shuffling the grid.

Spark reuses a partitioning only if the equi-join keys are exactly the partitioning keys. These joins therefore
use only station and block as join keys, then match each slot against the few spans in its block.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    sequence,
    sort_array,
    struct,
)

from stationqc.operators.blocks import BLOCK_KEYS, BLOCK_SLOTS, block_of

# Slots packed into one row in `lookup_slots`, with one bit of a long per slot. Must divide the block size.
_CHUNK_SLOTS = 63


def _join_in_blocks(
    grid: DataFrame, other: DataFrame, how: str, strategy: str, *conditions: Column
) -> DataFrame:
    key_aliases = {name: f"_{name}" for name in BLOCK_KEYS}
    same_block = [col(name) == col(alias) for name, alias in key_aliases.items()]
    right = other.withColumnsRenamed(key_aliases).hint(strategy)
    return grid.join(right, [*same_block, *conditions], how).drop(*key_aliases.values())


def join_spans(
    grid: DataFrame, spans: DataFrame, how: Literal["inner", "left"] = "left"
) -> DataFrame:
    """Range-join each slot to its station's span from ``from_slot`` through ``to_slot``, adding the other columns.

    Each span is replicated to every block it overlaps. Intended for spans of a day or more.
    """
    exploded = spans.withColumn(
        "block", explode(sequence(block_of("from_slot"), block_of("to_slot")))
    )
    in_span = expr("slot BETWEEN from_slot AND to_slot")
    return _join_in_blocks(grid, exploded, how, "shuffle_hash", in_span).drop(
        "from_slot", "to_slot"
    )


def _pack_values(position: str, value: Column) -> list[Column]:
    """Return aggregates for a presence bitmask, with one bit per ``position``, and the values sorted by position."""
    sorted_entries = sort_array(
        collect_list(struct(expr(position).alias("place"), value.alias("value")))
    )
    return [
        expr(f"bit_or(shiftleft(1L, int({position})))").alias("_present"),
        sorted_entries["value"].alias("_values"),
    ]


def _get_packed_value(bitmask: str, values: str, position: str) -> Column:
    """Return the value at ``position`` in the output of :func:`_pack_values`, or null if there is none."""
    bit = f"shiftleft(1L, int({position}))"
    return expr(
        f"if({bitmask} & {bit} != 0, get({values}, bit_count({bitmask} & ({bit} - 1))), NULL)"
    )


def lookup_slots(
    grid: DataFrame, lookup: DataFrame, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with ``value`` from the unique ``lookup`` row matching station, block and slot, or null.

    Adjacent rows are packed into chunks, and each block's chunks into one row, so values are accessed by
    index without a search. If both sides are already partitioned by block, no shuffle is needed.
    """
    chunk_index = f"slot % {BLOCK_SLOTS} DIV {_CHUNK_SLOTS}"
    position = f"slot % {_CHUNK_SLOTS}"
    chunks = lookup.groupBy(*BLOCK_KEYS, expr(chunk_index).alias("_chunk")).agg(
        *_pack_values(position, value)
    )
    blocks = chunks.groupBy(*BLOCK_KEYS).agg(
        *_pack_values("_chunk", struct("_present", "_values"))
    )
    joined = _join_in_blocks(grid, blocks, "left", "merge").withColumn(
        "_chunk", _get_packed_value("_present", "_values", chunk_index)
    )
    return joined.select(
        *grid.columns,
        _get_packed_value("_chunk._present", "_chunk._values", position).alias(name),
    )
