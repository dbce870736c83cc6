"""Partition time series into blocks of consecutive slots to parallelize order-dependent operations.

A *slot* is an index on a regular time grid, derived from the timestamp. A *block* is 2,016 slots. On
the ten-minute grid that is two weeks starting on a Monday, so no hour, day or week spans two blocks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, expr, sequence

from stationqc.functions.times import interval_index
from stationqc.sources.scratch import materialize_bucketed

BLOCK_SLOTS = 2016
BLOCK_KEYS = ("station", "block")


def block_of(slot_expr: str) -> Column:
    """Return the block index for the slot given by the SQL expression ``slot_expr``."""
    return expr(f"({slot_expr}) DIV {BLOCK_SLOTS}")


def with_slot_and_block(
    df: DataFrame, step: timedelta, time_col: str = "ts"
) -> DataFrame:
    """Add ``slot`` and ``block`` columns derived from the timestamp or date in ``time_col``."""
    slot = interval_index(col(time_col).cast("timestamp_ntz"), step)
    return df.withColumn("slot", slot).withColumn("block", block_of("slot"))


def materialize_blocks(grid: DataFrame, label: str) -> DataFrame:
    """Materialize a grid bucketed by block, so that repeated reads need no recomputation or repartitioning."""
    return materialize_bucketed(grid, label, BLOCK_KEYS, ["slot"])


def block_window() -> WindowSpec:
    """Return a per-block window ordered by slot. Use :func:`with_block_overlap` to read across block boundaries."""
    return Window.partitionBy(*BLOCK_KEYS).orderBy("slot")


def with_block_overlap(grid: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """Extend each block with copies of the preceding ``before`` slots and the following ``after`` slots."""
    first_block = block_of(f"greatest(slot - {after}, first_slot)")
    last_block = block_of(f"least(slot + {before}, last_slot)")
    return grid.withColumn("block", explode(sequence(first_block, last_block)))


def drop_block_overlap(grid: DataFrame) -> DataFrame:
    """Drop the overlap rows added by :func:`with_block_overlap`."""
    return grid.filter(col("block") == block_of("slot"))
