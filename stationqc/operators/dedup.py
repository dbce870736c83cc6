"""Deduplicate records by station and timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, row_number

Keep = Literal["first", "last"]

# The timestamp comes first because it is the more selective sort prefix.
TIME_KEYS = ("ts", "station")
RECORD_ORDER = ("seq",)
FILE_ORDER = ("file_id", "line_no")
CSV_ORDER = ("csv_id", "row_no")


def dedup_sort_keys(
    order_by: Sequence[str], keep: Keep, retained_first: bool = True
) -> list[Column]:
    """Return sort keys that put the retained row first among its duplicates, or last if not ``retained_first``."""
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    direction = asc if (keep == "first") == retained_first else desc
    return [direction(name) for name in order_by]


def deduplicate(
    records: DataFrame, order_by: Sequence[str] = RECORD_ORDER, keep: Keep = "last"
) -> DataFrame:
    """Keep the last (or first) whole row by ``order_by`` per station and timestamp, even if its values are null.

    Spark also applies the rank limit before the shuffle, so each key shuffles at most one row per
    input partition, however many duplicates it has.
    """
    window = Window.partitionBy(*TIME_KEYS).orderBy(*dedup_sort_keys(order_by, keep))
    return (
        records.withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )
