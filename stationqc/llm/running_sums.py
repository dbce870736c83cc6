"""Distributed prefix sums that avoid moving the whole table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from stationqc.sources.scratch import materialize


def assign_range_buckets(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition and materialize ``rows``, adding a ``bucket`` column that is non-decreasing in ``order``."""
    return materialize(
        rows.repartitionByRange(*order).withColumn("bucket", spark_partition_id()),
        "ranges",
    )


def with_exclusive_prefix_sums(
    rows: DataFrame, by: Sequence[str], order: Sequence, **amounts: Column
) -> DataFrame:
    """Add the exclusive prefix sum of each amount within each ``by`` group, ordered by ``bucket`` and then ``order``.

    Row-level windows are partitioned by bucket; the group-level window only processes one total per bucket.
    """
    keys = [*by, "bucket"]
    preceding_buckets = (
        Window.partitionBy(*by)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = rows.groupBy(*keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = totals.select(
        *keys,
        *(
            zeroifnull(F.sum(name).over(preceding_buckets)).alias(name)
            for name in amounts
        ),
    )
    return rows.join(offsets, keys).withColumns(
        {
            name: col(name) + zeroifnull(F.sum(amount).over(preceding_rows))
            for name, amount in amounts.items()
        }
    )
