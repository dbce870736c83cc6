"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, median

from stationqc.operators.columns import drop_missing
from stationqc.operators.joins import join_summary
from stationqc.sources.scratch import materialize

VALUES_PER_TASK = 100_000

_MIN_CELLS, _MAX_CELLS = 16, 500


def _narrow_median_bounds(
    bounded: DataFrame, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Narrow each group's ``low`` and ``high`` around the median; ``inside`` counts the values between the old bounds.

    A quantile sketch splits those values into equal-frequency bins. The new bounds keep two bins on either
    side of the median bin, a margin larger than the sketch's approximation error.
    """
    value_in_bounds = "if(value > low AND value < high, value, NULL)"
    quantiles = ", ".join(f"{i / n_bins}D" for i in range(n_bins + 1))
    group_stats = bounded.groupBy(*keys, "low", "high").agg(
        expr("count(*) / 2 - count_if(value <= low) AS middle_rank"),
        expr(f"count({value_in_bounds}) AS inside"),
        expr(
            f"percentile_approx({value_in_bounds}, array({quantiles}), {10 * n_bins}) AS edges"
        ),
    )
    median_bin = f"if(inside > {n_bins}, int({n_bins} * least(greatest(middle_rank / inside, 0), 1)), NULL)"
    return group_stats.withColumn("cell", expr(median_bin)).selectExpr(
        *keys,
        "inside",
        "coalesce(get(edges, cell - 2), low) AS low",
        "coalesce(get(edges, cell + 3), high) AS high",
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` per ``keys``, averaging the middle two values for even counts.

    Spark's built-in median holds all distinct values of a group in one task. For large groups, each pass
    first narrows the bounds around the median about a hundredfold, until at most ``values_per_task`` values lie
    between them. Clamping all other values to those bounds preserves the median. Reads ``df`` several times.
    """
    if values_per_task < _MIN_CELLS:
        raise ValueError(f"values_per_task must be at least {_MIN_CELLS}")
    values = drop_missing(df, [value_col]).select(
        *keys, col(value_col).cast("double").alias("value")
    )
    exceeds_limit = col("inside") > values_per_task
    large_groups = (
        values.groupBy(*keys).agg(count("*").alias("inside")).filter(exceeds_limit)
    )
    bounds = materialize(
        large_groups.selectExpr("*", "double('-inf') AS low", "double('inf') AS high"),
        "limits",
    )
    if n_large_groups := bounds.count():
        with_bounds = partial(
            join_summary, values, on=keys, spread_by=["value"], at_most=n_large_groups
        )
        while not bounds.filter(exceeds_limit).isEmpty():
            bounds = materialize(
                _narrow_median_bounds(
                    with_bounds(bounds), keys, min(_MAX_CELLS, values_per_task)
                ),
                "limits",
            )
        values = with_bounds(bounds, how="left").selectExpr(
            *keys, "least(greatest(value, low), high) AS value"
        )
    return values.groupBy(*keys).agg(median("value").alias("median"))
