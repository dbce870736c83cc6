"""Sigma clipping: iteratively remove outliers until none remain.

Each iteration only narrows a group's accepted range, so the distinct values and their counts are
sufficient. Low-cardinality groups are clipped in a single task. Larger groups are never collected
into one task: each iteration runs as a distributed aggregation. Both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, isnan, least

from stationqc.channels import LONGWAVE_OUT
from stationqc.functions.masks import null_to_false
from stationqc.functions.times import month_start
from stationqc.operators.columns import drop_missing
from stationqc.operators.joins import join_summary
from stationqc.plans.readings import latest_readings
from stationqc.sources.scratch import materialize, materialize_with_metrics

VALUES_PER_TASK = 50_000

_RESULT_SCHEMA = "rounds int, kept bigint, removed bigint, mean double, std double"
_TIE_TOLERANCE = 1e-12

Number = TypeVar("Number", float, Column)


def _accepted_range(
    mean: Number, abs_mean: Number, std: Number, sigmas: float
) -> tuple[Number, Number]:
    """Return the clipping bounds, padded so that rounding error cannot remove a value exactly ``sigmas`` away."""
    half_width = std * sigmas + (abs_mean + std * sigmas) * _TIE_TOLERANCE
    return mean - half_width, mean + half_width


def _clip_in_pandas(counts: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    def clip_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = group["value"].to_numpy()
        weights = group["count"].to_numpy()
        total, iterations = weights.sum(), 0
        while True:
            n_kept = weights.sum()
            mean = np.average(values, weights=weights)
            std = (
                np.sqrt(np.sum(weights * (values - mean) ** 2) / (n_kept - 1))
                if n_kept > 1
                else np.nan
            )
            low, high = _accepted_range(mean, abs(mean), std, sigmas)
            is_outlier = (values < low) | (values > high)
            if not is_outlier.any():
                return pd.DataFrame(
                    [(*key, iterations, n_kept, total - n_kept, mean, std)]
                )
            values = values[~is_outlier]
            weights = weights[~is_outlier]
            iterations = iterations + 1

    return counts.groupBy(*keys).applyInPandas(
        clip_group, f"{counts.select(*keys).schema.toDDL()}, {_RESULT_SCHEMA}"
    )


def _accepted_moments(
    counts: DataFrame, groups: DataFrame, keys: Sequence[str], n_groups: int
) -> DataFrame:
    """Add the mean, standard deviation, count, min and max of each group's values between ``low`` and ``high``."""

    def aggregate_in_range(summary: DataFrame, *agg_exprs: str) -> DataFrame:
        joined = join_summary(
            counts, summary, keys, spread_by=["value"], at_most=n_groups
        )
        return (
            joined.where("value BETWEEN low AND high")
            .groupBy(*summary.columns)
            .agg(*map(expr, agg_exprs))
        )

    return aggregate_in_range(
        aggregate_in_range(groups, "sum(count * value) / sum(count) AS mean"),
        "sqrt(try_divide(sum(count * pow(value - mean, 2)), sum(count) - 1)) AS std",
        "sum(count) AS kept",
        "min(value) AS smallest",
        "max(value) AS largest",
    )


def _clip_distributed(
    counts: DataFrame, groups: DataFrame, keys: Sequence[str], sigmas: float
) -> Iterator[DataFrame]:
    """Yield the results of the groups that converge in each iteration."""
    low, high = _accepted_range(col("mean"), F.abs("mean"), col("std"), sigmas)
    low = greatest("low", low)
    high = least("high", high)
    has_outliers = null_to_false(
        (col("smallest") < low) | (col("largest") > high)
    ) & ~isnan(low)
    active = groups.selectExpr(
        *keys, "total", "double('-inf') AS low", "double('inf') AS high"
    )
    iterations = 0
    while n_groups := active.count():
        state = materialize(
            _accepted_moments(counts, active, keys, n_groups), "clipping"
        )
        yield state.where(~has_outliers).selectExpr(
            *keys,
            f"{iterations} AS rounds",
            "kept",
            "total - kept AS removed",
            "mean",
            "std",
        )
        active = state.where(has_outliers).select(
            *keys, "total", low.alias("low"), high.alias("high")
        )
        iterations += 1


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float = 3.0,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` sample standard deviations from their group's mean.

    Returns, per group, the number of iterations that removed values (``rounds``), the ``kept`` and
    ``removed`` counts, and the ``mean`` and ``std`` of the remaining values.
    """
    if sigmas < 1:
        raise ValueError(
            "sigmas must be at least 1, or a pass could remove every value"
        )
    values = drop_missing(df, [value_col]).select(*keys, col(value_col).alias("value"))
    counts = materialize(values.groupBy(*keys, "value").count(), "value-counts")
    sizes = counts.groupBy(*keys).agg(
        count("*").alias("n_values"), F.sum("count").alias("total")
    )
    large_groups, n_large = materialize_with_metrics(
        sizes.where(col("n_values") > values_per_task), "large-groups"
    )
    small_group_counts = join_summary(
        counts, large_groups, keys, "left_anti", spread_by=["value"], at_most=n_large
    )
    result = _clip_in_pandas(small_group_counts, keys, sigmas)
    for converged in _clip_distributed(counts, large_groups, keys, sigmas):
        result = result.unionByName(converged)
    return result


def clip_longwave(records: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Sigma-clip the down-facing longwave readings per station and calendar month."""
    readings = latest_readings(records, [LONGWAVE_OUT]).withColumn(
        "month_start", month_start("ts")
    )
    clipped = sigma_clip(readings, ["station", "month_start"], LONGWAVE_OUT, sigmas)
    return clipped.withColumnsRenamed({"mean": "mean_wm2", "std": "std_wm2"})
