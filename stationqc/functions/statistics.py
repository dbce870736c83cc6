"""Aggregates that remain well defined for constant series, such as those from stuck sensors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def stable_mean(value: Column | str) -> Column:
    """Aggregate: the mean, without floating-point error when all values are equal."""
    return when(has_multiple_values(value), avg(value)).otherwise(F.min(value))


def correlation(left: Column | str, right: Column | str) -> Column:
    """Aggregate: the Pearson correlation; returns null instead of raising if either series is constant."""
    denominator = sqrt(regr_sxx(left, right) * regr_syy(left, right))
    return when(
        has_multiple_values(left) & has_multiple_values(right),
        try_divide(regr_sxy(left, right), denominator),
    )


def root_mean_square(value: Column) -> Column:
    """Aggregate: the root mean square (RMS)."""
    return sqrt(avg(value * value))
