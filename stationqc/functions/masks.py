"""Value-level quality checks. *Masking* sets a value to null without dropping its row.

All thresholds are exclusive, and a check evaluates to false if a value it needs is null.
Checks that use earlier slots take a time-ordered window over a dense grid, such as
:func:`stationqc.operators.blocks.block_window`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, when

from stationqc.functions.text import identifier

# Thresholds for ultrasonic distance (metres) and longwave peaks (W/m2).
NOISE_LIMIT = 0.04
NEAR_ZERO = 0.001
PEAK_LIMIT = 1000.0


def null_to_false(condition: Column) -> Column:
    """Return ``condition`` with nulls replaced by false."""
    return condition.eqNullSafe(True)


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return expr(
        " + ".join(["0", *(f"int({identifier(name)} IS NOT NULL)" for name in columns)])
    )


def mask_range(
    name: str, above: float | None = None, below: float | None = None
) -> Column:
    """Mask values of the named column that are not strictly between the bounds; ``None`` means unbounded."""
    column = identifier(name)
    conditions = [
        f"{column} {op} double('{bound}')"
        for op, bound in ((">", above), ("<", below))
        if bound is not None
    ]
    return expr(
        f"CASE WHEN {' AND '.join(conditions)} THEN {column} END"
        if conditions
        else column
    )


def has_low_stddev(stddev: Column, limit: float = NOISE_LIMIT) -> Column:
    """Check that the logger-reported standard deviation for the slot is non-null and below ``limit``."""
    return null_to_false(stddev < limit)


def is_above_tolerance(value: Column, tolerance: float = NEAR_ZERO) -> Column:
    """Check that ``value`` is non-null and above ``tolerance``."""
    return null_to_false(value > tolerance)


def flag_extreme(value: Column, limit: float = PEAK_LIMIT) -> Column:
    """Return 1 where the magnitude of ``value`` exceeds ``limit``, otherwise 0 (including for nulls)."""
    return null_to_false(F.abs(value) > limit).cast("int")


def diff_from_previous(value: Column, window: WindowSpec) -> Column:
    """Return ``value`` minus the previous slot's value, or null if either is null."""
    return value - lag(value).over(window)


def passes_step_check(value: Column, limit: float, window: WindowSpec) -> Column:
    """Check that the absolute change from the previous slot is non-null and below ``limit``.

    As a result, the first slot, the slot after a gap and the slot after a spike also fail.
    """
    return null_to_false(F.abs(diff_from_previous(value, window)) < limit)


def follows_peak(flag: Column, n_slots: int, window: WindowSpec) -> Column:
    """Check whether ``flag`` is 1 in this slot or the previous ``n_slots - 1``; false until the window is full."""
    trailing_window = window.rowsBetween(1 - n_slots, 0)
    return (count(flag).over(trailing_window) == n_slots) & (
        F.max(flag).over(trailing_window) == 1
    )


def mask_above_envelope(
    value: Column, baseline: Column, spread: Column, multiplier: float = 2.0
) -> Column:
    """Mask ``value`` unless it is strictly below ``baseline + multiplier * spread``; there is no lower bound."""
    return when(value < baseline + spread * multiplier, value)
