"""Circular statistics using unit vectors, so that 350 and 10 degrees average to north rather than south."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, avg, cos, hypot, lit, pmod, sin, when


def angle_to_components(degrees: Column | str) -> tuple[Column, Column]:
    """Return the sine and cosine of an angle in degrees."""
    radians = F.radians(degrees)
    return sin(radians), cos(radians)


def components_to_angle(
    sine: Column | str, cosine: Column | str, wrap: bool = False
) -> Column:
    """Return the angle of a vector in degrees, within [-180, 180], or [0, 360) if ``wrap`` is set."""
    angle = F.degrees(atan2(sine, cosine))
    return pmod(angle, lit(360.0)) if wrap else angle


def circular_mean(degrees: Column | str, wrap: bool = False) -> Column:
    """Aggregate: the direction of the mean unit vector, not weighted by speed."""
    sine, cosine = angle_to_components(degrees)
    return components_to_angle(avg(sine), avg(cosine), wrap)


def mean_resultant_length(degrees: Column | str) -> Column:
    """Aggregate: the length of the mean unit vector, from 0 (no prevailing direction) to 1 (constant direction)."""
    sine, cosine = angle_to_components(degrees)
    length = hypot(avg(sine), avg(cosine))
    return when(length > 1, 1.0).otherwise(length)


def angle_difference(left: Column, right: Column) -> Column:
    """Return ``left - right`` in degrees, wrapped to [-180, 180)."""
    return pmod(left - right + 180, lit(360.0)) - 180
