"""Physical formulas used to correct and cross-check sensor readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt, when

ZERO_CELSIUS_K = 273.15
STEFAN_BOLTZMANN = 5.67e-8

# Incoming shortwave threshold, in W/m2, above which albedo is meaningful.
DAYLIGHT_WM2 = 50.0


def sound_speed_ratio(air_c: Column) -> Column:
    """Return the speed of sound relative to that at 0 degrees Celsius, or null below absolute zero."""
    return when(
        air_c >= -ZERO_CELSIUS_K, sqrt((air_c + ZERO_CELSIUS_K) / ZERO_CELSIUS_K)
    )


def blackbody_emission(surface_c: Column) -> Column:
    """Return the longwave radiation, in W/m2, of a black body at ``surface_c`` degrees Celsius."""
    return F.pow(surface_c + ZERO_CELSIUS_K, 4) * STEFAN_BOLTZMANN


def albedo(incoming: Column, reflected: Column) -> Column:
    """Aggregate: the ratio of reflected to incoming shortwave in daylight; null if there are no daylight readings."""
    is_valid = (incoming > DAYLIGHT_WM2) & reflected.isNotNull()
    return F.sum(when(is_valid, reflected)) / F.sum(when(is_valid, incoming))
