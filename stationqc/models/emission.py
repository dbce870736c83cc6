"""Validate infrared thermometer readings against the longwave radiation emitted by the same surface."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regr_intercept, regr_slope

from stationqc.channels import INFRARED, LONGWAVE_OUT
from stationqc.functions.masks import mask_range
from stationqc.functions.physics import blackbody_emission
from stationqc.functions.statistics import correlation, root_mean_square
from stationqc.operators.grid import regularize
from stationqc.operators.joins import join_summary
from stationqc.plans.longwave import screen_longwave
from stationqc.sources.scratch import materialize

SURFACE_RANGE_C = (-20.0, 80.0)


def emission_model(records: DataFrame, min_slots: int = 30) -> DataFrame:
    """Regress measured longwave on black-body emission per station, and return the coefficients and fit metrics.

    A healthy sensor pair has a slope and an ``r_squared`` near 1. Residuals are computed in a second pass,
    because deriving them from sums of squares suffers catastrophic cancellation when the fit is good.
    """
    screened = screen_longwave(regularize(records, [LONGWAVE_OUT, INFRARED]))
    emission = blackbody_emission(mask_range(INFRARED, *SURFACE_RANGE_C))
    points = screened.select(
        "station", "ts", emission.alias("x"), col(LONGWAVE_OUT).alias("y")
    )
    points = materialize(points.dropna(), "emission")
    fits = points.groupBy("station").agg(
        count("*").alias("slots"),
        regr_slope("y", "x").alias("slope"),
        regr_intercept("y", "x").alias("intercept"),
        F.pow(correlation("y", "x"), 2).alias("r_squared"),
    )
    fits = fits.filter((col("slots") >= min_slots) & col("r_squared").isNotNull())
    rmse = root_mean_square(expr("y - intercept - slope * x")).alias("rms_error")
    fits_with_rmse = join_summary(points, fits).groupBy(*fits.columns).agg(rmse)
    return fits_with_rmse.select(
        "station", "slots", "slope", "intercept", "rms_error", "r_squared"
    )
