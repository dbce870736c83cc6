"""Distinguish snow from vegetation and correct for ground level drift during the year.

The distance sensor reports any surface above the lowest one as snow, so summer vegetation and mast
subsidence both look like snow. This module uses radiation and temperature to identify snow-covered
days, then estimates the ground level from the snow-free days and from field depth measurements.

All windows run over one row per station and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    try_divide,
    when,
)

from stationqc.channels import SNOW_CHANNELS, SOIL_MOISTURE
from stationqc.functions.masks import null_to_false
from stationqc.functions.times import DAY, calendar_date, water_year
from stationqc.models.snow_cover import daily_surface
from stationqc.operators.blocks import BLOCK_KEYS
from stationqc.operators.grid import stored_grid
from stationqc.operators.resample import resample
from stationqc.operators.runs import day_runs
from stationqc.plans.snow import ground_level, materialize_screened_distance

SMOOTHING_DAYS = 3
# Maximum ground level shift, relative to other days, that vegetation and mast subsidence can explain.
GROUND_TOLERANCE_M = 0.6


def _evidence_score(
    value: Column, bare_at: float, snow_at: float, weight: float
) -> Column:
    """Return a clamped linear score from ``-weight`` at ``bare_at`` to ``weight`` at ``snow_at``, or 0 for null."""
    scaled = 2 * (value - bare_at) / (snow_at - bare_at) - 1
    return when(value.isNull(), 0.0).otherwise(
        greatest(lit(-1.0), least(lit(1.0), scaled)) * weight
    )


def _snow_evidence() -> Column:
    """Return a score that is positive for snow. Depth is weak, positive-only evidence above vegetation height."""
    return (
        _evidence_score(col("albedo"), bare_at=0.25, snow_at=0.55, weight=3.0)
        + _evidence_score(col("surface_c"), bare_at=4.0, snow_at=-2.0, weight=0.5)
        + _evidence_score(col("soil_c"), bare_at=4.0, snow_at=1.0, weight=1.0)
        + _evidence_score(col("seen_share"), bare_at=0.0, snow_at=1.0, weight=1.5)
        + greatest(
            _evidence_score(col("fixed_depth"), bare_at=0.0, snow_at=0.6, weight=1.0),
            lit(0.0),
        )
    )


def _station_day_window() -> WindowSpec:
    return Window.partitionBy("station").orderBy("day")


def _daily_observations(observations: DataFrame) -> DataFrame:
    deduplicated = observations.select(
        "obs_id", "station", "observed_at", "depth_m", "snow_present"
    ).distinct()
    # The lower median is always an observed value, never an average of two recorded in different units.
    depth = expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY if(depth_m >= 0, depth_m, NULL))"
    )
    return deduplicated.groupBy(
        "station", calendar_date("observed_at").alias("day")
    ).agg(
        avg(col("snow_present").cast("int")).alias("seen_share"),
        depth.alias("seen_depth"),
    )


def snow_days(records: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the median ``distance_m`` and a ``snow_covered`` flag for each day in a station's time range.

    ``fixed_depth`` is the depth relative to the water year's constant ground level, ``fixed_ground_m``.
    Each day's evidence is lightly smoothed with the adjacent days. On days without evidence, the previous
    state is forward-filled.
    """
    screened = materialize_screened_distance(stored_grid(records, SNOW_CHANNELS))
    distances = resample(
        screened, {"distance_m": F.median("distance_m")}, DAY, BLOCK_KEYS
    )
    ground = ground_level(screened).selectExpr(
        "station", "water_year", "ground_m AS fixed_ground_m"
    )
    # Soil moisture is not used as evidence here, so the input does not need that channel.
    surface = daily_surface(records.withColumn(SOIL_MOISTURE, lit(None).cast("double")))
    daily = (
        distances.withColumns(
            {"day": calendar_date("ts"), "water_year": water_year("ts")}
        )
        .join(ground, ["station", "water_year"])
        .join(surface, ["station", "day"], "left")
        .join(_daily_observations(observations), ["station", "day"], "left")
        .withColumn("fixed_depth", col("fixed_ground_m") - col("distance_m"))
        .withColumn("evidence", _snow_evidence())
    )
    smoothed = 3 * col("evidence") + F.sum("evidence").over(
        _station_day_window().rowsBetween(-1, 1)
    )
    classified = daily.withColumn("verdict", when(col("evidence") != 0, smoothed > 0))
    return classified.withColumns(
        {
            "has_evidence": col("verdict").isNotNull(),
            "snow_covered": null_to_false(
                last("verdict", ignorenulls=True).over(_station_day_window())
            ),
        }
    )


def _interpolate_anchors(anchor_col: str) -> Column:
    """Linearly interpolate nulls in ``anchor_col``, filling leading and trailing nulls with the nearest value."""
    anchor_day = when(col(anchor_col).isNotNull(), col("day"))
    windows = (
        _station_day_window(),
        Window.partitionBy("station").orderBy(desc("day")),
    )
    prev_value, next_value = (
        last(anchor_col, ignorenulls=True).over(window) for window in windows
    )
    prev_day, next_day = (
        last(anchor_day, ignorenulls=True).over(window) for window in windows
    )
    fraction = try_divide(datediff("day", prev_day), datediff(next_day, prev_day))
    return coalesce(
        prev_value + (next_value - prev_value) * fraction, prev_value, next_value
    )


def _with_observed_ground(daily: DataFrame) -> DataFrame:
    """Add ``seen_ground``, the distance to the ground implied by a day's field depth, where it is plausible.

    Depths are sometimes recorded in centimetres, so the implied ground is validated against the station's
    snow-free days or, if it has none, against the level most of its observations agree on. Outliers are ignored.
    """
    distance = col("distance_m")
    depth = col("seen_depth")
    by_station = Window.partitionBy("station")
    levels = daily.withColumns(
        {"bare": when(~col("snow_covered"), distance), "implied": distance + depth}
    )
    levels = levels.withColumns(
        {
            "bare": _interpolate_anchors("bare"),
            "usual": F.median("implied").over(by_station),
        }
    )
    n_inliers = count_if(
        F.abs(col("implied") - col("usual")) <= GROUND_TOLERANCE_M / 2
    ).over(by_station)
    consensus = when(
        (n_inliers > 1) & (2 * n_inliers > count("implied").over(by_station)),
        col("usual"),
    )
    expected = greatest("fixed_ground_m", coalesce("bare", consensus))
    valid_ground = when(
        F.abs(col("implied") - expected) <= GROUND_TOLERANCE_M, col("implied")
    )
    return levels.select(*daily.columns, valid_ground.alias("seen_ground"))


def _with_drift_corrected_ground(daily: DataFrame) -> DataFrame:
    has_snow = col("snow_covered")
    distance = col("distance_m")
    window = _station_day_window().rowsBetween(-SMOOTHING_DAYS, SMOOTHING_DAYS)
    # Smooth snow-free days and field depths separately, because snow flattens standing autumn vegetation.
    levels = when(
        has_snow, collect_list(when(has_snow, col("seen_ground"))).over(window)
    ).otherwise(collect_list(when(~has_snow, distance)).over(window))
    median = expr(
        "(get(levels, int((size(levels) - 1) / 2)) + get(levels, int(size(levels) / 2))) / 2"
    )
    anchored = (
        _with_observed_ground(daily)
        .withColumn("levels", sort_array(levels))
        .withColumn("anchor", median)
    )
    interpolated = anchored.withColumn("traced", _interpolate_anchors("anchor"))
    basis = (
        when(col("traced").isNull(), "water_year")
        .when(col("anchor").isNull(), "interpolated")
        .when(has_snow, "field_depth")
        .otherwise("bare_surface")
    )
    ground = coalesce("traced", "fixed_ground_m")
    depth = when(
        distance.isNotNull(),
        when(has_snow & (ground > distance), ground - distance).otherwise(0.0),
    )
    return interpolated.withColumns(
        {"ground_m": ground, "ground_basis": basis, "snow_depth": depth}
    )


def drift_corrected_depth(daily: DataFrame) -> DataFrame:
    """Compute daily snow depth from :func:`snow_days`, corrected for vegetation and mast subsidence.

    ``ground_basis`` gives the source of ``ground_m``. ``drift_m`` is the bias a fixed ground level would
    add to the depth. ``snow_depth`` is 0 on snow-free days and null on days without a distance.
    """
    return _with_drift_corrected_ground(daily).selectExpr(
        "station",
        "day",
        "snow_covered",
        "distance_m",
        "ground_m",
        "ground_basis",
        "fixed_ground_m - ground_m AS drift_m",
        "fixed_depth",
        "snow_depth",
    )


def snow_seasons(daily: DataFrame) -> DataFrame:
    """Return one row per continuous snow period in :func:`snow_days`; ``is_main`` flags a water year's longest.

    ``start_seen`` and ``end_seen`` are false when the true start or end falls outside the data or in an outage.
    """
    known_bare = col("has_evidence") & ~col("snow_covered")
    flagged = _with_drift_corrected_ground(daily).withColumns(
        {
            "start_seen": null_to_false(lag(known_bare).over(_station_day_window())),
            "end_seen": col("has_evidence")
            & null_to_false(lead(known_bare).over(_station_day_window())),
            "peak_depth": col("snow_depth"),
            "days_without_evidence": (~col("has_evidence")).cast("int"),
        }
    )
    aggregations = {
        "start_seen": F.max,
        "end_seen": F.max,
        "peak_depth": F.max,
        "days_without_evidence": F.sum,
    }
    periods = day_runs(flagged.filter("snow_covered"), ["station"], aggregations)
    periods = periods.withColumn("water_year", water_year("last_day"))
    by_length = Window.partitionBy("station", "water_year").orderBy(
        desc("n_days"), "first_day"
    )
    is_main = (row_number().over(by_length) == 1).alias("is_main")
    return periods.select(
        "station",
        "water_year",
        "first_day",
        "last_day",
        "n_days",
        is_main,
        *aggregations,
    )
