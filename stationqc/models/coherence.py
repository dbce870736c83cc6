"""Find stations with correlated temperatures, to group them for cross-checks and to fill long gaps.

``hourly`` is the result of :func:`stationqc.plans.neighbors.hourly_air`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    min_by,
    regr_intercept,
    regr_slope,
    struct,
    when,
    zeroifnull,
)

from stationqc.functions.statistics import correlation
from stationqc.functions.times import HOUR
from stationqc.operators.graph import connected_components
from stationqc.operators.grid import reindex, time_extent, time_grid
from stationqc.operators.joins import join_summary
from stationqc.operators.pairs import nearby_pairs, paired_values, same_site_pairs
from stationqc.sources.scratch import materialize

# Round correlations to this many digits when ranking, so that floating-point noise does not break ties.
_CORRELATION_DIGITS = 12


def fit_pairwise_regressions(
    hourly: DataFrame, pairs: DataFrame, min_hours: int
) -> DataFrame:
    """Compute each pair's ``correlation`` and the least-squares regression of the station on its partner.

    Pairs with fewer than ``min_hours`` shared hours, or in which either series is constant, are excluded.
    """
    return (
        paired_values(hourly, hourly, pairs, "air_c", HOUR)
        .groupBy("station", "partner")
        .agg(
            count("*").alias("shared_hours"),
            correlation("value", "partner_value").alias("correlation"),
            regr_slope("value", "partner_value").alias("slope"),
            regr_intercept("value", "partner_value").alias("intercept"),
        )
        .filter((col("shared_hours") >= min_hours) & col("correlation").isNotNull())
    )


def coherent_groups(
    records: DataFrame,
    hourly: DataFrame,
    stations: DataFrame,
    max_distance_m: float = 25_000.0,
    min_hours: int = 12,
    min_correlation: float = 0.9,
) -> DataFrame:
    """Assign each station in ``records`` to a connected component of nearby, highly correlated stations."""
    hourly = materialize(hourly, "hourly-air")
    reporting_stations = stations.join(hourly.select("station").distinct(), "station")
    fits = fit_pairwise_regressions(
        hourly, nearby_pairs(reporting_stations, max_distance_m), min_hours
    )
    edges = materialize(
        fits.filter(col("correlation") >= min_correlation).select("station", "partner"),
        "links",
    )
    groups = connected_components(edges, "station", "partner").withColumnRenamed(
        "node", "station"
    )
    degrees = (
        edges.selectExpr("explode(array(station, partner)) AS station")
        .groupBy("station")
        .count()
    )
    members = (
        records.select("station")
        .distinct()
        .join(groups, "station", "left")
        .join(degrees, "station", "left")
    )
    members = members.withColumns(
        {"group_id": coalesce("component", "station"), "links": zeroifnull("count")}
    )
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return members.join(sizes, "group_id").select(
        "station", "group_id", "group_size", "links"
    )


def regression_fill(
    hourly: DataFrame, stations: DataFrame, min_hours: int = 12
) -> DataFrame:
    """Impute each missing hour in a station's time range from the best-correlated same-site station with a value."""
    hourly = materialize(hourly, "hourly-air")
    fits = fit_pairwise_regressions(
        hourly, same_site_pairs(stations), min_hours
    ).withColumnRenamed("partner", "donor")
    fits = fits.withColumn(
        "rank", struct(-F.round("correlation", _CORRELATION_DIGITS), "donor")
    )
    gaps = (
        reindex(hourly, time_grid(time_extent(hourly), HOUR))
        .filter("air_c IS NULL")
        .select("station", "ts")
    )
    donor_readings = hourly.withColumnRenamed("station", "donor")
    candidates = join_summary(gaps, fits, how="left").join(
        donor_readings, ["donor", "ts"], "left"
    )
    estimate = struct(
        "donor", "correlation", expr("intercept + slope * air_c AS estimate_c")
    )
    best = min_by(estimate, when(col("air_c").isNotNull(), col("rank")))
    return (
        candidates.groupBy("station", "ts")
        .agg(best.alias("best"))
        .select("station", "ts", "best.*")
    )
