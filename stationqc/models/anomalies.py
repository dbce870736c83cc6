"""Multivariate anomaly detection for readings whose channels are individually plausible but jointly unusual."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stationqc.operators.joins import join_summary
from stationqc.plans.readings import range_checked_readings
from stationqc.plans.sensors import TOWER_PAIRS
from stationqc.sources.scratch import materialize

SCORED_CHANNELS = (*TOWER_PAIRS["airtc"], *TOWER_PAIRS["rh"], *TOWER_PAIRS["wsms"])


def _fit_station_distributions(
    readings: DataFrame, n_channels: int, ridge: float, min_readings: int
) -> DataFrame:
    """Compute each station's ``mean<i>``, ``std<i>`` and Cholesky factor ``l<i>_<j>`` of the ``x<i>`` correlations."""
    agg_exprs = [
        "count(*) AS n",
        *(
            f"covar_samp(x{i}, x{j}) AS cov{i}_{j}"
            for i in range(n_channels)
            for j in range(i)
        ),
    ]
    for i in range(n_channels):
        agg_exprs += [
            f"avg(x{i}) AS mean{i}",
            f"stddev_samp(x{i}) AS std{i}",
            f"min(x{i}) < max(x{i}) AS varies{i}",
        ]
    can_fit = " AND ".join(
        [f"n >= {min_readings}", *(f"varies{i}" for i in range(n_channels))]
    )
    station_stats = (
        readings.groupBy("station").agg(*map(expr, agg_exprs)).filter(can_fit)
    )

    def build_dot_product(i: int, j: int) -> str:
        return " + ".join(["0", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))])

    for j in range(n_channels):
        off_diagonal_exprs = (
            f"(cov{i}_{j} / (std{i} * std{j}) - ({build_dot_product(i, j)})) / l{j}_{j} AS l{i}_{j}"
            for i in range(j + 1, n_channels)
        )
        station_stats = station_stats.selectExpr(
            "*", f"sqrt(1 + {ridge}D - ({build_dot_product(j, j)})) AS l{j}_{j}"
        )
        station_stats = station_stats.selectExpr("*", *off_diagonal_exprs)
    return station_stats.select(
        "station", station_stats.colRegex("`(mean|std|l)[0-9_]+`")
    )


def anomaly_scores(
    records: DataFrame,
    dictionary: DataFrame,
    channels: Sequence[str] = SCORED_CHANNELS,
    threshold: float = 30.0,
    ridge: float = 0.001,
    min_readings: int = 50,
) -> DataFrame:
    """Score each complete reading by its squared Mahalanobis distance from its station's distribution.

    ``ridge`` is added to the diagonal of the correlation matrix because redundant sensors make it nearly
    singular. Given the Cholesky factorization ``L L'``, the score is the squared norm of the solution
    to ``L w = z`` for the standardized reading ``z``, so scoring needs only column arithmetic.
    """
    n_channels = len(channels)
    checked = range_checked_readings(records, dictionary, channels)
    features = checked.select(
        "station",
        "ts",
        *(checked[name].alias(f"x{i}") for i, name in enumerate(channels)),
    )
    readings = materialize(features, "tower-readings").dropna()
    whitened = join_summary(
        readings, _fit_station_distributions(readings, n_channels, ridge, min_readings)
    )
    for i in range(n_channels):
        residual = " - ".join(
            [f"(x{i} - mean{i}) / std{i}", *(f"l{i}_{k} * w{k}" for k in range(i))]
        )
        whitened = whitened.selectExpr("*", f"({residual}) / l{i}_{i} AS w{i}")
    scored = whitened.selectExpr(
        "station",
        "ts",
        " + ".join(f"w{i} * w{i}" for i in range(n_channels)) + " AS score",
    )
    return scored.withColumn("anomalous", col("score") > threshold)
