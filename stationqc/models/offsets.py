"""Estimate each station's constant temperature offset from its site by least squares.

The model is ``value = level(site, hour) + offset(station)``. Eliminating the levels leaves one linear
system per site, ``L offset = excess``, where ``excess`` sums a station's deviations from the hourly
site means. The Laplacian ``L`` depends only on how often each reporting group occurs: a set of stations
that reported in the same hour, identified by the ``crew`` column. In the minimum-norm solution, the
offsets sum to zero within every connected component of stations.

Small sites are solved in a single task. Larger ones use the conjugate gradient method, in which
multiplying by ``L`` takes two aggregations and needs no pairwise join of stations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from stationqc.operators.pairs import join_sites
from stationqc.sources.scratch import materialize, materialize_with_metrics

# A site with this many stations has at most 4,096 reporting groups.
STATIONS_PER_TASK = 12

_RESULT_SCHEMA = "station string, site string, shared_hours bigint, offset_c double"
_RELATIVE_TOLERANCE = 1e-11
_MAX_ITERATIONS_PER_STATION = 10


def _aggregate_reporting_groups(hours: DataFrame) -> DataFrame:
    """Per reporting group and station, count the ``hours`` when exactly that group reported and sum the ``excess``."""
    site_hour = Window.partitionBy("site", "ts")
    # Two independent 64-bit hashes identify a reporting group without listing its members on every row.
    hashes = (
        bit_xor(xxhash64(lit(seed), "station")).over(site_hour).alias(f"d{seed}")
        for seed in range(2)
    )
    with_groups = hours.withColumns(
        {
            "crew": struct(*hashes),
            "crew_size": count("*").over(site_hour),
            "excess": col("air_c") - avg("air_c").over(site_hour),
        }
    )
    return (
        with_groups.where("crew_size >= 2")
        .groupBy("site", "crew", "station")
        .agg(count("*").alias("hours"), F.sum("excess").alias("excess"))
    )


def _solve_in_pandas(members: DataFrame) -> DataFrame:
    def solve_site(pdf: pd.DataFrame) -> pd.DataFrame:
        station_idx, names = pd.factorize(pdf["station"])
        group_idx = pdf.groupby(["d0", "d1"]).ngroup().to_numpy()
        hours = np.zeros((group_idx.max() + 1, len(names)))
        hours[group_idx, station_idx] = pdf["hours"]
        weights = (hours > 0) / (hours > 0).sum(axis=1, keepdims=True)
        laplacian = np.diag(hours.sum(axis=0)) - hours.T @ weights
        offsets = np.linalg.lstsq(
            laplacian,
            np.bincount(station_idx, pdf["excess"]),
            rcond=_RELATIVE_TOLERANCE,
        )[0]
        n_shared = hours.sum(axis=0).astype("int64")
        return pd.DataFrame(
            {
                "station": names,
                "site": pdf["site"][0],
                "shared_hours": n_shared,
                "offset_c": offsets,
            }
        )

    flattened = members.select("site", "crew.*", "station", "hours", "excess")
    return flattened.groupBy("site").applyInPandas(solve_site, _RESULT_SCHEMA)


def _site_dot(first: str, second: str) -> Column:
    return F.sum(col(first) * col(second)).over(Window.partitionBy("site"))


def _conjugate_gradient_step(members: DataFrame, state: DataFrame) -> DataFrame:
    """Run one iteration for each site whose squared residual norm (``error``) exceeds its tolerance (``goal``)."""
    joined = members.join(state.select("station", "direction"), "station")
    deviation = col("direction") - avg("direction").over(
        Window.partitionBy("site", "crew")
    )
    matvec = (
        joined.withColumn("pull", col("hours") * deviation)
        .groupBy("station")
        .agg(F.sum("pull").alias("image"))
    )
    is_active = col("error") > col("goal")
    step_size = when(
        is_active, col("error") / _site_dot("direction", "image")
    ).otherwise(0.0)
    updated = (
        state.join(matvec, "station")
        .withColumn("length", step_size)
        .withColumns(
            {
                "offset_c": expr("offset_c + length * direction"),
                "residual": expr("residual - length * image"),
            }
        )
    )
    error = _site_dot("residual", "residual")
    direction = when(
        is_active, col("residual") + error / col("error") * col("direction")
    ).otherwise(0.0)
    return updated.withColumns({"direction": direction, "error": error}).select(
        state.columns
    )


def _solve_distributed(members: DataFrame) -> DataFrame:
    stations = members.groupBy("station", "site").agg(
        F.sum("hours").alias("shared_hours"), F.sum("excess").alias("residual")
    )
    error = _site_dot("residual", "residual")
    tolerance = (
        greatest(error, _site_dot("shared_hours", "shared_hours"))
        * _RELATIVE_TOLERANCE**2
    )
    initial_values = {
        "offset_c": lit(0.0),
        "direction": col("residual"),
        "error": error,
        "goal": tolerance,
    }
    state = materialize(stations.withColumns(initial_values), "offsets")
    # In exact arithmetic, the method converges in at most one iteration per station.
    max_site_size = state.groupBy("site").count().agg(F.max("count")).first()[0]
    for _ in range(_MAX_ITERATIONS_PER_STATION * max_site_size):
        updated = _conjugate_gradient_step(members, state)
        state, _, n_active = materialize_with_metrics(
            updated, "offsets", count_if(col("error") > col("goal"))
        )
        if not n_active:
            return state.select("station", "site", "shared_hours", "offset_c")
    raise ArithmeticError(
        f"The offsets of site {state.where('error > goal').first().site} do not converge"
    )


def temperature_offsets(
    hours: DataFrame, stations: DataFrame, stations_per_task: int = STATIONS_PER_TASK
) -> DataFrame:
    """Return ``offset_c`` and ``shared_hours`` for stations whose ``hourly_air`` overlaps a same-site station's."""
    sizes = stations.groupBy("site").agg(
        (count("*") <= stations_per_task).alias("small")
    )
    members = materialize(
        _aggregate_reporting_groups(join_sites(hours, stations)).join(sizes, "site"),
        "crews",
    )
    offsets = _solve_in_pandas(members.where("small"))
    large_site_members = members.where("NOT small")
    return (
        offsets
        if large_site_members.isEmpty()
        else offsets.unionByName(_solve_distributed(large_site_members))
    )
