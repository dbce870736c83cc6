"""Pairwise alignment of time series from neighboring stations.

Station pairs come from the registry, whose size is independent of the number of readings. The
series are then shuffled in packed chunks, once per pair. Readings are never joined on site or
spatial cell, so areas with many stations do not cause partition skew.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    sequence,
    sort_array,
    struct,
)

from stationqc.functions.times import interval_index, interval_offset
from stationqc.operators.joins import join_summary

# One slot per bit of a bigint bitmask.
CHUNK_SLOTS = 64


def join_sites(df: DataFrame, stations: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add each station's ``site``, dropping the rows of stations without one."""
    sites = stations.filter("site IS NOT NULL").select("station", "site")
    return join_summary(df, sites, spread_by=[time_col], at_most=stations.count())


def same_site_pairs(stations: DataFrame) -> DataFrame:
    """Pair each ``station`` in the registry with every other station (``partner``) at the same site."""
    partners = stations.selectExpr("site", "station AS partner")
    return (
        stations.join(partners, "site")
        .filter("station != partner")
        .select("station", "partner")
    )


def nearby_pairs(stations: DataFrame, max_distance_m: float) -> DataFrame:
    """Return each pair of stations within ``max_distance_m`` once, with ``station`` < ``partner``.

    Coordinates are binned into cells as wide as that distance, so only the same and adjacent cells are compared.
    """
    locations = stations.selectExpr(
        "station", "easting_m AS x", "northing_m AS y"
    ).dropna()
    cells = {f"cell_{axis}": floor(col(axis) / max_distance_m) for axis in "xy"}
    partners = locations
    for name, cell in cells.items():
        partners = partners.withColumn(name, explode(sequence(cell - 1, cell + 1)))
    partners = partners.withColumnsRenamed(
        {"station": "partner", "x": "partner_x", "y": "partner_y"}
    )
    is_near = (
        expr("sqrt(pow(x - partner_x, 2) + pow(y - partner_y, 2))") <= max_distance_m
    )
    candidates = locations.withColumns(cells).join(partners, list(cells))
    return candidates.filter(is_near & expr("station < partner")).select(
        "station", "partner"
    )


def _pack_chunks(series: DataFrame, value_col: str, step: timedelta) -> DataFrame:
    """Pack a series into one row per station, phase and chunk, with sorted ``entries`` and a ``present`` bitmask."""
    slots = series.withColumns(
        {"slot": interval_index("ts", step), "phase": interval_offset("ts", step)}
    )
    chunked = slots.selectExpr(
        "*", f"slot DIV {CHUNK_SLOTS} AS chunk", f"int(slot % {CHUNK_SLOTS}) AS place"
    )
    return chunked.groupBy("station", "phase", "chunk").agg(
        sort_array(collect_list(struct("place", col(value_col).alias("value")))).alias(
            "entries"
        ),
        expr("bit_or(shiftleft(1L, place)) AS present"),
    )


def paired_values(
    left: DataFrame, right: DataFrame, pairs: DataFrame, value_col: str, step: timedelta
) -> DataFrame:
    """For each pair, align the station's ``value`` from ``left`` with the ``partner_value`` from ``right``.

    Returns one row per shared timestamp. Timestamps must be unique per series, and ``step`` is their nominal
    interval. Each chunk is exploded in one task, so aggregating by pair shuffles at most one row per chunk.
    """
    station_chunks = join_summary(
        _pack_chunks(left, value_col, step).drop("present"), pairs, spread_by=["chunk"]
    )
    partner_chunks = _pack_chunks(right, value_col, step).selectExpr(
        "station AS partner", "phase", "chunk", "present", "entries.value AS offered"
    )
    # The array index of the partner's value is the number of set bits below bit `place`.
    partner_value = (
        "offered[bit_count(present & ~shiftleft(-1L, place))] AS partner_value"
    )
    aligned = station_chunks.join(partner_chunks, ["partner", "phase", "chunk"]).select(
        "*", inline("entries")
    )
    return aligned.filter("bit_get(present, place) = 1").selectExpr(
        "station", "partner", "value", partner_value
    )
