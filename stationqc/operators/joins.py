"""Skew-resistant joins for data in which one station holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from stationqc.functions.times import interval_literal, interval_index
from stationqc.operators.spans import lookup_slots
from stationqc.sources.scratch import materialize_with_metrics

BROADCAST_ROWS_SETTING = "spark.stationqc.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000
SALTS = 32


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str] = ("station",),
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    *,
    spread_by: Sequence[str] = ("ts",),
    at_most: int | None = None,
) -> DataFrame:
    """Join ``rows`` with a table of a few values per key, such as one row per station.

    The summary is materialized and counted, unless ``at_most`` gives an upper bound on its row
    count. It is broadcast up to ``spark.stationqc.broadcastRows`` rows. Larger summaries use a shuffle join,
    salted by the ``spread_by`` columns of ``rows`` to split hot keys.
    """
    if at_most is None:
        summary, at_most = materialize_with_metrics(summary, "summary")
    if at_most <= int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    ):
        return rows.join(broadcast(summary), list(on), how)
    salted = rows.withColumn("_salt", pmod(F.hash(*spread_by), lit(SALTS)))
    replicated = summary.withColumn("_salt", explode(sequence(lit(0), lit(SALTS - 1))))
    return salted.join(replicated.hint("shuffle_hash"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _join_on_station_time(
    rows: DataFrame, other: DataFrame, values: Column
) -> DataFrame:
    """Left-join ``values`` as ``_partner``: within blocks for subsets of one grid, otherwise on station and time."""
    if "slot" in rows.columns and "slot" in other.columns:
        return lookup_slots(rows, other, values, "_partner")
    return rows.join(
        other.select("station", "ts", values.alias("_partner")),
        ["station", "ts"],
        "left",
    )


def overlay(rows: DataFrame, patch: DataFrame, channel: str) -> DataFrame:
    """Overwrite ``channel`` from ``patch`` where station and time match, even if the patch value is null."""
    patched = when(col("_partner").isNotNull(), col("_partner")[channel]).otherwise(
        col(channel)
    )
    return (
        _join_on_station_time(rows, patch, struct(channel))
        .withColumn(channel, patched)
        .drop("_partner")
    )


def attach_columns(
    rows: DataFrame, other: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left-join ``columns`` of ``other`` onto ``rows`` by station and time."""
    return (
        _join_on_station_time(rows, other, struct(*columns))
        .select("*", "_partner.*")
        .drop("_partner")
    )


def asof_join(
    events: DataFrame, readings: DataFrame, event_time_col: str, tolerance: timedelta
) -> DataFrame:
    """Join each distinct event to its station's latest reading at most ``tolerance`` before ``event_time_col``.

    ``readings`` must have one row per station and ``ts``; its columns are null for unmatched events.
    Events and readings are unioned and sorted within time buckets as wide as the tolerance. Each event
    probes its own bucket and the previous one, which avoids a cross product of events and readings.
    """
    reading = struct(*(name for name in readings.columns if name != "station"))
    bucket = interval_index(event_time_col, tolerance)
    bucketed_events = events.select(
        "station",
        explode(array(bucket - 1, bucket)).alias("bucket"),
        col(event_time_col).alias("moment"),
        struct("*").alias("event"),
    )
    bucketed_readings = readings.select(
        "station",
        interval_index("ts", tolerance).alias("bucket"),
        col("ts").alias("moment"),
        reading.alias("reading"),
    )
    window = (
        Window.partitionBy("bucket", "station")
        .orderBy("moment", col("event").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = bucketed_events.unionByName(bucketed_readings, allowMissingColumns=True)
    filled = merged.withColumn(
        "reading", last("reading", ignorenulls=True).over(window)
    ).filter("event IS NOT NULL")
    eligible_ts = when(
        col("reading.ts") >= col("moment") - interval_literal(tolerance),
        col("reading.ts"),
    )
    return (
        filled.groupBy("event")
        .agg(max_by("reading", eligible_ts).alias("reading"))
        .select("event.*", "reading.*")
    )
