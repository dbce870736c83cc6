"""Consistency checks between stations at the same site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, row_number, struct, when

from stationqc.channels import AIR, LONGWAVE_OUT
from stationqc.functions.statistics import root_mean_square, stable_mean
from stationqc.functions.times import HOUR, TEN_MINUTES
from stationqc.operators.columns import melt
from stationqc.operators.grid import regularize
from stationqc.operators.joins import join_summary
from stationqc.operators.pairs import paired_values, same_site_pairs
from stationqc.operators.resample import resample
from stationqc.plans.longwave import despike_faulty_periods, screen_longwave
from stationqc.plans.readings import range_checked_readings


def hourly_air(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute ``air_c``, the mean range-checked air temperature per station and clock hour, omitting empty hours."""
    hourly = resample(
        range_checked_readings(records, dictionary, [AIR]),
        {"air_c": stable_mean(AIR)},
        HOUR,
    )
    return hourly.filter("air_c IS NOT NULL")


def temperature_check(
    hourly: DataFrame, stations: DataFrame, tolerance_c: float = 5.0
) -> DataFrame:
    """Compare each value of :func:`hourly_air` with the median of the site's other stations in that hour.

    Leaving one station out shifts the median by at most one rank, so a single sort per site and hour
    yields every leave-one-out median without a self-join.
    """
    fallback_key = when(col("site").isNull(), col("station"))
    with_site = join_summary(
        hourly, stations.select("station", "site"), how="left", at_most=stations.count()
    )
    rank_window = Window.partitionBy("ts", "site", "alone").orderBy("air_c")
    site_hour_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = with_site.withColumn("alone", fallback_key).withColumns(
        {
            "rank": row_number().over(rank_window),
            "neighbors": count("*").over(site_hour_window) - 1,
        }
    )

    def get_value_at(rank: Column) -> Column:
        return F.max(when(col("rank") == rank, col("air_c"))).over(site_hour_window)

    def get_neighbor_at(rank: Column) -> Column:
        return when(rank < col("rank"), get_value_at(rank)).otherwise(
            get_value_at(rank + 1)
        )

    median = (
        get_neighbor_at(expr("(neighbors + 1) DIV 2"))
        + get_neighbor_at(expr("neighbors DIV 2 + 1"))
    ) / 2
    compared = ranked.withColumn("neighbor_c", when(col("neighbors") >= 2, median))
    is_suspect = F.abs(col("air_c") - col("neighbor_c")) > tolerance_c
    return compared.select(
        "station", "ts", "air_c", "neighbors", "neighbor_c", is_suspect.alias("suspect")
    )


def longwave_comparison(
    records: DataFrame, rules: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute longwave bias and RMS difference between despiked stations and their site neighbors.

    Both metrics are reported before and after despiking.
    """
    stages = struct(col("raw_value").alias("raw"), col(LONGWAVE_OUT).alias("despiked"))
    targets = (
        despike_faulty_periods(records, rules)
        .filter("raw_value IS NOT NULL")
        .withColumn(LONGWAVE_OUT, stages)
    )
    neighbors = screen_longwave(regularize(records, [LONGWAVE_OUT])).filter(
        "status = 'kept'"
    )
    matched = paired_values(
        targets, neighbors, same_site_pairs(stations), LONGWAVE_OUT, TEN_MINUTES
    )
    id_columns = ["station", "partner", "partner_value"]
    error = col("value") - col("partner_value")
    return (
        melt(matched.select(*id_columns, "value.*"), id_columns, ["raw", "despiked"])
        .filter("value IS NOT NULL")
        .groupBy(
            "station", col("partner").alias("neighbor"), col("channel").alias("stage")
        )
        .agg(
            count("*").alias("pairs"),
            avg(error).alias("bias"),
            root_mean_square(error).alias("rms_diff"),
        )
    )
