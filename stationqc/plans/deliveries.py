"""Reports on station deliveries: file layouts, missing channels and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    size,
    struct,
    transform,
)

from stationqc.functions.text import fold_case
from stationqc.functions.times import (
    DAY,
    MICROSECOND,
    calendar_date,
    seconds_between,
    interval_index,
)
from stationqc.operators.quantiles import exact_median
from stationqc.sources.logger_files import logger_headers

# A single delivery can contain years of backlog, so deliveries are split into batches of bounded size.
_BATCH_KEYS = ["station", "received_at", "parcel"]
_BATCH_ROWS = 4096


def header_layouts(files: DataFrame) -> DataFrame:
    """List the distinct column layouts of each station's logger files, with their first and last delivery times."""
    column_names = coalesce("header", array())
    layouts = logger_headers(files).groupBy(
        "station",
        array_join(column_names, ",").alias("column_names"),
        size(column_names).alias("n_columns"),
    )
    return layouts.agg(
        count("*").alias("files"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def required_channels(dictionary: DataFrame) -> DataFrame:
    """Return the required ``job`` and ``channel`` pairs listed in the variable dictionary."""
    return dictionary.select(explode("needed_by").alias("job"), "channel").filter(
        "job IS NOT NULL"
    )


def missing_channels(headers: DataFrame, requirements: DataFrame) -> DataFrame:
    """Return a row per file in ``logger_headers`` and :func:`required_channels` pair missing from its header."""
    required = requirements.agg(collect_set(struct("job", "channel"))).scalar()
    headers = headers.withColumns(
        {"wanted": required, "names": transform(coalesce("header", array()), fold_case)}
    )
    missing = F.filter(
        "wanted",
        lambda requirement: ~array_contains("names", fold_case(requirement["channel"])),
    )
    return headers.select(
        "file_id",
        inline(missing),
        "station",
        "file_name",
        col("header").isNotNull().alias("has_header"),
    )


def _max_ts_before_arrival(batched_records: DataFrame) -> DataFrame:
    """Return ``newest_ts`` per batch: the maximum ``ts`` among the station's rows that arrived strictly earlier.

    The running maximum is computed within each arrival day, and across days using one row per day.
    """
    with_arrival_day = batched_records.withColumn("day", calendar_date("received_at"))
    batch_max = with_arrival_day.groupBy(*_BATCH_KEYS, "day").agg(
        F.max("ts").alias("ts")
    )
    daily_max = with_arrival_day.groupBy("station", "day").agg(F.max("ts").alias("ts"))
    prior_days_window = (
        Window.partitionBy("station")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_max = daily_max.select(
        "station", "day", F.max("ts").over(prior_days_window).alias("by_midnight")
    )
    arrival_window = Window.partitionBy("station", "day").orderBy(
        interval_index("received_at", MICROSECOND)
    )
    max_prior_ts = greatest(
        F.max("ts").over(arrival_window.rangeBetween(Window.unboundedPreceding, -1)),
        "by_midnight",
    )
    return batch_max.join(daily_max, ["station", "day"]).select(
        *_BATCH_KEYS, max_prior_ts.alias("newest_ts")
    )


def delivery_lateness(records: DataFrame) -> DataFrame:
    """Report arrival delays and the number of out-of-order rows per station."""
    delays = records.withColumns(
        {
            "delay": seconds_between("ts", "received_at"),
            "parcel": expr(f"seq DIV {_BATCH_ROWS}"),
        }
    )
    metrics = (
        delays.join(_max_ts_before_arrival(delays), _BATCH_KEYS)
        .groupBy("station")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("ts") < col("newest_ts")).alias("out_of_order"),
            count_if(col("delay") > DAY.total_seconds()).alias("over_one_day"),
            F.max("delay").alias("max_delay_s"),
        )
    )
    return metrics.join(exact_median(delays, ["station"], "delay"), "station").select(
        "station",
        "n_rows",
        "out_of_order",
        "over_one_day",
        col("median").alias("median_delay_s"),
        "max_delay_s",
    )
