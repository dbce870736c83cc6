"""Publish the hourly product as one CSV file per station."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    substring_index,
    when,
)

from stationqc.channels import DIRECTION_CHANNELS, LOGGER_NAMES, MET_CHANNELS
from stationqc.functions.masks import null_to_false
from stationqc.functions.text import parse_timestamp
from stationqc.functions.times import HOUR, SECOND, interval_literal, interval_index
from stationqc.operators.columns import melt
from stationqc.sources.headers import TIME_HEADER
from stationqc.sources.named_files import CSV_OPTIONS, FileNames, write_csv_files

BY_STATION = FileNames(("station",), "{station}_final_output.csv", folders=1)
BY_LOGGER_TABLE = FileNames(
    ("station", "logger_table"), "{station}_{logger_table}_final_output.csv"
)

# Established headers for the two snow columns. Despite its name, the first contains the unfiltered depth.
DEPTH_HEADERS = {
    "snow_depth": "DistanceSensToGnd(m)",
    "snow_depth_filtered": "SnowDepthFilter(m)",
}

_EMPTY_FIELD = "(?<![^,])(?![^,])"
# The lower bits of a monotonically increasing ID hold the row number within a task.
_IDS_PER_TASK = 2**33


def get_published_headers(dictionary: DataFrame) -> dict[str, str]:
    """Map each weather and soil channel to its header in the variable dictionary."""
    entries_df = dictionary.filter(col("channel").isin(*MET_CHANNELS)).select(
        "channel", "logger_name"
    )
    return {**LOGGER_NAMES, **dict(entries_df.collect())}


def write_hourly_csv(
    hourly_df: DataFrame,
    folder: str,
    channel_headers: Mapping[str, str] = LOGGER_NAMES,
    keep_other_stations: bool = False,
    file_names: FileNames = BY_STATION,
) -> None:
    """Write time-ordered records per station, by default to ``<folder>/station=<code>/<code>_final_output.csv``."""
    headers = {
        "ts": TIME_HEADER,
        **{channel: channel_headers[channel] for channel in MET_CHANNELS},
        **DEPTH_HEADERS,
    }
    output_df = hourly_df.select(*file_names.keys, *headers).toDF(
        *file_names.keys, *headers.values()
    )
    write_csv_files(output_df, folder, file_names, [TIME_HEADER], keep_other_stations)


def summarize_published_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record count, time range and value statistics of the published files per station and channel.

    ``n_values`` counts the non-null values, and ``mean_value`` is their mean (null for direction channels).
    """
    channels = [*MET_CHANNELS, *DEPTH_HEADERS]
    schema = ", ".join(
        ["ts timestamp_ntz", *(f"{name} double" for name in channels), "station string"]
    )
    hourly_df = (
        spark.read.options(**CSV_OPTIONS).csv(folder, schema).fillna({"station": ""})
    )
    long_df = melt(hourly_df, ["station", "ts"], channels)
    return long_df.groupBy("station", "channel").agg(
        count("*").alias("records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("value").alias("n_values"),
        when(~col("channel").isin(*DIRECTION_CHANNELS), avg("value")).alias(
            "mean_value"
        ),
    )


def describe_hourly_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each station's published file: path, header, time range, empty field count and record order.

    Spark may read a large file as several splits. Each is validated separately, then against the previous split.
    """
    # The files contain no tabs, so each line is one field. Unlike the text source, this also handles an empty folder.
    lines_df = spark.read.csv(
        folder, "value string, station string", sep="\t", quote=""
    )
    lines_df = lines_df.select(
        coalesce("station", lit("")).alias("station"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        (monotonically_increasing_id() % _IDS_PER_TASK).alias("position"),
        "value",
    )
    line = col("value")
    is_record = ~col("value").startswith(TIME_HEADER)
    ts = parse_timestamp(substring_index(line, ",", 1))
    # Records are one hour apart if and only if the timestamp minus one hour per line is constant.
    offset_secs = interval_index(ts, SECOND) - col("position") * (HOUR // SECOND)
    splits_df = lines_df.groupBy("station", "path", "split").agg(
        min_by(line, "position").alias("header"),
        count_if(is_record).alias("records"),
        min_by(ts, when(is_record, col("position"))).alias("first_ts"),
        max_by(ts, when(is_record, col("position"))).alias("last_ts"),
        F.sum(
            when(is_record, regexp_count(line, lit(_EMPTY_FIELD))).otherwise(0)
        ).alias("empty_fields"),
        (
            (count(ts) == count_if(is_record))
            & F.min(offset_secs).eqNullSafe(F.max(offset_secs))
        ).alias("steady"),
    )
    previous_end = lag("last_ts").over(
        Window.partitionBy("station", "path").orderBy("split")
    )
    checked_df = splits_df.withColumn(
        "follows",
        ~null_to_false(col("first_ts") != previous_end + interval_literal(HOUR)),
    )
    return checked_df.groupBy("station", "path").agg(
        min_by("header", "split").alias("header"),
        F.sum("records").alias("records"),
        min_by("first_ts", when(col("records") > 0, col("split"))).alias("first_ts"),
        max_by("last_ts", "split").alias("last_ts"),
        F.sum("empty_fields").alias("empty_fields"),
        bool_and(col("steady") & col("follows")).alias("in_order"),
    )
