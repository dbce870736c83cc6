"""Build, publish and refresh the hourly product."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when
from pyspark.sql.types import StructType

from stationqc.channels import (
    LOGGER_NAMES,
    MET_CHANNELS,
    SNOW_CHANNELS,
    require_columns,
    select_channels,
)
from stationqc.functions.masks import null_to_false
from stationqc.functions.times import (
    HOUR,
    TEN_MINUTES,
    floor_timestamp,
    interval_literal,
    intervals_between,
    timestamp_literal,
)
from stationqc.jobs.ingest import (
    read_completed_clean_table,
    ingest_folder,
    read_ingested_deliveries,
)
from stationqc.jobs.quarantine import quarantine_timestamp_outliers
from stationqc.operators.dedup import FILE_ORDER
from stationqc.operators.grid import is_step_aligned, profile_timestamps
from stationqc.operators.joins import join_summary
from stationqc.operators.rules import RULE_COLUMNS
from stationqc.operators.strays import filter_valid_records
from stationqc.plans.completeness import quality_report, run_report
from stationqc.plans.deliveries import missing_channels
from stationqc.plans.hourly import (
    PRODUCT_INPUTS,
    ProductOptions,
    hourly_product,
    product_grid,
)
from stationqc.plans.ten_minute import ten_minute_product
from stationqc.session import run_concurrently
from stationqc.sources.deliveries import filter_by_logger_tables
from stationqc.sources.filesystem import Folder
from stationqc.sources.hourly_csv import (
    describe_hourly_csv,
    summarize_published_values,
    write_hourly_csv,
)
from stationqc.sources.logger_files import PREAMBLE_LINES
from stationqc.sources.scratch import materialize, materialize_with_metrics
from stationqc.sources.sinks import (
    read_by_station,
    write_by_station,
    write_station_report,
    write_table,
)

logger = logging.getLogger(__name__)

_REQUIRED_CHANNELS = {"met": MET_CHANNELS, "snow": SNOW_CHANNELS}
_QUALITY_SCHEMA = "station string, channel string, duplicates bigint, missing_slots bigint, off_grid_rows bigint, longest_gap bigint"


def _store(
    product: DataFrame, path: str, keep_other_stations: bool = False
) -> DataFrame:
    # Sorting samples its input first, so materialize to avoid running the product's final joins twice.
    return write_by_station(
        materialize(product, "product"), path, keep_other_stations=keep_other_stations
    )


def _apply_quarantine(
    records: DataFrame, output_folder: str, options: ProductOptions
) -> tuple[DataFrame, ProductOptions]:
    """Quarantine timestamp outliers if enabled in ``options``, and return the records and options to use downstream."""
    if options.strays is None:
        return records, options
    classified = quarantine_timestamp_outliers(
        records, output_folder, options.strays, options.order
    )
    return filter_valid_records(classified), replace(options, strays=None)


def write_hourly_table(
    records: DataFrame,
    rules: DataFrame,
    output_folder: str,
    options: ProductOptions = ProductOptions(),
) -> DataFrame:
    """Overwrite ``<output_folder>/hourly`` with the hourly product, partitioned by station and sorted by time."""
    records, options = _apply_quarantine(records, output_folder, options)
    return _store(hourly_product(records, rules, options), f"{output_folder}/hourly")


def write_ten_minute_table(
    records: DataFrame,
    rules: DataFrame,
    patches: DataFrame,
    output_folder: str,
    options: ProductOptions = ProductOptions(),
) -> DataFrame:
    """Write the flagged ten-minute product to ``<output_folder>/ten_minute``, with the hourly table's layout."""
    records, options = _apply_quarantine(records, output_folder, options)
    return _store(
        ten_minute_product(records, rules, patches, options),
        f"{output_folder}/ten_minute",
    )


def build_hourly_product(
    records: DataFrame,
    rules: DataFrame,
    output_folder: str,
    options: ProductOptions = ProductOptions(),
    keep_other_stations: bool = False,
) -> DataFrame:
    """Write the hourly table and report duplicates, missing timestamps and gaps in ``<output_folder>/quality``.

    Writes the same table as :func:`write_hourly_table`. Fails before reading any data if a required column is missing.
    """
    require_columns(rules, RULE_COLUMNS, "site rules")
    input_columns = select_channels(records, PRODUCT_INPUTS, keep=options.order).columns
    records, options = _apply_quarantine(records, output_folder, options)
    records = records.select(input_columns)
    timestamp_profile = materialize(
        profile_timestamps(records, origin=options.origin), "census"
    )
    grid = product_grid(records, options, timestamp_profile)
    product, _ = run_concurrently(
        records.sparkSession,
        lambda: _store(
            hourly_product(records, rules, options, grid),
            f"{output_folder}/hourly",
            keep_other_stations,
        ),
        lambda: write_station_report(
            quality_report(grid, timestamp_profile),
            f"{output_folder}/quality",
            keep_other_stations,
        ),
    )
    return product


def read_quality_report(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the quality report that :func:`build_hourly_product` wrote to ``output_folder``."""
    return read_by_station(
        spark, f"{output_folder}/quality", StructType.fromDDL(_QUALITY_SCHEMA)
    )


def publish_hourly_files(
    product: DataFrame, output_folder: str, names: Mapping[str, str] = LOGGER_NAMES
) -> DataFrame:
    """Overwrite these stations' CSV files in ``<output_folder>/published``, then read back and describe all files."""
    folder = f"{output_folder}/published"
    write_hourly_csv(product, folder, names, keep_other_stations=True)
    return describe_hourly_csv(product.sparkSession, folder)


def _report_incomplete_files(headers: DataFrame, output_folder: str) -> None:
    pairs = (
        f"('{job}', '{channel}')"
        for job, channels in _REQUIRED_CHANNELS.items()
        for channel in channels
    )
    required_channels = headers.sparkSession.sql(
        f"VALUES {', '.join(pairs)} AS needs(job, channel)"
    )
    path = f"{output_folder}/missing_channels"
    if (
        n_incomplete := write_table(missing_channels(headers, required_channels), path)
        .select("file_id")
        .distinct()
        .count()
    ):
        logger.warning(
            "%d files lack required channels, which will be null; see %s",
            n_incomplete,
            path,
        )


def run_product_pipeline(
    spark: SparkSession,
    raw_folder: str,
    rules: DataFrame,
    output_folder: str,
    options: ProductOptions = ProductOptions(),
    resume: bool = False,
    skip_lines: int = PREAMBLE_LINES,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest raw logger files into the clean table, then build the hourly table and its CSV files.

    Each station's files are merged into one time series, with newer files and later lines taking precedence.
    ``tables`` restricts the second stage to files from those logger tables. With ``resume``, a completed clean table
    from an earlier run is reused. ``<output_folder>/report`` summarizes the run per station and channel, and is
    written last.
    """
    require_columns(rules, RULE_COLUMNS, "site rules")
    clean = read_completed_clean_table(spark, output_folder) if resume else None
    if clean is None:
        clean = ingest_folder(spark, raw_folder, output_folder, skip_lines)
    clean, deliveries = (
        filter_by_logger_tables(df, tables)
        for df in (clean, read_ingested_deliveries(spark, output_folder))
    )
    published_folder = f"{output_folder}/published"
    _report_incomplete_files(deliveries, output_folder)
    product = build_hourly_product(
        clean, rules, output_folder, replace(options, order=FILE_ORDER)
    )
    write_hourly_csv(product, published_folder)
    report = run_report(
        deliveries,
        clean,
        read_quality_report(spark, output_folder),
        summarize_published_values(spark, published_folder),
    )
    write_table(report, f"{output_folder}/report")
    return product


def _is_new(since: datetime) -> Column:
    return col("received_at") >= timestamp_literal(since)


def _get_published_hour_ranges(
    records: DataFrame, since: datetime, origin: datetime | None
) -> DataFrame:
    """Return, per station, whether rows arrived at or after ``since``, and the first and last hour of earlier rows."""
    is_new = _is_new(since)
    first_ts, last_ts = (
        agg_fn(when(~is_new & is_step_aligned(origin), col("ts")))
        for agg_fn in (F.min, F.max)
    )
    last_slot = first_ts + interval_literal(TEN_MINUTES) * intervals_between(
        first_ts, last_ts, TEN_MINUTES
    )
    return records.groupBy("station").agg(
        bool_or(is_new).alias("refreshed"),
        floor_timestamp(first_ts, HOUR).alias("first_hour"),
        floor_timestamp(last_slot, HOUR).alias("last_hour"),
    )


def refresh_hourly_table(
    records: DataFrame,
    rules: DataFrame,
    output_folder: str,
    since: datetime,
    options: ProductOptions = ProductOptions(),
    names: Mapping[str, str] = LOGGER_NAMES,
) -> DataFrame:
    """Update a table built from the rows received before ``since``, recomputing only the stations with newer rows.

    Each affected station is fully recomputed, because new rows can change its first slot, ground level and
    longwave spread. Its quality rows and published CSV file are also overwritten, if those outputs exist.
    Nothing is derived from earlier output, so an interrupted refresh can safely be rerun.

    Returns the stored product with the flags ``refreshed`` (recomputed stations) and ``new_hour`` (added rows).
    """
    valid_records, options = _apply_quarantine(records, output_folder, options)
    # A new row can turn older rows into outliers even if it is an outlier itself.
    valid_or_new = (
        records
        if valid_records is records
        else valid_records.unionByName(records.filter(_is_new(since)))
    )
    stations, n_stations = materialize_with_metrics(
        _get_published_hour_ranges(valid_or_new, since, options.origin), "stations"
    )
    stale_stations = stations.filter("refreshed")
    affected_records = join_summary(
        valid_records,
        stale_stations,
        how="left_semi",
        spread_by=options.order,
        at_most=n_stations,
    )
    output = Folder(records.sparkSession, output_folder)
    if output.has("quality"):
        stored = build_hourly_product(
            affected_records, rules, output_folder, options, keep_other_stations=True
        )
    else:
        stored = _store(
            hourly_product(affected_records, rules, options),
            output.child("hourly"),
            keep_other_stations=True,
        )
    if output.has("published"):
        recomputed = join_summary(
            stored, stale_stations, how="left_semi", at_most=n_stations
        )
        write_hourly_csv(
            recomputed, output.child("published"), names, keep_other_stations=True
        )
    is_new_hour = ~null_to_false(col("ts").between(col("first_hour"), col("last_hour")))
    joined = join_summary(stored, stations, at_most=n_stations)
    return joined.select(*stored.columns, "refreshed", is_new_hour.alias("new_hour"))


def summarize_published_files(spark: SparkSession, output_folder: str) -> DataFrame:
    """Summarize the published values per station and channel, joined with the stored quality metrics."""
    published = summarize_published_values(spark, f"{output_folder}/published")
    return published.join(
        read_quality_report(spark, output_folder), ["station", "channel"], "left"
    )
