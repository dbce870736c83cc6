"""Convert raw deliveries into cleaned and hourly CSV files named by station and logger table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from stationqc.channels import LOGGER_NAMES, require_columns
from stationqc.operators.dedup import FILE_ORDER
from stationqc.operators.rules import RULE_COLUMNS
from stationqc.plans.hourly import ProductOptions, hourly_products_by_group
from stationqc.session import run_concurrently
from stationqc.sources.deliveries import (
    file_stem,
    filter_by_logger_tables,
    read_deliveries,
    with_station,
)
from stationqc.sources.hourly_csv import BY_LOGGER_TABLE, write_hourly_csv
from stationqc.sources.logger_files import (
    PREAMBLE_LINES,
    materialize_records_and_headers,
)
from stationqc.sources.scratch import materialize
from stationqc.sources.station_csv import (
    BY_STEM,
    describe_csv_files,
    write_delivery_csv,
)

STAGE_FOLDERS = {"clean": "clean_files", "hourly": "hourly_files"}


def get_latest_deliveries(
    files: DataFrame, tables: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest file, even if empty, for each stem that names a logger table (one of ``tables``, if given)."""
    table_files = filter_by_logger_tables(
        with_station(files).filter("logger_table IS NOT NULL"), tables
    )
    recency_rank = row_number().over(
        Window.partitionBy(file_stem()).orderBy(desc("file_id"))
    )
    return (
        table_files.withColumn("_age", recency_rank)
        .filter("_age = 1")
        .select(files.columns)
    )


def publish_table_files(
    spark: SparkSession,
    raw_folder: str,
    rules: DataFrame,
    output_folder: str,
    tables: Sequence[str] | None = None,
    options: ProductOptions = ProductOptions(),
    names: Mapping[str, str] = LOGGER_NAMES,
    skip_lines: int = PREAMBLE_LINES,
) -> DataFrame:
    """Write cleaned and hourly CSV files, then read them back and describe them.

    The inputs are the files under ``raw_folder`` selected by :func:`get_latest_deliveries`.
    ``clean_files/<stem>_ready.csv`` holds the records of one delivery in time order. Each station and logger table
    is processed independently into ``hourly_files/<station>_<table>_final_output.csv``. No file is written when
    there are no records. A rerun overwrites both folders; if ``tables`` is given, it overwrites only files with the
    same names, preserving those of other tables.
    """
    require_columns(rules, RULE_COLUMNS, "site rules")
    files = get_latest_deliveries(read_deliveries(spark, raw_folder), tables)
    records, headers = materialize_records_and_headers(files, skip_lines)
    clean_folder, hourly_folder = (
        f"{output_folder}/{folder}" for folder in STAGE_FOLDERS.values()
    )
    keep_other_files = tables is not None

    def write_hourly_files() -> None:
        product = hourly_products_by_group(
            records, "logger_table", rules, replace(options, order=FILE_ORDER)
        )
        write_hourly_csv(
            materialize(product, "product"),
            hourly_folder,
            names,
            keep_other_files,
            BY_LOGGER_TABLE,
        )

    run_concurrently(
        spark,
        lambda: write_delivery_csv(
            records, headers, clean_folder, BY_STEM, keep_other_files
        ),
        write_hourly_files,
    )
    return describe_table_files(spark, output_folder)


def describe_table_files(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the station, logger table and record statistics of each file written by :func:`publish_table_files`.

    Station and logger table are parsed from the file name. Empty fields are counted only in hourly files, where
    they represent missing values.
    """
    clean, hourly = (
        describe_csv_files(spark, f"{output_folder}/{folder}").withColumn(
            "stage", lit(stage)
        )
        for stage, folder in STAGE_FOLDERS.items()
    )
    files = with_station(
        hourly.unionByName(clean.drop("empty_fields"), allowMissingColumns=True)
    )
    return files.select(
        "file_name",
        "stage",
        "station",
        "logger_table",
        "records",
        "first_ts",
        "last_ts",
        "empty_fields",
    )
