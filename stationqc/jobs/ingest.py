"""Ingest a folder of delivered files into ten-minute tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, row_number, xxhash64
from pyspark.sql.types import StructType

from stationqc.channels import CHANNELS
from stationqc.operators.dedup import CSV_ORDER, FILE_ORDER, dedup_sort_keys
from stationqc.sources.deliveries import read_deliveries
from stationqc.sources.filesystem import Folder
from stationqc.sources.logger_files import (
    PREAMBLE_LINES,
    rejected_lines,
    materialize_records_and_headers,
)
from stationqc.sources.scratch import materialize
from stationqc.sources.sinks import read_by_station, write_by_station, write_table
from stationqc.sources.station_csv import (
    csv_readings,
    parse_csv,
    read_csv_files,
    find_rejected_files,
    write_delivery_csv,
)

logger = logging.getLogger(__name__)

CLEAN_SCHEMA = (
    "file_id bigint, line_no bigint, file_name string, station string, logger_table string, ts timestamp_ntz, "
    + "".join(f"{channel} string, " for channel in CHANNELS)
    + "other_columns map<string, string>"
)

_MAX_LOGGED_REJECTIONS = 10


def ingest_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    skip_lines: int = PREAMBLE_LINES,
) -> DataFrame:
    """Clean the raw logger files under ``input_folder`` and write them to ``<output_folder>/clean``.

    The table is partitioned by station and sorted by time. It retains duplicate timestamps, non-numeric text, each
    record's source file and line, and columns that are not known channels. ``<output_folder>/deliveries``
    lists all files with their headers. A rerun overwrites both tables.
    """
    # Sorting samples its input first. Sampling Parquet is far cheaper than reading every raw file twice.
    records, headers = materialize_records_and_headers(
        read_deliveries(spark, input_folder), skip_lines
    )
    write_table(headers, f"{output_folder}/deliveries")
    return write_by_station(records, f"{output_folder}/clean", ties=FILE_ORDER)


def read_completed_clean_table(
    spark: SparkSession, output_folder: str
) -> DataFrame | None:
    """Read the clean table written by :func:`ingest_folder`, or return ``None`` if it is missing or incomplete."""
    folder = Folder(spark, f"{output_folder}/clean")
    return (
        read_by_station(spark, folder.path, StructType.fromDDL(CLEAN_SCHEMA))
        if folder.has("_SUCCESS")
        else None
    )


def read_ingested_deliveries(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read ``file_id``, ``file_name``, ``station`` and ``header`` for every input file of :func:`ingest_folder`."""
    return spark.read.parquet(f"{output_folder}/deliveries")


def export_clean_csv(clean: DataFrame, output_folder: str) -> str:
    """Export the clean table in ``output_folder`` as one CSV file per raw file, and return the export folder.

    :func:`load_csv_folder` reads the files back with their stations, and with their delivery ids as ``csv_id``.
    """
    folder = f"{output_folder}/clean_csv"
    write_delivery_csv(
        clean, read_ingested_deliveries(clean.sparkSession, output_folder), folder
    )
    return folder


def quarantine_lines(
    files: DataFrame, output_folder: str, skip_lines: int = PREAMBLE_LINES
) -> DataFrame:
    """Write the logger lines that ingestion drops or only partly uses to ``<output_folder>/quarantine``."""
    return write_table(rejected_lines(files, skip_lines), f"{output_folder}/quarantine")


def load_csv_folder(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Load the station CSV files under ``input_folder`` into the numeric table ``<output_folder>/readings``.

    A file with any invalid timestamp is rejected entirely and listed, with the reason, in ``<output_folder>/refused``.
    """
    parsed = materialize(parse_csv(read_csv_files(spark, input_folder)), "parsed")
    rejected_files = write_table(
        find_rejected_files(parsed), f"{output_folder}/refused"
    )
    for file in rejected_files.take(_MAX_LOGGED_REJECTIONS):
        logger.warning(
            "Refused %s (%s); %s/refused lists all such files",
            file.file_name,
            file.reason,
            output_folder,
        )
    return write_by_station(
        csv_readings(parsed, rejected_files),
        f"{output_folder}/readings",
        ties=CSV_ORDER,
    )


def find_mismatched_deliveries(clean: DataFrame, readings: DataFrame) -> DataFrame:
    """Return ``file_id``, ``station`` and the ``sent`` and ``loaded`` counts of deliveries that fail reconciliation.

    A delivery matches if both stages have the same record count, station and timestamp checksum. Counts and
    checksums are partially aggregated before the shuffle, so only a few rows per file are shuffled.
    """
    sent = clean.selectExpr("file_id", "station", "ts", "1 AS side")
    loaded = readings.selectExpr("csv_id AS file_id", "station", "ts", "-1 AS side")
    reconciliation = (
        sent.union(loaded)
        .groupBy("file_id", "station")
        .agg(
            count_if(col("side") > 0).alias("sent"),
            count_if(col("side") < 0).alias("loaded"),
            F.sum(xxhash64("ts").cast("decimal(20)") * col("side")).alias("checksum"),
        )
    )
    return reconciliation.filter("sent != loaded OR checksum != 0").drop("checksum")


def ingest_via_csv(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Ingest raw files, export them as CSV and reload them; ``wins`` flags one row per station and timestamp.

    To avoid losing records between stages, raises if an exported file is rejected or if
    :func:`find_mismatched_deliveries` finds mismatches, which are listed in ``<output_folder>/unmatched``.
    """
    clean = ingest_folder(spark, input_folder, output_folder)
    readings = load_csv_folder(
        spark, export_clean_csv(clean, output_folder), output_folder
    )
    if not spark.read.parquet(f"{output_folder}/refused").isEmpty():
        raise RuntimeError(
            f"Exported files could not be loaded again; see {output_folder}/refused"
        )
    if not write_table(
        find_mismatched_deliveries(clean, readings), f"{output_folder}/unmatched"
    ).isEmpty():
        raise RuntimeError(
            f"Some deliveries did not come back as they were exported; see {output_folder}/unmatched"
        )
    dedup_window = Window.partitionBy("ts", "station").orderBy(
        *dedup_sort_keys(CSV_ORDER, "last")
    )
    flagged = readings.withColumn("wins", row_number().over(dedup_window) == 1)
    return flagged.select(
        col("csv_id").alias("file_id"), "row_no", "station", "ts", "wins", *CHANNELS
    )
