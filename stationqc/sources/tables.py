"""Schemas and readers for the network's Parquet tables and the manually maintained CSV rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationqc.channels import CHANNELS
from stationqc.functions.text import identifier
from stationqc.sources.filesystem import Folder

RECORDS_SCHEMA = (
    "seq bigint, station string, ts timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(f"{channel} string" for channel in CHANNELS)
)
LOGGER_FILES_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, payload binary"
)
OBSERVATIONS_SCHEMA = "obs_id bigint, station string, observed_at timestamp_ntz, depth_m double, snow_present boolean, remark string"
PATCHES_SCHEMA = "patch_id bigint, station string, channel string, ts timestamp_ntz, patch_value double"
RULES_SCHEMA = (
    "rule_id bigint, kind string, station string, channel string, "
    "start_ts timestamp_ntz, end_ts timestamp_ntz, threshold double"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_folders(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if ``paths`` is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    null_columns = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {identifier(f.name)}"
        for f in StructType.fromDDL(schema)
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


def read_if_written(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist yet."""
    return read_folders(spark, schema, [path] if Folder(spark, path).exists() else [])


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read site rules from a Parquet table or a ``.csv`` file with a header; a malformed rule fails the job."""
    if path.endswith(".csv"):
        return spark.read.csv(
            path, schema=RULES_SCHEMA, header=True, mode="FAILFAST", enforceSchema=False
        )
    return spark.read.parquet(path)
