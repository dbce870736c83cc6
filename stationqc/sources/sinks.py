"""Write output tables and read them back.

Jobs write each table to a subfolder of their output folder and overwrite it on a rerun.
An ownership marker file next to the table prevents overwriting a folder that this library did not create.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from stationqc.sources.filesystem import Folder


def claim_table_path(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as owned by this library; raise ``FileExistsError`` if it already exists without a marker."""
    parent_path, name = posixpath.split(path.rstrip("/"))
    parent = Folder(spark, parent_path or ".")
    marker = f"_{name}.stationqc"
    if parent.has(marker):
        return
    if parent.has(name):
        raise FileExistsError(
            f"{path} was not written by stationqc, so it is left alone; choose another output folder"
        )
    parent.create_text(
        marker, f"stationqc writes the table '{name}' and replaces it on a rerun.\n"
    )


def create_overwrite_writer(
    df: DataFrame, path: str, keep_other_partitions: bool = False
) -> DataFrameWriter:
    """Claim ``path`` and return a writer that overwrites the whole table, or only the partitions present in ``df``."""
    claim_table_path(df.sparkSession, path)
    mode = "dynamic" if keep_other_partitions else "static"
    return df.write.mode("overwrite").option("partitionOverwriteMode", mode)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the stored table."""
    create_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_station(
    df: DataFrame,
    path: str,
    ties: Sequence[str] = (),
    keep_other_stations: bool = False,
) -> DataFrame:
    """Write ``df`` as Parquet partitioned by station and return the stored table.

    Rows are sorted by time, with the ``ties`` columns as tie-breakers. Range partitioning on station and time
    spreads a large station across many tasks, and its file names sort chronologically.
    """
    sort_keys = ["station", "ts", *ties]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    create_overwrite_writer(sorted_df, path, keep_other_stations).partitionBy(
        "station"
    ).parquet(path)
    return read_by_station(df.sparkSession, path, df.schema)


def read_by_station(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table that may be partitioned by station, preserving codes such as ``007`` as strings."""
    if schema is None:
        inferred_df = spark.read.parquet(path)
        schema = inferred_df.withColumn(
            "station", inferred_df["station"].cast("string")
        ).schema
    df = spark.read.schema(schema).parquet(path)
    # Spark reads an empty-string partition value back as null.
    return df.withColumn("station", coalesce("station", lit(""))).select(schema.names)


def write_station_report(
    report: DataFrame, path: str, keep_other_stations: bool = False
) -> None:
    """Write a report with a few rows per station as Parquet, partitioned by station."""
    create_overwrite_writer(
        report.repartition("station"), path, keep_other_stations
    ).partitionBy("station").parquet(path)
