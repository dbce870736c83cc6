"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss.

Each result is a Parquet table in a new folder that is deleted when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from stationqc.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a session within one process may leave it unset."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted when the application ends."""
    return Folder(spark, get_shared_folder(spark)).create_temporary(
        f"stationqc-{label}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage; downstream reads scan only the columns they need."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, label: str, keys: Sequence[str], sort_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`materialize`, but later steps can group, join and window by ``keys`` without a shuffle.

    Writes one sorted file per shuffle partition. Spark stores bucketing metadata in its catalog, so the
    table is registered there just long enough to load it.
    """
    spark = df.sparkSession
    table_name = f"stationqc_{uuid.uuid4().hex}"
    limit_settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(setting)) for setting in limit_settings)
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys, *sort_columns)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=f"{create_scratch_folder(spark, label)}/rows"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(df: DataFrame, label: str, *metrics: Column) -> tuple:
    """Materialize ``df`` and return it with the row count and aggregate ``metrics`` observed during the write."""
    observation = Observation()
    aliased_metrics = (
        metric.alias(f"figure_{i}") for i, metric in enumerate([count("*"), *metrics])
    )
    return (
        materialize(df.observe(observation, *aliased_metrics), label),
        *observation.get.values(),
    )
