"""Helpers for inspecting Spark query plans, shuffle metrics and output files."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def executed_plans(spark: SparkSession, build_df: Callable[[], DataFrame]) -> list[str]:
    """Return the formatted plan of every action run while building and then materializing a DataFrame."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    job_description = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    try:
        build_df().write.format("noop").mode("overwrite").save()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    recent = status_store.executionsList().takeRight(100)
    executions = (recent.apply(index) for index in range(recent.size()))
    return [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == job_description
    ]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write bytes of its jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in tracked_stage_ids
    )


def count_rows_per_file(folder: Path) -> dict[Path, int]:
    """Return the row count of each Parquet part file under ``folder``."""
    return {
        file: pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    }


def list_data_files(folder: Path) -> list[Path]:
    """Recursively list the files under ``folder``, excluding checksum and marker files."""
    return sorted(file for file in folder.rglob("[!._]*") if file.is_file())
