"""Incremental stores of cleaned logger files. Each delivery is loaded once, and loaded files are never reopened."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from stationqc.jobs.ingest import CLEAN_SCHEMA
from stationqc.sources.deliveries import with_station
from stationqc.sources.logger_files import logger_records
from stationqc.sources.scratch import materialize_with_metrics
from stationqc.sources.tables import read_if_written
from stationqc.sources.versioned import (
    ColumnPartitioning,
    VersionedTable,
    get_distinct_partitions,
)

MAX_BATCH_FILES = 50_000


def _iter_pending_batches(
    files: DataFrame, pending_df: DataFrame, n_pending: int, batch_size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield pending entries and their matching ``files`` in batches of ``batch_size``, ordered by file id.

    The ids are inlined as a literal filter so that file listings and Parquet scans can skip all other payloads.
    """
    remaining_df = pending_df.select("file_id")
    for _ in range(0, n_pending, batch_size):
        ids = [
            row.file_id
            for row in remaining_df.orderBy("file_id").limit(batch_size).collect()
        ]
        in_range = col("file_id").between(ids[0], ids[-1])
        yield pending_df.filter(in_range), files.filter(in_range).filter(
            f"file_id IN ({', '.join(map(str, ids))})"
        )
        remaining_df = pending_df.select("file_id").filter(col("file_id") > ids[-1])


class LoggerArchive:
    """Archive of records from all deliveries, loaded in batches that can be safely interrupted at any point.

    Deliveries are committed to a ledger only after their records are written.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._records = f"{folder}/records"
        self._ledger = f"{folder}/ledger"

    def ledger(self) -> DataFrame:
        """Return one row per committed file, with the ``run`` that loaded it and the ``batch`` holding its records."""
        return read_if_written(
            self._spark,
            "file_id bigint, station string, run string, batch string",
            self._ledger,
        )

    def load(
        self,
        files: DataFrame,
        run_id: str,
        batches: int = 1,
        on_written: Callable[[int, int], None] | None = None,
    ) -> int:
        """Load files not yet in the ledger and return their count. An interruption loses at most one batch of work.

        ``on_written(batch_number, total)`` is called after a batch is written, before it is committed to the ledger.
        """
        incoming_df = with_station(files).select("file_id", "station")
        pending_df, n_files = materialize_with_metrics(
            incoming_df.join(self.ledger(), "file_id", "left_anti"), "pending"
        )
        batch_size = min(max(1, -(-n_files // batches)), MAX_BATCH_FILES)
        for batch_number, (entries, batch_files) in enumerate(
            _iter_pending_batches(files, pending_df, n_files, batch_size), start=1
        ):
            batch_id = uuid.uuid4().hex
            logger_records(batch_files).write.parquet(
                f"{self._records}/batch={batch_id}"
            )
            if on_written:
                on_written(batch_number, -(-n_files // batch_size))
            entries.withColumns(
                {"run": lit(run_id), "batch": lit(batch_id)}
            ).write.mode("append").parquet(self._ledger)
        return n_files

    def records(self) -> DataFrame:
        """Return the records of committed files, excluding uncommitted output from interrupted runs."""
        written_df = read_if_written(
            self._spark, f"{CLEAN_SCHEMA}, batch string", self._records
        )
        return written_df.join(self.ledger(), ["file_id", "batch"], "left_semi").drop(
            "batch"
        )

    def contents(self) -> DataFrame:
        """Return the stored record count and time range for each committed file."""
        file_stats = self.records().groupBy("file_id")
        file_stats = file_stats.agg(
            count("*").alias("records"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        return (
            self.ledger()
            .drop("batch")
            .join(file_stats, "file_id", "left")
            .fillna({"records": 0})
        )


class CleanedFiles:
    """Store with one cleaned output per file name, fully overwritten by a newer delivery with the same name.

    Deliveries loaded together are grouped into partitions (bundles) of about ``bundle_files`` files. A load is
    atomic and rewrites only the bundles that contain a replaced delivery.

    Bundles written by this instance are deleted as soon as they are rewritten, so re-read the records after a load,
    or increase ``retained_versions`` for active readers. ``table.superseded()`` lists stale bundles from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bundle_files: int = 500,
        retained_versions: int = 1,
    ) -> None:
        self.table = VersionedTable(
            spark,
            folder,
            f"{CLEAN_SCHEMA}, bundle bigint",
            ColumnPartitioning("bundle"),
            retained_versions,
        )
        self._bundle_files = bundle_files

    def load(self, files: DataFrame) -> int:
        """Upsert the output for each file name with a newer delivery, and return the number of outputs written."""
        loaded_df = (
            self.table.read()
            .filter("line_no IS NULL")
            .selectExpr("file_name", "file_id AS old_id", "bundle")
        )
        incoming_df = files.groupBy("file_name").agg(F.max("file_id").alias("file_id"))
        pending_df = incoming_df.join(loaded_df, "file_name", "left").filter(
            "old_id IS NULL OR file_id > old_id"
        )
        pending_df, n_files = materialize_with_metrics(pending_df, "pending")
        for entries, batch_files in _iter_pending_batches(
            files, pending_df, n_files, MAX_BATCH_FILES
        ):
            self._replace(
                entries,
                batch_files,
                -(-min(n_files, MAX_BATCH_FILES) // self._bundle_files),
            )
        return n_files

    def records(self) -> DataFrame:
        """Return the stored records from the latest delivery of each file name."""
        return self.table.read().filter("line_no IS NOT NULL").drop("bundle")

    def _replace(self, entries: DataFrame, files: DataFrame, n_bundles: int) -> None:
        affected_bundles = get_distinct_partitions(entries, col("bundle"))
        unchanged_df = self.table.read(affected_bundles).join(
            entries.selectExpr("old_id AS file_id"), "file_id", "left_anti"
        )
        # Add a marker row (null line_no) per delivery so that deliveries with no records are also tracked.
        markers_df = with_station(entries.select("file_id", "file_name"))
        output_df = logger_records(files).unionByName(
            markers_df, allowMissingColumns=True
        )
        next_bundle_id = max(map(int, self.table.current().folders), default=0) + 1
        bundled_df = output_df.withColumn(
            "bundle", next_bundle_id + pmod(xxhash64("file_name"), lit(n_bundles))
        )
        self.table.replace(
            [*affected_bundles, *range(next_bundle_id, next_bundle_id + n_bundles)],
            unchanged_df.unionByName(bundled_df),
        )
