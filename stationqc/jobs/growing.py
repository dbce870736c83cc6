"""Incremental ingestion of append-only logger files, at a cost proportional to the appended data.

Collection software appends each download to one file per station and table, for years. Rereading the entire file
for every new hour would get more expensive with each load.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, zeroifnull

from stationqc.jobs.ingest import CLEAN_SCHEMA
from stationqc.operators.joins import join_summary
from stationqc.sources.bookmarks import BOOKMARK_TYPE, with_bookmarks
from stationqc.sources.deliveries import read_deliveries
from stationqc.sources.filesystem import Folder
from stationqc.sources.logger_files import (
    PREAMBLE_LINES,
    drop_invalid_times,
    parse_logger_lines,
)
from stationqc.sources.pieces import BOOKMARK
from stationqc.sources.scratch import materialize_with_metrics
from stationqc.sources.tables import read_if_written

LEDGER_SCHEMA = (
    "path string, edition int, step bigint, batch string, file_id bigint, size bigint, received_at timestamp_ntz, "
    f"mark {BOOKMARK_TYPE}, whole_lines bigint"
)

_LINES_SCHEMA = f"path string, {CLEAN_SCHEMA}"
_FILES_PER_TASK = 1000


class IncrementalLoadStats(NamedTuple):
    """Metrics for one load: changed files, bytes past their bookmarks, and files reread from the start."""

    files: int = 0
    new_bytes: int = 0
    restarted: int = 0


class GrowingFiles:
    """Incrementally loads append-only files into ``folder``. A load can safely be interrupted at any point.

    After each load, the records match a full ingest of the input folder, with the same ids and line numbers.
    An unterminated last line is included, and is reread once the file has grown.

    No records are lost when a file is deleted or replaced by another of the same name: the replacement is a new
    version (``edition``) and is read from the start. It supersedes the earlier version only if both have the same
    ``file_id``, as with numbered deliveries. Versions are detected by the bookmark's fingerprint, so an edit in the
    middle of a large file is missed; use :class:`~stationqc.jobs.archive.CleanedFiles` for files that are edited.
    A renamed file is treated as new, so its records are duplicated, as after a repeated download. Concurrent writers
    are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._lines = f"{folder}/lines"
        self._ledger = f"{folder}/bookmarks"

    def ledger(self) -> DataFrame:
        """Return one row per detected file change (``step``), with the ``batch`` that holds the new lines."""
        return read_if_written(self._spark, LEDGER_SCHEMA, self._ledger)

    def load(
        self, input_folder: str, skip_lines: int = PREAMBLE_LINES
    ) -> IncrementalLoadStats:
        """Load new data under ``input_folder``. Files with an unchanged size and timestamp are not opened."""
        if not Folder(self._spark, input_folder).is_open_to_tasks():
            raise NotADirectoryError(
                f"{input_folder} is no folder in which tasks can read ranges of bytes"
            )
        changed_files, n_files = materialize_with_metrics(
            self._changed(read_deliveries(self._spark, input_folder)), "changed"
        )
        if not n_files:
            return IncrementalLoadStats()
        n_partitions = max(
            min(n_files, self._spark.sparkContext.defaultParallelism),
            n_files // _FILES_PER_TASK,
        )
        metric_exprs = expr("sum(size - bytes_done)"), expr(
            "count_if(step > 1 AND NOT continues)"
        )
        files, *metrics = materialize_with_metrics(
            _with_resume_offsets(changed_files.repartition(n_partitions)),
            "bookmarks",
            *metric_exprs,
        )

        batch_id = uuid.uuid4().hex
        batch_path = f"{self._lines}/batch={batch_id}"
        parse_logger_lines(
            files.select("file_id", "file_name", "path", "size", *BOOKMARK), skip_lines
        ).write.parquet(batch_path)
        self._enter(
            files, self._spark.read.schema(_LINES_SCHEMA).parquet(batch_path), batch_id
        )
        return IncrementalLoadStats(*metrics)

    def records(self) -> DataFrame:
        """Return the records as of each file's last committed load, with the clean table's schema."""
        edition_window = Window.partitionBy("path", "edition")
        file_id_window = Window.partitionBy("path", "file_id")
        is_last = col("step") == F.max("step").over(edition_window)
        entries = self.ledger().withColumns(
            {
                "is_last": is_last,
                "file_id": max_by("file_id", "step").over(edition_window),
            }
        )
        current_entries = entries.withColumn(
            "newest", F.max("edition").over(file_id_window)
        ).filter("edition = newest")
        valid_batches = current_entries.select(
            "path", "batch", "file_id", "whole_lines", "is_last"
        )
        lines = drop_invalid_times(
            read_if_written(self._spark, f"{_LINES_SCHEMA}, batch string", self._lines)
        )
        committed_lines = join_summary(
            lines.drop("file_id"),
            valid_batches,
            ["path", "batch"],
            spread_by=["line_no"],
        )
        return committed_lines.filter("is_last OR line_no <= whole_lines").select(
            lines.drop("path", "batch").columns
        )

    def _changed(self, files: DataFrame) -> DataFrame:
        """Return new and modified files, with the state from their latest ledger entries."""
        file_state = struct(
            "edition", "step", "size", "received_at", "mark", "whole_lines"
        )
        joined = files.join(
            self.ledger().groupBy("path").agg(max_by(file_state, "step").alias("old")),
            "path",
            "left",
        )
        changed_files = joined.filter(
            "old IS NULL OR size != old.size OR received_at != old.received_at"
        )
        return changed_files.selectExpr(
            *files.columns,
            "old.edition",
            "old.step",
            "old.whole_lines",
            "old.mark AS old_mark",
        )

    def _enter(self, files: DataFrame, lines: DataFrame, batch_id: str) -> None:
        """Commit the stored ``lines`` to the ledger. Each file's entry is independent, so a partial write is safe."""
        last_lines = lines.groupBy("path").agg(F.max("line_no").alias("last_line"))
        # A full character past the bookmark counts as a line; a partial character does not.
        complete_lines_expr = "if(mark.bytes_done = 0, 0, coalesce(last_line - int(size - mark.bytes_done >= 2), records_done))"
        joined = files.join(last_lines, "path", "left")
        entries = joined.withColumns(
            {"whole_lines": expr(complete_lines_expr), "batch": lit(batch_id)}
        )
        entries.select(self.ledger().columns).write.mode("append").parquet(self._ledger)


def _with_resume_offsets(changed_files: DataFrame) -> DataFrame:
    """Add each changed file's resume offsets, new bookmark (``mark``), and next ``step`` and ``edition``."""
    return with_bookmarks(changed_files).withColumns(
        {
            "bytes_done": expr("if(continues, old_mark.bytes_done, 0)"),
            "records_done": expr("if(continues, whole_lines, 0)"),
            "head_bytes": col("mark.head_bytes"),
            "edition": expr("if(continues, edition, zeroifnull(edition) + 1)"),
            "step": zeroifnull("step") + 1,
        }
    )
