"""List files recursively on the executors and materialize the result in the shared folder."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit, timestamp_micros

from stationqc.sources.filesystem import Folder, TaskFileSystem
from stationqc.sources.scratch import materialize_with_metrics

# A task lists at most this many of the subfolders it discovers. The rest are redistributed in the next round.
MAX_SUBFOLDERS_PER_TASK = 64
# The equivalent limit for files whose size and modification time need individual lookups.
MAX_LOOKUPS_PER_TASK = 10_000

_FOLDERS_PER_TASK = 1000
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "micros": pa.int64(),
    }
)


class _Entry(NamedTuple):
    """A listed file or, if ``size`` is ``None``, a file or folder deferred to another task."""

    path: str
    is_folder: bool = False
    size: int | None = None
    micros: int | None = None


def _yield_file_entry(path: str, file_info: FileInfo) -> Iterator[_Entry]:
    if file_info.is_file:
        yield _Entry(path, size=file_info.size, micros=file_info.mtime_ns // 1000)


def _walk(fs: TaskFileSystem, folders: Iterable[str], lookups: int) -> Iterator[_Entry]:
    queue = deque(folders)
    for _ in range(len(queue) + MAX_SUBFOLDERS_PER_TASK):
        if not queue:
            return
        folder = queue.popleft()
        for entry in fs.entries(folder):
            if entry.base_name.startswith((".", "_")) or entry.base_name.endswith(
                "._COPYING_"
            ):
                continue
            path = f"{folder}/{entry.base_name}"
            if entry.type == FileType.Directory:
                queue.append(path)
            elif entry.type != FileType.Unknown:
                yield from _yield_file_entry(path, entry)
            elif lookups:
                lookups -= 1
                yield from _yield_file_entry(path, fs.look_up(path))
            else:
                yield _Entry(path)
    yield from (_Entry(folder, is_folder=True) for folder in queue)


def _expand_pending_entries(pending_df: DataFrame, lookups: int) -> DataFrame:
    """List each pending folder and fetch the metadata of each pending file."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem()
        for batch in batches:
            pending = [_Entry(**row) for row in batch.to_pylist()]
            files = (
                _yield_file_entry(entry.path, fs.look_up(entry.path))
                for entry in pending
                if not entry.is_folder
            )
            folders = (entry.path for entry in pending if entry.is_folder)
            entries = chain(chain.from_iterable(files), _walk(fs, folders, lookups))
            while chunk := list(islice(entries, 10_000)):
                yield pa.record_batch(list(zip(*chunk)), _ENTRY_SCHEMA)

    return pending_df.mapInArrow(
        expand_batches, "path string, is_folder boolean, size long, micros long"
    )


def list_files(
    spark: SparkSession, folder: str, lookups: int = MAX_LOOKUPS_PER_TASK
) -> DataFrame:
    """Return a call-time snapshot of ``path``, ``size`` and ``modified`` for every file under ``folder``.

    Empty files are included. As in Spark's file sources, names starting with a dot or an underscore are skipped,
    as are in-progress ``._COPYING_`` uploads. Folders are distributed across tasks. Each folder is listed by a single
    task, but if the listing lacks sizes and modification times, fetching them is distributed too, at about
    ``lookups`` files per task. Files deleted during the listing are omitted.
    """
    root_columns = lit(Folder(spark, folder).qualified).alias("path"), lit(True).alias(
        "is_folder"
    )
    pending_df = spark.range(1, numPartitions=1).select(*root_columns)
    file_dfs = []
    while True:
        metrics = count("size"), count_if("is_folder")
        entries_df, n_entries, n_files, n_folders = materialize_with_metrics(
            _expand_pending_entries(pending_df, lookups), "listing", *metrics
        )
        file_dfs.append(entries_df.filter("size IS NOT NULL"))
        if not (n_pending := n_entries - n_files):
            return reduce(DataFrame.union, file_dfs).select(
                "path", "size", timestamp_micros("micros").alias("modified")
            )
        n_full_tasks = (
            n_folders // _FOLDERS_PER_TASK + (n_pending - n_folders) // lookups
        )
        n_tasks = max(
            min(n_pending, spark.sparkContext.defaultParallelism), n_full_tasks
        )
        pending_df = (
            entries_df.filter("size IS NULL")
            .select("path", "is_folder")
            .repartition(n_tasks)
        )
