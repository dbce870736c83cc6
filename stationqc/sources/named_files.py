"""Writing one file per key under a name of its own, such as ``ME_Table1_final_output.csv``.

The files are written as drafts into a hidden subfolder. Tasks take even ranges of the rows, so a large file is
sorted and formatted in parts by many. Once all are complete, the executors join each file's parts and rename it
into place. A stopped run therefore never leaves half a file under a final name, and a task may be repeated.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
)

from stationqc.sources.filesystem import Folder, TaskFileSystem
from stationqc.sources.listing import list_files
from stationqc.sources.sinks import claim_table_path, create_overwrite_writer

CSV_OPTIONS = {
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "escape": '"',
}
NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_STAGING_FOLDER = ".drafts"
# Disable the _SUCCESS marker, which Spark would write before the files have their final names.
_STAGING_OPTIONS = {
    "maxRecordsPerFile": 0,
    "compression": "none",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_UNSAFE_FILE_CHARS = re.compile(r"^[._]|[%/:\\\x00-\x1f]")
# Characters that are escaped in partition folder names.
_UNSAFE_FOLDER_CHARS = re.compile(r"""["#%'*/:=?\\{\[\]^\x00-\x1f\x7f]""")


def _percent_encode(text: str, unsafe_chars: re.Pattern) -> str:
    return unsafe_chars.sub(lambda match: f"%{ord(match[0]):02X}", text)


@dataclass(frozen=True)
class FileNames:
    """The partitioning and naming scheme for output files.

    Attributes:
        keys: The partition columns that determine a row's file. They are not written to the file.
        template: The file name, with key placeholders in braces. Characters that are invalid in a path, or that
            would make the file hidden, are percent-encoded.
        folders: The number of leading keys that also become ``<key>=<value>`` folders. Together with the file name,
            these must uniquely identify the file.
    """

    keys: Sequence[str]
    template: str
    folders: int = 0

    def place(self, staged_path: str) -> str:
        """Return the final path of a staged file, relative to the output folder."""
        folders = posixpath.dirname(staged_path).split("/")[-len(self.keys) :]
        values = (folder.partition("=")[2] for folder in folders)
        keys = {
            key: "" if value == NULL_PARTITION_NAME else unquote(value)
            for key, value in zip(self.keys, values)
        }
        name = _percent_encode(self.template.format_map(keys), _UNSAFE_FILE_CHARS)
        return "/".join([*folders[: self.folders], name])


def _list_part_files(drafts: DataFrame) -> DataFrame:
    """Collect each output file's part paths into ``parts``, in row order. A task writes at most one part per file."""
    task_id = (
        regexp_extract("path", r"/part-(\d+)-[^/]*\z", 1).cast("int").alias("task")
    )
    parts_df = drafts.withColumn("folder", regexp_replace("path", r"/[^/]*\z", ""))
    partitioned_df = parts_df.repartition(
        drafts.sparkSession.sparkContext.defaultParallelism, "folder"
    )
    sorted_parts = sort_array(collect_list(struct(task_id, "path")))
    return (
        partitioned_df.groupBy("folder")
        .agg(sorted_parts["path"].alias("parts"))
        .select("parts")
    )


def _rename_drafts(
    spark: SparkSession, drafts: Folder, target_of: Callable[[str], str]
) -> None:
    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem()
        for batch in batches:
            for first, *rest in batch["parts"].to_pylist():
                if rest:
                    fs.join(
                        [first, *rest],
                        target_of(first),
                        header_lines=int(first.endswith(".csv")),
                    )
                else:
                    fs.rename(first, target_of(first))
            yield batch

    if drafts.is_open_to_tasks():
        committed_df = _list_part_files(list_files(spark, drafts.path)).mapInArrow(
            commit_files, "parts array<string>"
        )
        committed_df.write.format("noop").mode("append").save()
    else:
        drafts.rename_files(target_of)


def _iter_partition_texts(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[str, bytes]]:
    """Yield the partition path and concatenated bytes for each run of lines in a batch that share the same keys."""
    for batch in batches:
        rows = zip(
            zip(*(batch[key].to_pylist() for key in keys)), batch["line"].to_pylist()
        )
        for values, group in groupby(rows, itemgetter(0)):
            escaped = (
                (
                    _percent_encode(value, _UNSAFE_FOLDER_CHARS)
                    if value
                    else NULL_PARTITION_NAME
                )
                for value in values
            )
            yield "/".join(map("=".join, zip(keys, escaped))), b"".join(
                line for _, line in group
            )


def _write_staged_parts(sorted_df: DataFrame, drafts: str, keys: Sequence[str]) -> None:
    """Write part files directly from each task to the staging folder ``drafts``.

    Spark's writer would commit them on the driver one folder at a time, which for many small files takes
    longer than writing them. A retried task overwrites the parts from its earlier attempt.
    """

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem()
        part_name = f"part-{TaskContext.get().partitionId():05d}-lines.txt"
        for folder, chunks in groupby(
            _iter_partition_texts(batches, keys), itemgetter(0)
        ):
            temp_path = f"{drafts}/{folder}/_{uuid.uuid4().hex}"
            with fs.create(temp_path) as file:
                file.writelines(text for _, text in chunks)
            fs.rename(temp_path, f"{drafts}/{folder}/{part_name}")
        yield from ()

    terminated_line = concat_ws("", "line", lit("\n")).cast("binary").alias("line")
    lines_df = sorted_df.select(
        *(col(key).cast("string") for key in keys), terminated_line
    )
    lines_df.mapInArrow(write_parts, "part string").write.format("noop").mode(
        "append"
    ).save()


def _write(
    rows: DataFrame,
    path: str,
    names: FileNames,
    order: Sequence[str],
    keep_other_files: bool,
    **options: object,
) -> None:
    spark = rows.sparkSession
    run_id = uuid.uuid4().hex
    claim_table_path(spark, path)
    can_concat = Folder(
        spark, posixpath.dirname(path.rstrip("/")) or "."
    ).is_open_to_tasks()
    partitioned_df = (
        rows.repartitionByRange(*names.keys, *order)
        if can_concat
        else rows.repartition(*names.keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*names.keys, *order)
    if options["format"] == "text":
        sorted_df = sorted_df.select(*names.keys, "line")
    use_direct_write = can_concat and options["format"] == "text"
    # With an empty DataFrame, Spark's writer only creates or replaces the table folder.
    staged_df = (sorted_df.limit(0) if use_direct_write else sorted_df).withColumn(
        _STAGING_FOLDER, lit(run_id)
    )
    writer = (
        staged_df.write.mode("append")
        if keep_other_files
        else create_overwrite_writer(staged_df, path)
    )
    writer.options(**_STAGING_OPTIONS).save(
        path, partitionBy=[_STAGING_FOLDER, *names.keys], **options
    )
    output = Folder(spark, path)
    staging_name = f"{_STAGING_FOLDER}={run_id}"
    if use_direct_write:
        _write_staged_parts(sorted_df, f"{output.qualified}/{staging_name}", names.keys)
    if output.has(staging_name):
        root = output.qualified
        _rename_drafts(
            spark,
            Folder(spark, output.child(staging_name)),
            lambda part: f"{root}/{names.place(part)}",
        )
        output.remove(staging_name)


def write_csv_files(
    rows: DataFrame,
    path: str,
    names: FileNames,
    order: Sequence[str],
    keep_other_files: bool = False,
) -> None:
    """Write exactly one CSV file per key, with a header and sorted by ``order``. Nulls become empty fields.

    By default, the whole table at ``path`` is overwritten. With ``keep_other_files``, only files with the same name
    are replaced, and they stay readable until then. ``rows`` is evaluated twice, so materialize it first if it is
    expensive to compute.
    """
    _write(rows, path, names, order, keep_other_files, format="csv", **CSV_OPTIONS)


def write_text_files(
    lines: DataFrame,
    path: str,
    names: FileNames,
    order: Sequence[str],
    keep_other_files: bool = False,
) -> None:
    """Like :func:`write_csv_files`, but write each preformatted ``line`` verbatim, followed by a line feed."""
    _write(lines, path, names, order, keep_other_files, format="text")
