"""Read files of any size as record-aligned chunks that tasks can parse independently.

The byte ranges of a large file are scanned in parallel for record boundaries. Cumulative sums over the scan
summaries, one row per range, then give each chunk's start offset and the number of preceding records. A small file
is read as a single chunk and is not scanned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from stationqc.sources.boundaries import RangeScan
from stationqc.sources.filesystem import TaskFileSystem

SPLIT_BYTES_SETTING = "spark.stationqc.splitBytes"
DEFAULT_SPLIT_BYTES = 8 << 20

# A file's resume position: the offset of a record after the header, the preceding record count, and the header size.
BOOKMARK = ("bytes_done", "records_done", "head_bytes")

Scanner = Callable[[pa.NativeFile, int, int, int], RangeScan]

_SPLITS_PER_TASK = 8
_OPEN_COST_BYTES = 1 << 16
_BATCH_BYTES = 1 << 22
_RANGE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "records_done": pa.int64(),
        "split": pa.int64(),
        "counts": pa.list_(pa.int64()),
        "starts": pa.list_(pa.list_(pa.int64())),
        "closes": pa.bool_(),
        "leaves_open": pa.list_(pa.bool_()),
    }
)
_CHUNK_START_COLUMNS = ("_begin", "records_before", "_head_end")
_CUMULATIVE_WINDOW = "OVER (PARTITION BY path ORDER BY split)"
_PRECEDING_WINDOW = "OVER (PARTITION BY path ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _scan_ranges(
    files: DataFrame,
    scanner: Scanner,
    head_records: int,
    split_bytes: int,
    num_tasks: int,
) -> DataFrame:
    def summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem()
        for row in (row for batch in batches for row in batch.to_pylist()):
            with fs.open(row["path"]) as file:
                scan = scanner(
                    file, row["split"], row["split"] + split_bytes, row["size"]
                )
            first_offsets = [starts[: head_records + 1] for starts in scan.starts]
            summary = (
                row
                | scan._asdict()
                | {"counts": list(map(len, scan.starts)), "starts": first_offsets}
            )
            yield pa.RecordBatch.from_pylist([summary], _RANGE_SCHEMA)

    split_expr = f"explode(sequence(bytes_done, size - 1, {split_bytes}L)) AS split"
    splits = files.selectExpr("path", "size", "records_done", split_expr)
    schema = "counts array<long>, starts array<array<long>>, closes boolean, leaves_open array<boolean>"
    return splits.repartition(num_tasks).mapInArrow(
        summarize_ranges, f"path string, records_done long, split long, {schema}"
    )


def _resolve_range_cases(ranges: DataFrame) -> DataFrame:
    """Select each range's record ``count`` and first ``starts`` for the quote state implied by surrounding ranges."""
    flips_expr = f"count_if(leaves_open[0] AND NOT leaves_open[1]) {_PRECEDING_WINDOW}"
    base_state = f"last(if(leaves_open[0] = leaves_open[1], int(leaves_open[0]) - flips, NULL)) IGNORE NULLS {_PRECEDING_WINDOW}"
    closed_after = f"coalesce(lead(closes) IGNORE NULLS {_CUMULATIVE_WINDOW}, false)"
    case_index = (
        f"int(2 * pmod(coalesce({base_state}, 0) + flips, 2)) + int({closed_after})"
    )
    resolved = ranges.withColumn("flips", expr(flips_expr)).withColumn(
        "which", expr(case_index)
    )
    return resolved.selectExpr(
        "path",
        "records_done",
        "split",
        "counts[which] AS count",
        "starts[which] AS starts",
    )


def _compute_chunk_bounds(ranges: DataFrame, head_records: int) -> DataFrame:
    """Compute chunk offsets. Chunks start at offset 0 and at the first record of each range after the header."""
    numbered = ranges.withColumn(
        "records_before",
        expr(f"records_done + coalesce(sum(count) {_PRECEDING_WINDOW}, 0)"),
    )
    header_end = expr(
        f"get(starts, int(greatest({head_records} - records_before, -1)))"
    )
    with_header_end = numbered.withColumn(
        "_head_end", F.max(header_end).over(Window.partitionBy("path"))
    )
    chunks = with_header_end.filter(
        f"split = 0 OR count > 0 AND records_before >= {head_records}"
    )
    with_start = chunks.withColumn("_begin", expr("if(split = 0, 0, starts[0])"))
    return with_start.selectExpr(
        "path",
        "records_before",
        "_head_end",
        "_begin",
        f"lead(_begin) {_CUMULATIVE_WINDOW} AS _end",
    )


def _read_byte_range(file: pa.NativeFile, path: str, start: int, end: int) -> bytes:
    if len(data := file.read_at(end - start, start)) < end - start:
        raise OSError(f"{path} has become shorter since its folder was listed")
    return data


def _read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs = TaskFileSystem()
    offset_columns = ["_head_end", "_begin", "_end"]
    for batch in batches:
        headers, payloads, buffered_bytes = [], [], 0
        chunks = zip(
            *(batch[name].to_pylist() for name in ("path", "size", *offset_columns))
        )
        for num_read, (path, size, header_end, start, end) in enumerate(
            chunks, start=1
        ):
            with fs.open(path) if size else pa.BufferReader(b"") as file:
                headers.append(
                    _read_byte_range(file, path, 0, header_end) if start else b""
                )
                payloads.append(_read_byte_range(file, path, start or 0, end or size))
            buffered_bytes += len(headers[-1]) + len(payloads[-1])
            if buffered_bytes >= _BATCH_BYTES or num_read == len(batch):
                rows = batch[num_read - len(payloads) : num_read].drop_columns(
                    offset_columns
                )
                yield rows.append_column("head", pa.array(headers)).append_column(
                    "payload", pa.array(payloads)
                )
                headers, payloads, buffered_bytes = [], [], 0


def split_into_chunks(
    files: DataFrame, scanner: Scanner, head_records: int
) -> DataFrame:
    """Return one row per chunk, with the columns of ``files``, its ``payload`` and a ``records_before`` count.

    For every chunk but the first, ``head`` holds the bytes of the file's first ``head_records`` records. Files that
    already have a ``payload`` are not split. Others are read from ``path``, up to their ``size`` at listing time, in
    chunks of about ``spark.stationqc.splitBytes``; only an oversized record produces a larger chunk. If the
    :data:`BOOKMARK` columns are present, reading resumes from that position.
    """
    zero = lit(0).cast("long")
    if "payload" in files.columns:
        return files.withColumns({"records_before": zero, "head": lit(b"")})
    if "bytes_done" not in files.columns:
        files = files.withColumns(dict.fromkeys(BOOKMARK, zero))
    spark = files.sparkSession
    unread_bytes = col("size") - col("bytes_done")
    split_bytes = 2 * math.ceil(
        int(spark.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_SPLIT_BYTES))) / 2
    )
    num_files, total_bytes, max_bytes = (
        stat or 0
        for stat in files.agg(
            count("*"), F.sum(unread_bytes), F.max(unread_bytes)
        ).first()
    )
    task_bytes = _SPLITS_PER_TASK * max(split_bytes, DEFAULT_SPLIT_BYTES)
    min_parallelism = min(
        num_files + total_bytes // split_bytes, spark.sparkContext.defaultParallelism
    )
    num_tasks = max(
        1, min_parallelism, (total_bytes + num_files * _OPEN_COST_BYTES) // task_bytes
    )
    if max_bytes > split_bytes:
        ranges = _scan_ranges(
            files.filter(unread_bytes > split_bytes),
            scanner,
            head_records,
            split_bytes,
            num_tasks,
        )
        chunks = files.join(
            _compute_chunk_bounds(_resolve_range_cases(ranges), head_records),
            "path",
            "left",
        )
    else:
        chunks = files.withColumns(
            dict.fromkeys([*_CHUNK_START_COLUMNS, "_end"], lit(None).cast("long"))
        )
    start_columns = {
        name: coalesce(name, fallback)
        for name, fallback in zip(_CHUNK_START_COLUMNS, BOOKMARK)
    }
    chunks = chunks.withColumns(start_columns).drop(*BOOKMARK)
    schema_ddl = chunks.drop("_head_end", "_begin", "_end").schema.toNullable().toDDL()
    return chunks.repartition(num_tasks).mapInArrow(
        _read_pieces, f"{schema_ddl}, head binary, payload binary"
    )
