"""Bookmarks for incremental reads of growing logger files, with checksums to detect rewritten files.

A bookmark is the byte offset after a file's last line terminator, so it excludes any partially written line. Its
checksum covers the file's first bytes and those just before the offset. Computing or validating a bookmark reads a
few kilobytes, regardless of file size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from stationqc.sources.boundaries import scan_utf16_lines
from stationqc.sources.filesystem import TaskFileSystem
from stationqc.sources.logger_files import HEADER_LINES

BOOKMARK_TYPE = "struct<bytes_done: bigint, head_bytes: bigint, seal: string>"
CHECKSUM_BYTES = 1 << 13

_SEARCH_BYTES = 1 << 13
_BOOKMARK_ARROW_TYPE = pa.struct(
    {"bytes_done": pa.int64(), "head_bytes": pa.int64(), "seal": pa.string()}
)


class Bookmark(NamedTuple):
    """A resume position in a logger file. Both offsets are 0 until the header is complete.

    Attributes:
        bytes_done: End offset of the last complete line.
        head_bytes: End offset of the header lines.
        seal: Checksum of the file's first bytes and those just before ``bytes_done``.
    """

    bytes_done: int
    head_bytes: int
    seal: str


def _compute_checksum(file: pa.NativeFile, end: int) -> str:
    length = min(end, CHECKSUM_BYTES)
    return hashlib.blake2b(
        file.read_at(length, 0) + file.read_at(length, end - length), digest_size=16
    ).hexdigest()


def compute_bookmark(file: pa.NativeFile, size: int) -> Bookmark:
    """Compute the bookmark for the first ``size`` bytes of a UTF-16 file."""

    def iter_line_starts(offsets: Iterable[int]) -> Iterator[list[int]]:
        # Passing size + 1 counts EOF as a line start if a line terminator precedes it.
        return (
            scan_utf16_lines(file, offset, offset + _SEARCH_BYTES, size + 1)
            .starts[0]
            .tolist()
            for offset in offsets
        )

    offsets = range(0, size + 1, _SEARCH_BYTES)
    header_bytes = next(
        islice(chain.from_iterable(iter_line_starts(offsets)), HEADER_LINES, None), 0
    )
    end = (
        next(starts[-1] for starts in iter_line_starts(reversed(offsets)) if starts)
        if header_bytes
        else 0
    )
    return Bookmark(end, header_bytes, _compute_checksum(file, end))


def continues(file: pa.NativeFile, size: int, bookmark: Bookmark) -> bool:
    """Return whether a file of ``size`` bytes still reaches ``bookmark`` and matches its checksum."""
    return (
        size >= bookmark.bytes_done
        and _compute_checksum(file, bookmark.bytes_done) == bookmark.seal
    )


def _compute_batch_bookmarks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem = TaskFileSystem()
    for batch in batches:
        bookmarks, can_resume = [], []
        for path, size, old_bookmark in zip(
            *(batch[name].to_pylist() for name in ("path", "size", "old_mark"))
        ):
            with filesystem.open(path) as file:
                bookmarks.append(compute_bookmark(file, size)._asdict())
                can_resume.append(
                    old_bookmark is not None
                    and continues(file, size, Bookmark(**old_bookmark))
                )
        bookmarked_batch = batch.append_column(
            "mark", pa.array(bookmarks, _BOOKMARK_ARROW_TYPE)
        )
        yield bookmarked_batch.append_column(
            "continues", pa.array(can_resume, pa.bool_())
        )


def with_bookmarks(files: DataFrame) -> DataFrame:
    """Add each file's new bookmark (``mark``) and whether it can resume (``continues``) from nullable ``old_mark``."""
    return files.mapInArrow(
        _compute_batch_bookmarks,
        f"{files.schema.toNullable().toDDL()}, mark {BOOKMARK_TYPE}, continues boolean",
    )
