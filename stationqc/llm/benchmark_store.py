"""Store a benchmark of any size as a table of word hashes in the shared folder, for tasks to read block by block."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set

from stationqc.llm.batches import iter_row_chunks
from stationqc.llm.words import NOT_ALPHANUMERIC, RaggedArray, TokenizedTexts, mix64
from stationqc.sources.filesystem import Folder, TaskFileSystem
from stationqc.sources.scratch import create_scratch_folder


def iter_prefix_hashes(
    word_hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For n = 1, 2, 4, ... and ``max_length``, yield n and the hashes of the n-grams starting at each position."""
    length, hashes = 1, word_hashes
    yield length, hashes
    while step := min(length, max_length - length):
        length = length + step
        hashes = mix64(hashes) + np.roll(hashes, -step)
        yield length, hashes


def _lists_to_per_text(lists: pa.ChunkedArray) -> RaggedArray:
    lists = lists.combine_chunks()
    return RaggedArray(
        lists.flatten().to_numpy().view(np.uint64),
        lists.offsets.to_numpy().astype(np.int64),
    )


class BenchmarkBlock:
    """One Parquet row group of the benchmark. Columns are loaded lazily."""

    def __init__(self, file: pq.ParquetFile, number: int) -> None:
        self._file, self._number = file, number

    def _column(self, name: str) -> pa.ChunkedArray:
        return self._file.read_row_group(self._number, [name], use_threads=False)[name]

    @cached_property
    def item_ids(self) -> pa.Array:
        return self._column("item_id").combine_chunks()

    @cached_property
    def words(self) -> RaggedArray:
        return _lists_to_per_text(self._column("words"))

    @cached_property
    def openings(self) -> RaggedArray:
        """Each word's hash from :func:`iter_prefix_hashes`, for the longest prefix that fits a window of its item."""
        return _lists_to_per_text(self._column("openings"))


@dataclass(frozen=True)
class StoredBenchmark:
    """The benchmark table's file paths and the prefix lengths used by its items."""

    paths: tuple[str, ...]
    is_shipped: bool
    window: int
    opening_lengths: frozenset[int]

    def blocks(self) -> Iterator[BenchmarkBlock]:
        """Yield the blocks one at a time. Call this from within a Spark task."""
        filesystem = TaskFileSystem()
        for path in self.paths:
            with (
                pa.OSFile(SparkFiles.get(posixpath.basename(path)))
                if self.is_shipped
                else filesystem.open(path)
            ) as source:
                file = pq.ParquetFile(source)
                yield from (
                    BenchmarkBlock(file, row_group)
                    for row_group in range(file.num_row_groups)
                )


def store_benchmark(
    benchmark: DataFrame, window_size: int, block_bytes: int
) -> StoredBenchmark:
    """Write the distinct items that contain words from the executors, in row groups of about ``block_bytes``.

    If Python tasks cannot access the shared folder, Spark distributes the files to the executors' local disks.
    """

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            word_hashes = TokenizedTexts(chunk["text"], NOT_ALPHANUMERIC).hashes()
            prefix_hashes, prefix_lengths = word_hashes.values.copy(), np.zeros(
                len(chunk), np.int32
            )
            for length, hashes in iter_prefix_hashes(word_hashes.values, window_size):
                prefix_lengths[word_hashes.counts >= length] = length
                np.copyto(
                    prefix_hashes,
                    hashes,
                    where=np.repeat(word_hashes.counts >= length, word_hashes.counts),
                )
            list_arrays = (
                RaggedArray(values.view(np.int64), word_hashes.bounds).to_arrow()
                for values in (word_hashes.values, prefix_hashes)
            )
            yield pa.record_batch(
                [chunk["item_id"], prefix_lengths, *list_arrays],
                ["item_id", "length", "words", "openings"],
            )

    spark = benchmark.sparkSession
    observation = Observation()
    folder = f"{create_scratch_folder(spark, 'benchmark')}/items"
    id_type = benchmark.schema["item_id"].dataType
    schema = f"item_id {id_type.simpleString()}, length int, words array<long>, openings array<long>"
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .mapInArrow(hash_items, schema)
        .filter("length > 0")
    )
    write_options = {
        "compression": "none",
        "parquet.enable.dictionary": False,
        "parquet.block.size": block_bytes,
        "parquet.page.size.row.check.min": 1,
    }
    items.observe(observation, collect_set("length").alias("lengths")).write.options(
        **write_options
    ).parquet(folder)
    paths = tuple(
        sorted(map(unquote, spark.read.schema(schema).parquet(folder).inputFiles()))
    )
    is_shipped = not Folder(spark, folder).is_open_to_tasks()
    for path in paths if is_shipped else ():
        spark.sparkContext.addFile(path)
    return StoredBenchmark(
        paths, is_shipped, window_size, frozenset(observation.get["lengths"])
    )
