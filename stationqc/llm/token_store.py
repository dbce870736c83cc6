"""Store a tokenized corpus in Parquet list columns, optimized for selective reads.

``tokens`` has one file per shard, sorted by ``doc_id`` within and across files. Small row groups and pages,
together with Parquet page indexes, let readers fetch a few documents or a token range. Token ids and
metadata are separate columns. ``shards`` has one row per file and records its global token offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    octet_length,
    split,
    when,
)

from stationqc.llm.batches import iter_row_chunks
from stationqc.llm.encoding import ENCODING_CHUNK_BYTES, Encoder
from stationqc.llm.running_sums import assign_range_buckets, with_exclusive_prefix_sums
from stationqc.llm.selection import group_count
from stationqc.llm.words import RaggedArray, counts_to_offsets
from stationqc.operators.joins import join_summary
from stationqc.sources.scratch import materialize_with_metrics

TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_start long, shard_end long, ids array<int>"
)
SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet size and encoding settings. The monotonic metadata columns are always delta-encoded.

    A shard stays within both ``shard_documents`` and ``shard_text_bytes``, excluding its first and last ``doc_id``.
    """

    id_encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_documents: int = 25_000
    shard_text_bytes: int = 32 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256
    compression: str = "snappy"

    def writer_options(self) -> dict[str, str | int | bool]:
        return {
            "compression": self.compression,
            "maxRecordsPerFile": 0,
            # Parquet v2 pages delta-encode every integer column that is not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.id_encoding],
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 64,
        }


def _compute_shard_boundaries(texts: DataFrame, layout: StorageLayout) -> list[int]:
    """Return the sorted ``doc_id`` values that start a new shard, based on a prefix sum of text sizes.

    Each text counts as at least ``shard_text_bytes / shard_documents`` bytes, so one sum enforces both limits.
    """
    size = greatest(
        octet_length("text"),
        lit(group_count(layout.shard_text_bytes, layout.shard_documents)),
    )
    sizes, _, total_size = materialize_with_metrics(
        texts.select("doc_id", size.alias("load")), "loads", F.sum("load")
    )
    shard_size = min(
        layout.shard_text_bytes,
        group_count(total_size, texts.sparkSession.sparkContext.defaultParallelism),
    )
    offsets = with_exclusive_prefix_sums(
        assign_range_buckets(sizes, "doc_id"), [], ["doc_id"], before=col("load")
    )
    candidates = offsets.selectExpr(
        "doc_id", f"before DIV {shard_size} AS shard"
    ).filter("shard > 0 AND doc_id IS NOT NULL")
    return sorted(
        {
            first_id
            for _, first_id in candidates.groupBy("shard")
            .agg(F.min("doc_id"))
            .collect()
        }
    )


def _shard_number(boundaries: Sequence[int]) -> Column:
    """Return the shard index, the number of ``boundaries`` at or below ``doc_id``, using binary search."""
    boundary_array = split(lit(",".join(map(str, boundaries))), ",").try_cast(
        "array<long>"
    )
    steps = array(
        *(lit(1 << bit) for bit in range(len(boundaries).bit_length(), -1, -1))
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= col("doc_id"), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the ids to the new directory ``path``.

    A null or empty text produces only ``end_id``. Rows with a duplicate ``doc_id`` are all kept and ordered by
    text, and null ids sort first. Texts are shuffled once, before tokenization expands them. ``shards`` is
    written last, so a partially written store cannot be read. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    get_encoder = encoder.for_workers()

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for chunk in iter_row_chunks(batches, ENCODING_CHUNK_BYTES):
            ids, offsets = get_encoder().encode(chunk["text"])
            tokens = RaggedArray(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            spans = {
                "shard_start": shard_offset + tokens.bounds[:-1],
                "shard_end": shard_offset + tokens.bounds[1:],
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": chunk["shard"],
                    **spans,
                    "ids": tokens.to_arrow(),
                }
            )
            shard_offset += len(tokens.values)

    texts = docs.select(col("doc_id").cast("long"), "text")
    boundaries = _compute_shard_boundaries(texts, layout)
    sharded = texts.withColumn("shard", _shard_number(boundaries)).repartitionById(
        len(boundaries) + 1, "shard"
    )
    encoded = sharded.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode_shard, TOKENS_SCHEMA
    )
    encoded.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    shard_stats = (
        _read_raw_tokens(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.max("shard_end").alias("n_tokens"),
        )
    )
    global_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("start", global_offset).write.parquet(f"{path}/shards")


def _read_raw_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shard metadata: one row per file with its ``doc_id`` range, size and global token offset."""
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    return join_summary(
        tokens, shards.select("shard", "start"), ["shard"], spread_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        "start + shard_start AS start",
        "shard_end - shard_start AS n_tokens",
        "ids",
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each document.

    Filters on ``doc_id`` are pushed down to skip row groups and pages, and ``ids`` is only read when selected.
    """
    return _with_global_offsets(_read_raw_tokens(spark, path), read_shards(spark, path))


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Like :func:`read_tokens`, but sliced to the token range ``[start, end)``. Only overlapping pages are read."""
    shards = read_shards(spark, path).filter(
        (col("start") < end) & (col("start") + col("n_tokens") > start)
    )
    min_max_exprs = (
        agg_func(name) for name in ("shard", "start") for agg_func in (F.min, F.max)
    )
    first_shard, last_shard, first_offset, last_offset = (
        value or 0 for value in shards.agg(*min_max_exprs).first()
    )
    tokens = _read_raw_tokens(spark, path).filter(
        col("shard").between(first_shard, last_shard)
        & ((col("shard") > first_shard) | (col("shard_end") > start - first_offset))
        & ((col("shard") < last_shard) | (col("shard_start") < end - last_offset))
    )
    slice_start = greatest("start", lit(start))
    length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
    ids = F.slice(
        "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
    )
    overlapping = _with_global_offsets(tokens, shards).filter(length > 0)
    return overlapping.select(
        "doc_id", slice_start.alias("start"), length.alias("n_tokens"), ids.alias("ids")
    )


def ids_checksum(ids: Column | str = "ids") -> Column:
    """Compute the unsigned CRC-32 of an array of token ids encoded as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).tolist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "bigint")(ids)
