"""Build the word shingle set of each distinct text, ordered by ascending document frequency across the corpus.

Texts are hash-partitioned into chunks of bounded size. Each chunk counts its shingles and shuffles the packed
partial counts to buckets. Each bucket sums them and returns only the shingles that occur in multiple texts. A shingle
therefore costs one entry per chunk regardless of frequency, and unique shingles (the majority) are shuffled only once.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from stationqc.llm.batches import iter_row_chunks
from stationqc.llm.selection import group_count, hash_bucket
from stationqc.llm.words import (
    RaggedArray,
    TokenizedTexts,
    counts_to_offsets,
    run_starts,
    shingles,
)
from stationqc.sources.scratch import materialize, materialize_with_metrics

# A token holds a shingle's frequency class in its high bits and its hash in the low bits, so rare tokens sort first.
HASH_BITS = 56
SETS_SCHEMA = "doc_id long, digest binary, size long, shared binary"


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's prefix-filter length: any set meeting ``threshold`` must share a token in that prefix."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def text_digest() -> Column:
    """Return the SHA-256 of ``text``, used to identify exact duplicates. Null is treated as an empty string."""
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def _unpack_arrays(column: pa.ChunkedArray, dtype: type) -> RaggedArray:
    buffers = column.drop_null().to_pylist()
    sizes = np.array([len(buffer) for buffer in buffers], np.int64)
    return RaggedArray(
        np.frombuffer(b"".join(buffers), dtype),
        counts_to_offsets(sizes // np.dtype(dtype).itemsize),
    )


def _pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    hashes, offsets = shingles(TokenizedTexts(texts).hashes(), shingle_words)
    return RaggedArray((hashes >> (64 - HASH_BITS)).view(np.int64), offsets).distinct()


def _counter_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack a bucket id and 32 hash bits into a key. Collisions only inflate frequencies, so no matches are lost."""
    return (hashes >> 32) * num_buckets >> (HASH_BITS - 32) << 32 | hashes & 0xFFFFFFFF


def _aggregate_frequency_classes(counted: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return, per chunk, the frequency classes of keys seen in multiple texts."""
    slots = _unpack_arrays(counted["slots"], np.uint32)
    counts = _unpack_arrays(counted["counts"], np.uint32)
    sorted_keys = np.sort(
        slots.values.astype(np.uint64) << 32
        | np.arange(len(slots.values), dtype=np.uint64)
    )
    indices = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    is_run_start = run_starts(sorted_keys >> 32)
    totals = np.empty(len(indices), np.int64)
    totals[indices] = np.add.reduceat(
        counts.values[indices], np.flatnonzero(is_run_start), dtype=np.int64
    )[np.cumsum(is_run_start) - 1]
    is_shared = totals > 1
    offsets = counts_to_offsets(slots.count_where(is_shared))
    counter_keys = counted["bucket"][0].as_py() << 32 | slots.values[is_shared].astype(
        np.int64
    )
    # Log-scale binning: three classes per doubling of document frequency.
    classes = np.rint(3 * np.log2(totals[is_shared])).astype(np.uint8)
    columns = {
        "counters": _pack_arrays(counter_keys, offsets),
        "classes": _pack_arrays(classes, offsets),
    }
    return pa.table({"chunk": counted["chunk"], **columns}).filter(np.diff(offsets) > 0)


def ordered_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction, chunk_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize a membership table (``doc_id``, ``digest``) and a shingle set table with one row per digest.

    Each set row has the smallest ``doc_id`` for its text, the set ``size``, and ``shared``, the sorted 64-bit tokens
    that also occur in other texts. Unique shingles implicitly sort before these. ``shared`` is empty if the
    prefix contains only unique shingles, since such a set cannot reach ``threshold`` with any other set.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    doc_metadata = texts.select(
        "doc_id",
        struct(text_digest(), octet_length("text").alias("bytes")).alias("about"),
    )
    members = materialize(
        doc_metadata.groupBy("doc_id")
        .agg(F.min("about").alias("a"))
        .select("doc_id", "a.*"),
        "members",
    )
    canonical_docs = members.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("bytes").alias("bytes")
    )
    canonical_docs, _, total_bytes = materialize_with_metrics(
        canonical_docs, "texts", F.sum(col("bytes") + octet_length("digest"))
    )
    num_chunks = num_buckets = max(
        group_count(total_bytes, chunk_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    def count_shingles(rows: pa.Table) -> pa.Table:
        hash_batches = (
            _build_shingle_sets(batch["text"], shingle_words).values
            for batch in iter_row_chunks(rows.to_batches())
        )
        counter_keys, counts = np.unique(
            np.concatenate(
                [_counter_keys(hashes, num_buckets) for hashes in hash_batches]
            ),
            return_counts=True,
        )
        starts = np.flatnonzero(run_starts(counter_keys >> 32))
        offsets = np.append(starts, len(counter_keys))
        slots, counts = (
            _pack_arrays(values.astype(np.uint32), offsets)
            for values in (counter_keys, counts)
        )
        chunk = pa.repeat(rows["chunk"][0], len(starts))
        return pa.table(
            {
                "bucket": counter_keys[starts] >> 32,
                "chunk": chunk,
                "slots": slots,
                "counts": counts,
            }
        )

    def sort_shingles(rows: pa.Table, lookup: pa.Table) -> pa.Table:
        counter_index = pd.Index(_unpack_arrays(lookup["counters"], np.int64).values)
        classes = np.append(
            _unpack_arrays(lookup["classes"], np.uint8).values, 0
        ).astype(np.int64)
        sizes, packed = [], []
        for batch in iter_row_chunks(rows.to_batches()):
            sets = _build_shingle_sets(batch["text"], shingle_words)
            ranks = classes[
                counter_index.get_indexer(_counter_keys(sets.values, num_buckets))
            ]
            is_candidate = sets.count_where(ranks == 0) < prefix_lengths(
                sets.counts, threshold
            )
            mask = (ranks > 0) & np.repeat(is_candidate, sets.counts)
            tokens = RaggedArray(
                ranks[mask] << HASH_BITS | sets.values[mask],
                counts_to_offsets(sets.count_where(mask)),
            )
            sizes.append(sets.counts)
            packed.append(_pack_arrays(*tokens.distinct()))
        doc_ids = lookup["doc_id"].take(
            pc.index_in(rows["digest"], lookup["digest"].combine_chunks())
        )
        columns = {
            "size": pa.chunked_array(sizes, pa.int64()),
            "shared": pa.chunked_array(packed, pa.binary()),
        }
        return pa.table(
            {"doc_id": doc_ids, "digest": rows["digest"], **columns}
        ).drop_null()

    # collect_set deduplicates map-side before the shuffle, so heavily duplicated texts do not skew a chunk.
    chunked_texts = texts.groupBy(
        hash_bucket(num_chunks, text_digest()).alias("chunk")
    ).agg(collect_set("text").alias("all"))
    distinct_texts = chunked_texts.select("chunk", explode_outer("all").alias("text"))
    partial_counts = distinct_texts.groupBy("chunk").applyInArrow(
        count_shingles, "bucket long, chunk long, slots binary, counts binary"
    )
    frequency_classes = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_frequency_classes, "chunk long, counters binary, classes binary"
    )
    canonical_ids = canonical_docs.select(
        hash_bucket(num_chunks, "digest").alias("chunk"), "digest", "doc_id"
    )
    lookup_by_chunk = frequency_classes.unionByName(
        canonical_ids, allowMissingColumns=True
    ).groupBy("chunk")
    cogrouped = (
        distinct_texts.select("chunk", "text", text_digest())
        .groupBy("chunk")
        .cogroup(lookup_by_chunk)
    )
    return members.drop("bytes"), materialize(
        cogrouped.applyInArrow(sort_shingles, SETS_SCHEMA), "shingle-sets"
    )
