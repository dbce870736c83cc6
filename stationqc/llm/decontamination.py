"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its input partition into shards and builds a word-level suffix array for one shard at a time. It
streams the benchmark from shared storage in blocks of about ``block_bytes`` and binary-searches for each item's
suffixes. The corpus is therefore scanned once regardless of benchmark size, and only matches are shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    col,
    collect_set,
    expr,
    flatten,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from stationqc.llm.batches import iter_row_chunks
from stationqc.llm.benchmark_store import (
    BenchmarkBlock,
    StoredBenchmark,
    iter_prefix_hashes,
    store_benchmark,
)
from stationqc.llm.selection import exclude_documents
from stationqc.llm.suffix_array import SuffixArray
from stationqc.llm.words import (
    NOT_ALPHANUMERIC,
    RaggedArray,
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    run_starts,
)

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

_PREFIX_FILTER_SIZE = 1 << 23
_SPANS_SCHEMA = "doc_id long, text_hash long, n_words long, spans array<struct<start: long, end: long, item_id: {}>>"
_MATCHES_SCHEMA = (
    "item_id {}, n_words long, item_start long, doc_id long, doc_start long"
)


class _Shard:
    """A batch of documents encoded as word ids, with a separator after each document, and its suffix array."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = TokenizedTexts(texts, NOT_ALPHANUMERIC).hashes()
        self.starts = self.words.bounds + np.arange(len(self.words.bounds))
        self._numbers, vocabulary = pd.factorize(self.words.values)
        self._vocabulary = pd.Index(vocabulary)

    @cached_property
    def suffixes(self) -> SuffixArray:
        return SuffixArray(np.insert(self._numbers + 1, self.words.bounds[1:], 0))

    def symbols_of(self, words: np.ndarray) -> np.ndarray:
        """Map word hashes to this shard's word ids. Out-of-vocabulary words get an id that matches nothing."""
        return self._vocabulary.get_indexer(words) % (len(self._vocabulary) + 1) + 1

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1


class _PrefixFilter:
    """Membership filter on a shard's prefix hashes, used to skip benchmark suffixes that cannot match a full window."""

    def __init__(self, words: np.ndarray, benchmark: StoredBenchmark) -> None:
        prefixes = [
            hashes
            for length, hashes in iter_prefix_hashes(words, benchmark.window)
            if length in benchmark.opening_lengths
        ]
        self._sorted = np.sort(np.concatenate([*prefixes, [~np.uint64(0)]]))
        self._sieve = np.zeros(_PREFIX_FILTER_SIZE, bool)
        self._sieve[self._cells(self._sorted)] = True

    @staticmethod
    def _cells(hashes: np.ndarray) -> np.ndarray:
        return (hashes // np.uint64(2**64 // _PREFIX_FILTER_SIZE)).view(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._sieve[self._cells(hashes)])
        return candidates[
            self._sorted[np.searchsorted(self._sorted, hashes[candidates])]
            == hashes[candidates]
        ]


def _find_block_spans(
    shard: _Shard, block: BenchmarkBlock, suffixes: np.ndarray, window: int
) -> pa.StructArray:
    """Match the windows starting at ``suffixes`` against the shard and merge them into contiguous spans per item."""
    words = block.words
    item_idx = np.searchsorted(words.bounds, suffixes, "right") - 1
    widths = np.minimum(words.counts[item_idx], window)
    in_bounds = suffixes + widths <= words.bounds[item_idx + 1]
    suffixes = suffixes[in_bounds]
    item_idx = item_idx[in_bounds]
    widths = widths[in_bounds]
    patterns = RaggedArray(
        shard.symbols_of(words.values[concat_ranges(suffixes, widths)]),
        counts_to_offsets(widths),
    )
    first_rank, counts = shard.suffixes.occurrences(
        patterns.values, patterns.bounds[:-1], widths
    )
    # Deduplicate repeated windows within an item so that each is located only once.
    matched = np.flatnonzero(counts)
    unique = matched[
        np.unique(item_idx[matched] << 32 | first_rank[matched], return_index=True)[1]
    ]
    starts = shard.suffixes.order[concat_ranges(first_rank[unique], counts[unique])]
    pattern_idx = np.repeat(unique, counts[unique])
    order = np.lexsort((starts, item_idx[pattern_idx]))
    item_idx, starts, ends = (
        item_idx[pattern_idx][order],
        starts[order],
        (starts + widths[pattern_idx])[order],
    )
    is_start = run_starts(item_idx) | (starts > np.roll(ends, 1))
    fields = {
        "start": starts[is_start],
        "end": ends[np.roll(is_start, -1)],
        "item_id": block.item_ids.take(item_idx[is_start]),
    }
    return pa.record_batch(fields).to_struct_array()


def _find_covered_spans(
    benchmark: StoredBenchmark, id_type: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64(), "item_id": id_type})
    for batch in iter_row_chunks(batches, SHARD_BYTES):
        shard = _Shard(batch["text"])
        block_spans = [pa.array([], span_type)]
        prefix_filter = _PrefixFilter(shard.words.values, benchmark)
        for block in benchmark.blocks():
            if len(suffixes := prefix_filter.find(block.openings.values)):
                block_spans.append(
                    _find_block_spans(shard, block, suffixes, benchmark.window).cast(
                        span_type
                    )
                )
        starts, ends, item_ids = (
            pa.concat_arrays(block_spans).sort(by="start").flatten()
        )
        doc_starts = shard.starts[shard.document_at(starts.to_numpy())]
        fields = [
            starts.to_numpy() - doc_starts,
            ends.to_numpy() - doc_starts,
            item_ids,
        ]
        offsets = pa.array(np.searchsorted(starts.to_numpy(), shard.starts), pa.int32())
        spans = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, fields=list(span_type))
        )
        yield batch.drop_columns("text").append_column(
            "n_words", shard.words.counts
        ).append_column("spans", spans)


def _find_longest_block_matches(
    shard: _Shard, doc_ids: pa.Array, block: BenchmarkBlock
) -> pa.RecordBatch:
    words = block.words
    max_lengths = np.ones(len(block.item_ids), np.int64)
    symbols = shard.symbols_of(words.values)
    item_idx = words.owners
    suffixes = np.arange(len(words.values))
    match_lengths = shard.suffixes.longest_matches(
        symbols, suffixes, words.bounds[item_idx + 1] - suffixes
    )
    np.maximum.at(max_lengths, item_idx, match_lengths)
    best_starts = np.flatnonzero(match_lengths == max_lengths[item_idx])
    best_starts = best_starts[run_starts(item_idx[best_starts])]
    first_rank, counts = shard.suffixes.occurrences(
        symbols, best_starts, match_lengths[best_starts]
    )
    # Rank positions in doc_id order so that the minimum rank is the first occurrence in the corpus.
    doc_order = np.argsort(doc_ids.to_numpy(), kind="stable")
    doc_sizes = np.diff(shard.starts)
    positions = concat_ranges(shard.starts[doc_order], doc_sizes[doc_order])
    position_ranks = np.argsort(positions)[shard.suffixes.order]
    match_starts = positions[
        [
            position_ranks[start : start + count].min()
            for start, count in zip(first_rank, counts)
        ]
    ]
    doc_idx = shard.document_at(match_starts)
    return pa.record_batch(
        {
            "item_id": block.item_ids.take(item_idx[best_starts]),
            "n_words": match_lengths[best_starts],
            "item_start": best_starts - words.bounds[item_idx[best_starts]],
            "doc_id": doc_ids.take(doc_idx),
            "doc_start": match_starts - shard.starts[doc_idx],
        }
    )


def _find_longest_item_matches(
    benchmark: StoredBenchmark, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_chunks(batches, SHARD_BYTES):
        shard = _Shard(batch["text"])
        yield from (
            _find_longest_block_matches(shard, batch["doc_id"], block)
            for block in benchmark.blocks()
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), "text")


def _text_hash() -> Column:
    return xxhash64("text")


def _compute_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    block_bytes: int,
) -> DataFrame:
    """Return the :func:`measure_contamination` columns per distinct ``doc_id`` (including null) and ``text_hash``."""
    if window < 1:
        raise ValueError("A window must have a word")
    texts = _select_texts(docs).withColumn("text_hash", _text_hash())
    id_type = benchmark.schema["item_id"].dataType
    search = partial(
        _find_covered_spans,
        store_benchmark(benchmark, window, block_bytes),
        to_arrow_type(id_type),
    )
    matches = texts.mapInArrow(search, _SPANS_SCHEMA.format(id_type.simpleString()))
    all_spans = array_sort(array_distinct(flatten(collect_set("spans"))))
    doc_spans = matches.groupBy("doc_id", "text_hash", "n_words").agg(
        all_spans.alias("spans")
    )
    n_hit = expr("""
        aggregate(spans, struct(0L AS hit, 0L AS reached), (so_far, span) -> struct(
            so_far.hit + greatest(0L, span.end - greatest(span.start, so_far.reached)) AS hit,
            greatest(span.end, so_far.reached) AS reached)).hit""")
    item_ids = array_sort(array_distinct(array_compact("spans.item_id")))
    overlaps = doc_spans.select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        item_ids.alias("item_ids"),
        "spans",
    )
    return overlaps.withColumn(
        "contaminated",
        (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words")),
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure and locate the n-gram overlap of each full document with ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. A document word is a
    hit if a matching window covers it. The output columns are ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``,
    ``spans`` (contiguous hits per item, as zero-based word offsets from ``start`` to ``end``, exclusive) and
    ``contaminated`` (true if there are hits and they make up at least ``min_percent`` percent of the words).

    Null texts have no words. Item ids may be numbers or strings; items with a null id produce hits but are omitted
    from ``item_ids``. Documents with a null id are dropped, and the rest are deduplicated to one row per id and
    text. An empty benchmark produces no hits, and an empty corpus produces no rows.
    """
    return _compute_overlaps(
        docs.where("doc_id IS NOT NULL"), benchmark, window, min_percent, block_bytes
    ).drop("text_hash")


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each item's longest exact match in the corpus: ``n_words``, ``item_start``, ``doc_id``, ``doc_start``.

    Ties are broken by the last three columns, ascending. Items that share no words with the corpus are omitted.
    """
    texts = _select_texts(docs.where("doc_id IS NOT NULL"))
    id_type = benchmark.schema["item_id"].dataType
    search = partial(
        _find_longest_item_matches, store_benchmark(benchmark, 1, block_bytes)
    )
    matches = texts.mapInArrow(search, _MATCHES_SCHEMA.format(id_type.simpleString()))
    best_match = F.min(
        struct(
            (-col("n_words")).alias("order"),
            "n_words",
            "item_start",
            "doc_id",
            "doc_start",
        )
    )
    return (
        matches.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
        .drop("order")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop contaminated rows, as defined by :func:`measure_contamination`, from ``docs``, preserving all columns.

    Each row is evaluated on its own full text, even if its id is null or duplicated. Null and empty texts are kept.
    """
    overlaps = _compute_overlaps(docs, benchmark, window, min_percent, block_bytes)
    return exclude_documents(
        docs, overlaps.where("contaminated"), text_hash=_text_hash()
    )
