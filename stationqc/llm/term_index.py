"""Term frequencies by language and source, using single-pass in-memory indexing (Heinz and Zobel, 2003).

Each task buffers postings with a local term dictionary until it reaches its memory limit, then spills them to
the shuffle as one term-sorted run per hash shard. A shard's runs are combined with a heap-based k-way merge.
Runs are shuffled as pages sorted by first key, so the merge holds at most one page per run in memory.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from stationqc.llm.batches import deserialize_batch, serialize_batch, iter_row_chunks
from stationqc.llm.words import (
    RaggedArray,
    TokenizedTexts,
    counts_to_offsets,
    run_starts,
    split_bytes,
)

NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
BLOCK_BYTES = 96 << 20
PAGE_BYTES = 1 << 18
TEXT_CHUNK_BYTES = 1 << 21

_TERM_END = re.compile(rb"[%s]|\Z" % re.escape(NOT_LETTERS))
_POSTING = np.dtype([("source", "<i8"), ("count", "<i8")])
_DICTIONARY_ENTRY_BYTES = 120
_MERGE_BATCH_SIZE = 256

# (key, document frequency, packed postings), where the key is the term and language separated by a NUL byte.
Entry = tuple[bytes, int, bytes]


def group_columns() -> list[Column]:
    """Return ``lang`` and ``source`` with nulls as empty strings, and ``source_key``, the source hash in postings."""
    lang, source = (
        coalesce(col(name).cast("string"), lit("")) for name in ("lang", "source")
    )
    return [
        lang.alias("lang"),
        source.alias("source"),
        xxhash64(source).alias("source_key"),
    ]


def _to_list(array: pa.Array) -> list:
    return array.to_numpy(zero_copy_only=False).tolist()


def _split_text(text: pa.Buffer, passage_bytes: int) -> Iterator[pa.Array]:
    """Split a text at term boundaries into zero-copy chunks that exceed ``passage_bytes`` by at most one term."""
    start = 0
    while start < len(text):
        end = _TERM_END.search(text, start + passage_bytes).start()
        yield split_bytes(text[start:end], np.array([0, end - start]))
        start = end


class PostingsBuffer:
    """In-memory postings for the documents a task has read since its last spill."""

    def __init__(self) -> None:
        self.size = 0
        self._terms: dict[bytes, int] = {}
        self._groups: dict[tuple[bytes, int], int] = {}
        self._postings: list[np.ndarray] = []

    def _numbers(self, dictionary: dict, keys: Iterable) -> np.ndarray:
        previous_size = len(dictionary)
        ids = [dictionary.setdefault(key, len(dictionary)) for key in keys]
        self.size += (len(dictionary) - previous_size) * _DICTIONARY_ENTRY_BYTES
        return np.array(ids, np.int32)

    def _term_numbers(self, texts: pa.Array) -> RaggedArray:
        words = TokenizedTexts(texts, NOT_LETTERS)
        previous_size = len(self._terms)
        letters = words.data.lower().translate(None, NOT_LETTERS)
        encoded = (
            split_bytes(letters, counts_to_offsets(words.lengths))
            .view(pa.binary())
            .dictionary_encode()
        )
        term_ids = self._numbers(self._terms, _to_list(encoded.dictionary))
        self.size += (
            pc.binary_length(encoded.dictionary)
            .to_numpy()[term_ids >= previous_size]
            .sum()
        )
        return RaggedArray(
            term_ids.astype(np.int64)[encoded.indices.to_numpy()], words.bounds
        )

    def _post(
        self,
        batch: pa.RecordBatch,
        term_ids: np.ndarray,
        row_indices: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        if len(term_ids):
            group_ids = self._numbers(
                self._groups,
                zip(_to_list(batch["lang"]), _to_list(batch["source_key"])),
            )
            self._postings.append(
                np.stack([term_ids, group_ids[row_indices], counts], dtype=np.int32)
            )
            self.size += self._postings[-1].nbytes

    def _add_long(self, row: pa.RecordBatch, passage_bytes: int) -> None:
        counts = np.zeros(0, np.int64)
        for chunk in _split_text(row["text"][0].as_buffer(), passage_bytes):
            chunk_term_ids = self._term_numbers(chunk).values
            counts = np.pad(counts, (0, len(self._terms) - len(counts)))
            np.add.at(counts, chunk_term_ids, 1)
        term_ids = np.flatnonzero(counts)
        self._post(row, term_ids, np.zeros_like(term_ids), counts[term_ids])

    def add(self, batch: pa.RecordBatch, passage_bytes: int = TEXT_CHUNK_BYTES) -> None:
        """Add a (term, group, count) posting for each distinct term in each document.

        Texts longer than ``passage_bytes`` are counted in chunks but still produce one posting per term.
        """
        is_long = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() > passage_bytes
        )
        for row_index in np.flatnonzero(is_long):
            self._add_long(batch[row_index : row_index + 1], passage_bytes)
        if len(short_docs := batch.filter(~is_long) if is_long.any() else batch):
            term_ids = self._term_numbers(short_docs["text"])
            term_doc_keys, counts = np.unique(
                term_ids.values * len(short_docs) + term_ids.owners, return_counts=True
            )
            self._post(short_docs, *np.divmod(term_doc_keys, len(short_docs)), counts)

    def _entries(self) -> pa.RecordBatch:
        groups = sorted(self._groups)
        langs, sources = zip(*groups)
        lang_ids = np.cumsum(run_starts(np.array(langs, object)))
        term, group, count = np.concatenate(self._postings, axis=1)
        sort_keys = (
            term.astype(np.int64) * len(groups)
            + np.argsort([self._groups[key] for key in groups])[group]
        )
        order = np.argsort(sort_keys)
        key_starts = np.flatnonzero(run_starts(sort_keys[order]))
        term, group = np.divmod(sort_keys[order[key_starts]], len(groups))
        postings = np.rec.fromarrays(
            [np.array(sources)[group], np.add.reduceat(count[order], key_starts)],
            _POSTING,
        )
        entry_starts = np.flatnonzero(run_starts(term) | run_starts(lang_ids[group]))
        terms = pa.array(list(self._terms)).take(term[entry_starts])
        langs = pa.array(langs).take(group[entry_starts])
        offsets = np.append(entry_starts, len(postings)) * _POSTING.itemsize
        return pa.record_batch(
            {
                "key": pc.binary_join_element_wise(terms, langs, b"\0"),
                "documents": np.diff(key_starts[entry_starts], append=len(sort_keys)),
                "postings": split_bytes(postings.tobytes(), offsets).view(pa.binary()),
            }
        )

    def spill(self, shards: int, page_bytes: int) -> Iterator[pa.RecordBatch]:
        """Yield the buffered postings as serialized pages, forming one sorted run per shard."""
        if not self._postings:
            return
        entries = self._entries()
        shard_ids = (
            np.fromiter(map(zlib.crc32, _to_list(entries["key"])), np.int64) % shards
        )
        order = pc.sort_indices(entries["key"]).to_numpy()
        order = order[np.argsort(shard_ids[order], kind="stable")]
        entries, shard_ids = entries.take(order), shard_ids[order].astype(np.int32)
        sizes = sum(
            pc.binary_length(entries[name]).to_numpy() for name in ("key", "postings")
        )
        page_starts = np.flatnonzero(
            run_starts(shard_ids)
            | run_starts(counts_to_offsets(sizes)[:-1] // page_bytes)
        )
        pages = [
            serialize_batch(entries[start:end])
            for start, end in pairwise([*page_starts, len(entries)])
        ]
        yield pa.record_batch(
            {
                "shard": shard_ids[page_starts],
                "first_key": entries["key"].take(page_starts),
                "page": pages,
            }
        )


def merge_pages(pages: Iterable[Iterator[Entry]]) -> Iterator[Entry]:
    """Yield all entries in key order, opening pages lazily. ``pages`` must be sorted by first key."""
    heap: list[tuple[bytes, int, Entry, Iterator[Entry]]] = []

    def drain_heap(max_key: bytes | None) -> Iterator[Entry]:
        while heap and (max_key is None or heap[0][0] <= max_key):
            _, page_index, entry, page = heap[0]
            yield entry
            if next_entry := next(page, None):
                heapq.heapreplace(heap, (next_entry[0], page_index, next_entry, page))
            else:
                heapq.heappop(heap)

    for page_index, page in enumerate(pages):
        first_entry = next(page)
        yield from drain_heap(first_entry[0])
        heapq.heappush(heap, (first_entry[0], page_index, first_entry, page))
    yield from drain_heap(None)


def _sum_counts_by_source(posting_lists: list[bytes]) -> RaggedArray:
    """Sum the counts by source within each posting list."""
    postings = np.frombuffer(b"".join(posting_lists), _POSTING)
    list_indices = np.repeat(
        np.arange(len(posting_lists)),
        [len(packed) // _POSTING.itemsize for packed in posting_lists],
    )
    postings = postings[np.lexsort((postings["source"], list_indices))]
    group_starts = np.flatnonzero(
        run_starts(list_indices) | run_starts(postings["source"])
    )
    sums = postings[group_starts]
    sums["count"] = np.add.reduceat(postings["count"], group_starts)
    return RaggedArray(
        sums,
        np.searchsorted(list_indices[group_starts], np.arange(len(posting_lists) + 1)),
    )


def _filter_frequent_terms(
    entries: Iterator[Entry], min_documents: int
) -> Iterator[tuple[bytes, bytes]]:
    for key, group in groupby(entries, itemgetter(0)):
        doc_frequency, posting_lists = 0, []
        for _, count, postings in group:
            doc_frequency += count
            posting_lists.append(postings)
            if len(posting_lists) == _MERGE_BATCH_SIZE:
                posting_lists = [
                    _sum_counts_by_source([b"".join(posting_lists)]).values.tobytes()
                ]
        if doc_frequency >= min_documents:
            yield key, b"".join(posting_lists)


def _to_frequency_batches(
    entries: Iterator[tuple[bytes, bytes]], batch_bytes: int = 1 << 22
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(batch: dict[bytes, bytes]) -> pa.RecordBatch:
        terms, _, langs = zip(*(key.partition(b"\0") for key in batch))
        sums = _sum_counts_by_source(list(batch.values()))
        sources, counts = (
            RaggedArray(sums.values[name].copy(), sums.bounds).to_arrow()
            for name in _POSTING.names
        )
        return pa.record_batch(
            {"lang": langs, "term": terms, "source_keys": sources, "counts": counts}
        )

    batch, size = {}, 0
    for key, postings in entries:
        batch[key] = postings
        size += len(key) + len(postings)
        if size >= batch_bytes:
            yield to_record_batch(batch)
            batch, size = {}, 0
    if batch:
        yield to_record_batch(batch)


def term_frequencies(
    docs: DataFrame,
    min_documents: int = 1,
    shards: int | None = None,
    block_bytes: int = BLOCK_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Count occurrences by source for terms that appear in at least ``min_documents`` documents of a language.

    Returns ``lang``, ``term``, ``source_keys`` and ``counts``. A term is a maximal run of ASCII letters and
    non-ASCII characters, with A-Z lowercased. Every row of ``docs`` (``text``, ``lang``, ``source``) counts as a
    document, including duplicates, and nulls are treated as empty strings. Texts and terms are never truncated.
    Empty input gives an empty result.

    A task spills once its buffer reaches ``block_bytes``, but only between documents: a long text is tokenized in
    2 MB chunks, and its distinct terms must fit in memory. ``shards`` defaults to the number of shuffle partitions.
    """
    passage_bytes = min(block_bytes, TEXT_CHUNK_BYTES)
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = PostingsBuffer()
        for chunk in iter_row_chunks(batches, passage_bytes):
            buffer.add(chunk, passage_bytes)
            if buffer.size >= block_bytes:
                yield from buffer.spill(shards, page_bytes)
                buffer = PostingsBuffer()
        yield from buffer.spill(shards, page_bytes)

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            deserialize_batch(page.as_buffer())
            for batch in batches
            for page in batch["page"]
        )
        entries = merge_pages(zip(*map(_to_list, page.columns)) for page in pages)
        return _to_frequency_batches(_filter_frequent_terms(entries, min_documents))

    texts = docs.select("text", *group_columns()).select(
        "text", col("lang").cast("binary"), "source_key"
    )
    runs = texts.mapInArrow(index_partition, "shard int, first_key binary, page binary")
    pages = (
        runs.repartitionById(shards, "shard")
        .sortWithinPartitions("first_key")
        .select("page")
    )
    merged = pages.mapInArrow(
        merge_shard,
        "lang binary, term binary, source_keys array<long>, counts array<long>",
    )
    return merged.withColumns(
        {name: col(name).cast("string") for name in ("lang", "term")}
    )
