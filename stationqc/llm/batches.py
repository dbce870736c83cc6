"""Run NumPy code over text columns in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from stationqc.llm.words import (
    RaggedArray,
    TokenizedTexts,
    counts_to_offsets,
    run_starts,
    shingles,
)

TEXT_CHUNK_BYTES = 1 << 19
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a size. This does not affect results.

    A task holds several copies of a batch outside the JVM heap, and whole documents fill the default of 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4m")


def _chunk_bounds(texts: pa.Array, piece_bytes: int) -> Iterator[tuple[int, int]]:
    byte_offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    return pairwise(
        [*np.flatnonzero(run_starts(byte_offsets // piece_bytes)).tolist(), len(texts)]
    )


def iter_text_chunks(
    texts: pa.Array, piece_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, each exceeding ``piece_bytes`` by at most one text."""
    return (texts[start:end] for start, end in _chunk_bounds(texts, piece_bytes))


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], piece_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of rows whose ``text`` column exceeds ``piece_bytes`` by at most one text."""
    return (
        batch[start:end]
        for batch in batches
        for start, end in _chunk_bounds(batch["text"], piece_bytes)
    )


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    piece_bytes: int = TEXT_CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to chunks of ``text`` as an Arrow UDF. No other column is sent to Python."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(chunk) for chunk in iter_text_chunks(texts, piece_bytes)]
        )

    return arrow_udf(apply, result_type)(text)


def rows_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow array with one list per row."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to compressed Arrow IPC bytes, which Spark treats as a single opaque value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(serialized: bytes | pa.Buffer) -> pa.RecordBatch:
    """Deserialize a batch produced by :func:`serialize_batch`."""
    return pa.ipc.open_stream(
        serialized, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def minhash_signature(text: Column | str, shingle_words: int = 5) -> Column:
    """Return the minimum shingle hash of each text, or null for a text without words.

    Exact duplicates always match; near duplicates match with a probability equal to their Jaccard similarity.
    """

    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingle_hashes = shingles(TokenizedTexts(texts).hashes(), shingle_words)
        return pa.array(
            shingle_hashes.reduce(np.minimum).view(np.int64),
            mask=shingle_hashes.counts == 0,
        )

    return apply_text_udf(compute_minhash, text, "bigint")
