"""Tokenize batches of text into words and shingles, represented as NumPy arrays of 64-bit hashes.

Tokenization operates on UTF-8 bytes without creating Python strings. All separators are ASCII, so multibyte
characters are never split. The hash collision probability for two distinct words or shingles is about 2**-64.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which diffuses each input bit across all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_in_byte_set(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes of ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Pad each text with a space on both sides and return the joined bytes and offsets. Nulls are treated as empty."""
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()), "", " ", null_handling="replace"
    )
    offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
    return (
        padded.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
    ), offsets


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a zero-copy Arrow string array."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a sliding window view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


class RaggedArray(NamedTuple):
    """A variable-length list of values per text. The list for text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each text where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each text's values with ``ufunc``, returning 0 for texts with no values."""
        result = np.zeros(len(self.counts), self.values.dtype)
        non_empty = self.counts > 0
        result[non_empty] = ufunc.reduceat(self.values, self.bounds[:-1][non_empty])
        return result

    def distinct(self) -> RaggedArray:
        """Return each text's values sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = run_starts(values)
        is_first[self.bounds[:-1][self.counts > 0]] = True
        return RaggedArray(
            values[is_first], counts_to_offsets(self.count_where(is_first))
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


class TokenizedTexts:
    """Texts split into words, the maximal runs of bytes not in ``separators``. A-Z is lowercased for hashing."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        self.data, self.byte_bounds = concat_texts(texts)
        is_separator = is_in_byte_set(self.data, separators)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set`` (case-sensitive)."""
        return np.diff(
            np.searchsorted(
                np.flatnonzero(is_in_byte_set(self.data, byte_set)), self.byte_bounds
            )
        )

    def hashes(self, stem_bytes: int | None = None) -> RaggedArray:
        """Hash each word, or only its first ``stem_bytes`` bytes if given."""
        lengths = (
            self.lengths if stem_bytes is None else np.minimum(self.lengths, stem_bytes)
        )
        blocks = sliding_uint64_view(self.data.lower())

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            masked = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(
                mix64(masked) + remaining_bytes.astype(np.uint64) * _HASH_MULTIPLIER
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        offsets = 8 * concat_ranges(1, extra_block_counts)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return RaggedArray(hashes, self.bounds)


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each window of ``size`` consecutive words. A shorter text gives one shingle, or none if it has no words."""
    pad_offsets = np.arange(len(words.bounds)) * (size - 1)
    end = len(words.values) + pad_offsets[-1]
    padded = np.zeros(end + size, np.uint64)
    padded[concat_ranges((words.bounds + pad_offsets)[:-1], words.counts)] = (
        words.values
    )
    hashes = padded[:end].copy()
    for shift in range(1, size):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : end + shift]
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    return RaggedArray(
        mix64(hashes[concat_ranges((words.bounds + pad_offsets)[:-1], counts)]),
        counts_to_offsets(counts),
    )
