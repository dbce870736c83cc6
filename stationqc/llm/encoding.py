"""Encode texts as token ids using any tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import AddedToken, Tokenizer

from stationqc.llm.batches import apply_text_udf
from stationqc.llm.words import (
    WHITE_SPACE,
    RaggedArray,
    counts_to_offsets,
    decode_texts,
    is_in_byte_set,
    concat_texts,
    concat_ranges,
    split_bytes,
)

ENCODING_CHUNK_BYTES = 1 << 21
REMEMBERED_WORDS = 1 << 20

_CLAUSE_PUNCTUATION = b".,;:!?"
_WORDS_PER_CALL = 32
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = (
    "It's 12.5%,  isn't\tit?!\n\nΣΟΦΟΣ. Café ́x a.b,'s\x0b日本語 \r\n(end)... "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encode full texts to the same ids as the underlying tokenizer, without adding special tokens.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes words independently of context. In that
    case each worker encodes every distinct word once and caches up to :data:`REMEMBERED_WORDS` of them, which is
    several times faster. Other tokenizers receive the texts unchanged.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._load()
        self.by_words = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            added_tokens = (
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
            probe = pa.array([_PROBE_TEXT, "x".join(added_tokens)])
            expected = self._encode_whole(probe)
            # Words never contain a newline, so it is a safe delimiter when batching them into one call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._word_ends = [
                token_id
                for token, token_id in self._tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
            self._forget_words()
            self.by_words = all(
                map(np.array_equal, self._encode_by_words(probe), expected)
            )
            if not self.by_words:
                self._load()

    @classmethod
    def from_file(cls, path: str) -> Encoder:
        """Load a local tokenizer file. Its contents are shipped with the job, so executors do not need a copy."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Nulls are treated as empty, and invalid UTF-8 bytes as U+FFFD."""
        return (
            self._encode_by_words(texts) if self.by_words else self._encode_whole(texts)
        )

    def for_workers(self) -> Callable[[], Encoder]:
        """Return a getter that shares one encoder, and its word cache, across all tasks of a Python worker."""
        broadcast = SparkSession.active().sparkContext.broadcast(
            {"definition": self._definition}
        )

        def get_encoder() -> Encoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
            return broadcast.value["encoder"]

        return get_encoder

    def count_tokens(self, text: Column | str = "text") -> Column:
        """Return a column with the token count of each full text, or 0 for null."""
        get_encoder = self.for_workers()
        return apply_text_udf(
            lambda texts: pa.array(get_encoder().encode(texts).counts),
            text,
            "bigint",
            ENCODING_CHUNK_BYTES,
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = RaggedArray(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(
            decode_texts(texts), add_special_tokens=False
        )
        offsets = counts_to_offsets(np.array([len(encoding) for encoding in encodings]))
        ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return RaggedArray(np.fromiter(ids, np.int32, offsets[-1]), offsets)

    def _encode_joined(self, words: pa.Array, separator: str) -> np.ndarray:
        batches = pa.ListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_CALL), len(words)], words
        )
        return self._encode_whole(
            pc.binary_join_element_wise(
                pc.binary_join(batches, separator), "", separator
            )
        ).values

    def _encode_lines(self, words: pa.Array) -> RaggedArray:
        ids = self._encode_joined(words, "\n")
        is_newline = ids == self._tokenizer.token_to_id("\n")
        return RaggedArray(
            ids[~is_newline],
            np.append(0, np.flatnonzero(is_newline) - np.arange(len(words))),
        )

    def _encode_spaced(self, words: pa.Array) -> RaggedArray:
        """Encode alphabetic words, splitting on end-of-word tokens instead of newlines to cut runtime by a third."""
        ids = self._encode_joined(words, " ")
        ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        return (
            RaggedArray(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._encode_lines(words)
        )

    def _remember(self, words: pa.Array, ids: RaggedArray) -> None:
        cached_ids, offsets = self._word_ids
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = RaggedArray(
            np.append(cached_ids, ids.values),
            np.append(offsets, offsets[-1] + ids.bounds[1:]),
        )

    def _places(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget_words()
        input_idx = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        is_latin = pc.match_substring_regex(
            unique_words.take(misses), _LATIN_WORD
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[is_latin], self._encode_spaced),
            (misses[~is_latin], self._encode_lines),
        ):
            cache_idx[indices], words = len(self._words) + np.arange(
                len(indices)
            ), unique_words.take(indices)
            self._remember(words, encode(words))
        return cache_idx

    def _encode_by_words(self, texts: pa.Array) -> RaggedArray:
        data, text_offsets = concat_texts(texts)
        non_space = ~is_in_byte_set(data, WHITE_SPACE)
        after_letter = is_in_byte_set(data, string.ascii_letters.encode())[:-1]
        is_word_start = (non_space[1:] & ~non_space[:-1]) | (
            is_in_byte_set(data, _CLAUSE_PUNCTUATION)[1:] & after_letter
        )
        stripped = data.translate(None, WHITE_SPACE)
        words = split_bytes(
            stripped,
            np.append(np.flatnonzero(is_word_start[non_space[1:]]), len(stripped)),
        ).dictionary_encode()
        cache_idx = self._places(words.dictionary)
        ids, offsets = self._word_ids
        indices = words.indices.to_numpy()
        starts = offsets[cache_idx][indices]
        counts = (offsets[cache_idx + 1] - offsets[cache_idx])[indices]
        first_word_idx = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
        return RaggedArray(
            ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[first_word_idx],
        )
