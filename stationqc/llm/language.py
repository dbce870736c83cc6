"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Every language has a codeword. For each bit, a naive Bayes classifier over hashed byte n-grams separates the
languages with a 1 from those with a 0. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) then
finds the nearest codeword, weighting each bit by its training accuracy for that language.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, make_valid_utf8

from stationqc.llm.batches import TEXT_CHUNK_BYTES, apply_text_udf, iter_row_chunks
from stationqc.llm.selection import sample_by_key
from stationqc.llm.words import RaggedArray, sliding_uint64_view, concat_texts, mix64
from stationqc.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_BYTES = (3, 4, 5)
BUCKETS = 1 << 17
SMOOTHING = 0.01 / BUCKETS
PREDICTION_TYPE = "struct<lang_pred: string, score: double, ambiguous: boolean>"

_NON_LETTERS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_BLANK_NON_LETTERS = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
# Inverse temperature of the softmax that converts codeword losses into a score.
_SHARPNESS = 12.0


def build_codewords(n_languages: int) -> np.ndarray:
    """Return one codeword per language, with bits encoded as 1 and -1.

    For up to six languages, use an exhaustive code with one bit per binary split. Otherwise, generate
    200 random codes and pick the one with the largest minimum Hamming distance.
    """
    if n_languages <= 6:
        splits = np.arange(1, max(2, 2**n_languages // 2))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_splits = np.tile(
        np.resize([1, -1], n_languages)[:, None], math.ceil(10 * math.log2(n_languages))
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _iter_ngram_buckets(
    texts: pa.Array, chunk_bytes: int = 2 * TEXT_CHUNK_BYTES
) -> Iterator[RaggedArray]:
    """Yield the hash buckets of the n-grams within each lowercased word, including word boundaries.

    Each result covers one n-gram length and up to ``chunk_bytes`` of input, even if a single text is longer.
    """
    data, bounds = concat_texts(pc.utf8_lower(texts))
    for chunk_start in range(0, len(data), chunk_bytes):
        chunk = data[
            chunk_start : chunk_start + chunk_bytes + max(NGRAM_BYTES)
        ].translate(_BLANK_NON_LETTERS)
        windows, length = sliding_uint64_view(chunk), min(len(chunk), chunk_bytes)
        is_letter = np.frombuffer(chunk + b" " * max(NGRAM_BYTES), np.uint8) != ord(" ")
        for size in NGRAM_BYTES:
            starts = np.flatnonzero(
                np.logical_and.reduce(
                    [is_letter[i : length + i] for i in range(1, size - 1)]
                )
            )
            buckets = mix64(windows[starts] << np.uint64(64 - 8 * size)).view(
                np.int64
            ) & (BUCKETS - 1)
            yield RaggedArray(buckets, np.searchsorted(starts, bounds - chunk_start))


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (language x bit), n-gram weights (bit x bucket) and bit reliabilities (``trust``, language x bit)."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return each binary classifier's score for each text, from -1 to 1."""
        log_ratios = np.zeros((len(self.weights), len(texts)))
        ngram_total = np.ones(len(texts))
        for buckets, bounds in _iter_ngram_buckets(texts):
            ngram_total += np.diff(bounds)
            for sums, weights in zip(log_ratios, self.weights):
                sums += RaggedArray(weights.take(buckets), bounds).reduce(np.add)
        return np.tanh(log_ratios / (4 * np.sqrt(ngram_total))).T

    def losses(self, bits: np.ndarray) -> np.ndarray:
        """Return the reliability-weighted exponential loss between each row of bit scores and each codeword."""
        return (
            np.exp(-bits) @ (self.trust * (self.code > 0)).T
            + np.exp(bits) @ (self.trust * (self.code < 0)).T
        )

    def predict(self, text: Column | str = "text", min_margin: float = 0.03) -> Column:
        """Predict the language of the full text as a struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

        A prediction is ambiguous if the two lowest losses differ by less than ``min_margin``; ties go to the
        first language by name. If the text is null or has no letters, or the model has no languages, the
        result is ``und`` with score 0 and is marked ambiguous. Invalid UTF-8 bytes are replaced with U+FFFD.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            nearest = np.full(len(texts), -1)
            score = np.zeros(len(texts))
            margin = np.zeros(len(texts))
            if self.languages:
                has_letter = (
                    pc.match_substring_regex(texts, r"\pL")
                    .fill_null(False)
                    .to_numpy(zero_copy_only=False)
                )
                losses = self.losses(self.bits(texts))[has_letter]
                loss_gaps = np.sort(losses, axis=1) - losses.min(axis=1, keepdims=True)
                nearest[has_letter], score[has_letter] = losses.argmin(
                    axis=1
                ), 1 / np.exp(-_SHARPNESS * loss_gaps).sum(axis=1)
                margin[has_letter] = loss_gaps[:, 1:].min(axis=1, initial=np.inf)
            labels = pa.array(
                np.array([*self.languages, UNDETERMINED], object)[nearest], pa.string()
            )
            is_ambiguous = (nearest < 0) | (margin < min_margin)
            return pa.StructArray.from_arrays(
                [labels, score, is_ambiguous], ["lang_pred", "score", "ambiguous"]
            )

        return apply_text_udf(predict_batch, make_valid_utf8(text), PREDICTION_TYPE)


def _collect_cell_sums(partial_sums: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``amount`` by the flat index ``cell`` and collect the totals into an array of the given shape."""
    totals = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["amount"].to_numpy(), math.prod(shape)
    ).reshape(shape)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            counts = np.zeros(BUCKETS, np.int64)
            for chunk in iter_row_chunks(
                [batch.filter(pc.equal(batch["language"], language))]
            ):
                counts += sum(
                    np.bincount(buckets.values, minlength=BUCKETS)
                    for buckets in _iter_ngram_buckets(chunk["text"])
                )
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": language * BUCKETS + nonzero_buckets,
                    "amount": counts[nonzero_buckets],
                }
            )


def _estimate_bit_reliability(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy per language, normalized to sum to 1 for each codeword."""

    def count_correct_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_correct = np.zeros(model.code.shape, np.int64)
        for chunk in iter_row_chunks(batches):
            languages = chunk["language"].to_numpy()
            np.add.at(
                n_correct,
                languages,
                model.bits(chunk["text"]) * model.code[languages] > 0,
            )
        yield pa.record_batch(
            {"cell": np.arange(n_correct.size), "amount": n_correct.ravel()}
        )

    n_correct = 1 + _collect_cell_sums(
        examples.mapInArrow(count_correct_bits, "cell long, amount long"),
        model.code.shape,
    )
    return n_correct / n_correct.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame, max_examples: int = 5_000, max_languages: int = 256
) -> LanguageModel:
    """Train a model to predict ``lang`` from the full texts of at most ``max_examples`` ids per language.

    Rows without a language or text are ignored, and duplicate rows count each time. Languages are weighted equally
    regardless of document count, and empty input gives a model with no languages. More than ``max_languages`` labels
    suggests a wrong column and raises ``ValueError``: fitting takes 2 MB per label, and a 256-language model is 42 MB.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    sample = materialize(
        sample_by_key(labelled, "doc_id", max_examples, "lang").filter("text != ''"),
        "languages",
    )
    languages = tuple(
        sorted(
            row.lang
            for row in sample.select("lang")
            .distinct()
            .limit(max_languages + 1)
            .collect()
        )
    )
    if len(languages) > max_languages:
        raise ValueError(f"The column lang holds more than {max_languages} values")
    language_index = (
        array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
    )
    examples = sample.select(
        make_valid_utf8("text").alias("text"), language_index.alias("language")
    )

    counts = _collect_cell_sums(
        examples.mapInArrow(_count_ngrams, "cell long, amount long"),
        (len(languages), BUCKETS),
    )
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    code = build_codewords(len(languages))

    def compute_log_probs(class_mask: np.ndarray) -> np.ndarray:
        return np.log(
            (class_mask / np.maximum(class_mask.sum(axis=0), 1)).T @ frequencies
            + SMOOTHING
        )

    weights = (compute_log_probs(code > 0) - compute_log_probs(code < 0)).astype(
        np.float32
    )
    model = LanguageModel(languages, code, weights, np.ones(code.shape))
    return replace(model, trust=_estimate_bit_reliability(examples, model))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the :meth:`LanguageModel.predict` fields for every row, regardless of id or ``lang``."""
    return docs.select("doc_id", model.predict().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, languages: list[str] | None = None
) -> DataFrame:
    """Keep rows whose predicted language is unambiguous and in ``languages``, if given, preserving all columns."""
    prediction = model.predict()
    return docs.filter(
        ~prediction["ambiguous"]
        & prediction["lang_pred"].isin(list(languages or model.languages))
    )
