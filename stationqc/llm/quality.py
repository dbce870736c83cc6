"""Document quality classifier using regularised quadratic discriminant analysis (QDA) on text statistics.

Each class is modelled as a Gaussian over the transformed statistics. Its covariance is shrunk towards the pooled
covariance and then towards a diagonal matrix (Friedman, "Regularized Discriminant Analysis", 1989). Prose has low
variance and junk text high variance, so separating them requires a quadratic rather than a linear decision boundary.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from stationqc.llm.batches import apply_text_udf, rows_to_arrow
from stationqc.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    is_in_byte_set,
    run_starts,
    shingles,
)
from stationqc.sources.scratch import materialize

STATISTICS = (
    "words",
    "word_length",
    "symbols",
    "words_ending_in_symbols",
    "capitals",
    "sentence_marks",
    "short_words",
    "stutters",
    "repeated_words",
    "repeated_phrases",
)
SENTENCE_PUNCTUATION = b".,;:?"
SYMBOLS = b"!#$%&*<=>\\^_`{|}~"

# Smooth the ratios with pseudo-counts of typical words, so one unusual word cannot dominate a short text's score.
_PRIOR_WORDS, _PRIOR_WORD_BYTES = 8, 5
_MIN_VARIANCE = 1e-4


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    trigrams = shingles(hashes, 3)
    word_total = hashes.counts + _PRIOR_WORDS
    byte_total = (
        np.diff(words.byte_bounds)
        - words.count_bytes(WHITE_SPACE)
        + _PRIOR_WORDS * _PRIOR_WORD_BYTES
    )
    ratios = [
        words.count_bytes(SYMBOLS) / byte_total,
        hashes.count_where(
            is_in_byte_set(words.data, SYMBOLS)[words.starts + words.lengths - 1]
        )
        / word_total,
        words.count_bytes(string.ascii_uppercase.encode()) / byte_total,
        (words.count_bytes(SENTENCE_PUNCTUATION) + 1) / byte_total,
        (
            hashes.count_where((words.lengths > 1) & (words.lengths <= 3))
            + _PRIOR_WORDS / 4
        )
        / word_total,
        hashes.count_where(~run_starts(hashes.values) & ~run_starts(hashes.owners))
        / word_total,
        (hashes.counts - hashes.distinct().counts) / word_total,
        (trigrams.counts - trigrams.distinct().counts) / word_total,
    ]
    return np.column_stack(
        [
            np.log(word_total),
            np.log(byte_total / word_total),
            *np.arcsin(np.sqrt(ratios)),
        ]
    )


def document_statistics(text: Column | str = "text") -> Column:
    """Compute :data:`STATISTICS` for each text, with log-transformed sizes and arcsine-square-root-transformed ratios.

    All values are finite for any input, and null is treated as an empty string. Each text is processed whole
    and needs about ten times its size in memory.
    """
    return apply_text_udf(
        lambda texts: rows_to_arrow(_compute_statistics(texts)), text, "array<double>"
    )


def materialize_statistics(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``statistics`` for all rows, so they are computed once, separately from training."""
    return materialize(
        docs.select("doc_id", document_statistics().alias("statistics")), "statistics"
    )


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by its class prior. The covariance is stored as its inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> ClassDensity:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class densities for low-quality (label 0) and high-quality (label 1) documents."""

    poor: ClassDensity
    good: ClassDensity

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a document is high quality, given its :func:`document_statistics`."""

        def posterior(values: pa.Array) -> pa.Array:
            features = _to_feature_matrix(values)
            return pa.array(
                np.exp(
                    -np.logaddexp(
                        0,
                        self.poor.log_density(features)
                        - self.good.log_density(features),
                    )
                )
            )

        return arrow_udf(posterior, "double")(statistics)


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum ``z z'`` per label, where ``z = (1, statistics)``, giving the count, sums and cross-products in one matrix."""
    dim = len(STATISTICS) + 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, dim, dim))
        for batch in map(pa.RecordBatch.drop_null, batches):
            features = np.column_stack(
                [np.ones(len(batch)), _to_feature_matrix(batch["statistics"])]
            )
            for label in (0, 1):
                class_features = features[batch["label"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        yield pa.record_batch({"cell": np.arange(sums.size), "amount": sums.ravel()})

    labelled = examples.filter("label IN (0, 1)").select("statistics", "label")
    moments = np.zeros(2 * dim * dim)
    for cell, total in (
        labelled.mapInArrow(accumulate_moments, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
        .collect()
    ):
        moments[cell] = total
    return moments.reshape(2, dim, dim)


def fit_quality_model(
    examples: DataFrame, pooling: float = 0.05, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the QDA model in a single pass over the ``statistics`` and ``label`` columns of ``examples``.

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage`` is the weight
    of the diagonal matrix of overall variances. Rows with nulls or labels other than 0 and 1 are ignored, and
    rows are not deduplicated. A class with no examples uses the other class's mean and covariance with a
    smoothed prior, so all documents get the same score. With no examples at all, that score is 0.5.
    """
    moments = _compute_class_moments(examples)
    counts = moments[:, 0, 0]

    def estimate_gaussian(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        averages = sums / max(sums[0, 0], 1)
        return averages[0, 1:], averages[1:, 1:] - np.outer(
            averages[0, 1:], averages[0, 1:]
        )

    overall_params = estimate_gaussian(moments.sum(axis=0))
    class_params = [
        estimate_gaussian(sums) if count else overall_params
        for sums, count in zip(moments, counts)
    ]
    priors = (counts + 1) / (counts.sum() + 2)
    pooled = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, class_params)
    )
    diagonal = np.diag(shrinkage * np.diag(overall_params[1]) + _MIN_VARIANCE)
    return QualityModel(
        *(
            ClassDensity.of(
                prior,
                mean,
                (1 - shrinkage) * ((1 - pooling) * covariance + pooling * pooled)
                + diagonal,
            )
            for prior, (mean, covariance) in zip(priors, class_params)
        )
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose quality score is at least ``threshold``, preserving all columns.

    Each row is scored independently on its full text, so duplicates get the same result. Null and blank texts
    are dropped. Empty input produces an empty result.
    """
    return docs.filter(
        col("text").rlike(r"\S") & (model.score(document_statistics()) >= threshold)
    )
