"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

A fixed word list misses most languages, so lexicons are learned from the labels. Computing lexicon densities
on the documents they were learned from would leak the target. Training features therefore use out-of-fold
lexicons, and near-duplicates are removed because they would leak labels to each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, least, lit, log, when

from stationqc.llm.batches import (
    minhash_signature,
    apply_text_udf,
    iter_row_chunks,
    rows_to_arrow,
)
from stationqc.llm.selection import sample_by_key, hash_bucket
from stationqc.llm.toxicity_features import (
    LEXICON_STEM_BYTES,
    Lexicon,
    normalize_words,
    toxicity_features,
)
from stationqc.sources.scratch import materialize

FOLDS = 5
MIN_TERM_WEIGHT = 1.5
# Additive smoothing: this pseudocount is applied equally to both classes, which suppresses rare terms.
PRIOR_COUNT = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted lexicons, trees and calibration curve. Only ``base_rate`` is set if the training data lacks a class."""

    base_rate: float
    lexicons: Sequence[Lexicon] = ()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _predict_margins(featurized: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(featurized).withColumn(
        "margin", vector_to_array("rawPrediction")[1]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the calibrated probability that the full text is toxic, for each row.

    Rows are scored independently of each other and of their ids, so duplicate texts get the same score.
    Null text is treated as empty. Empty input gives an empty result.
    """
    if model.trees is None:
        return docs.select("doc_id", lit(model.base_rate).alias("score"))
    lexicons = model.lexicons
    features = apply_text_udf(
        lambda texts: rows_to_arrow(toxicity_features(texts, lexicons)),
        "text",
        "array<double>",
    )
    featurized = docs.select("doc_id", array_to_vector(features).alias("features"))
    calibrated = model.calibration.transform(
        _predict_margins(featurized, model.trees).select("doc_id", "margin")
    )
    return calibrated.select("doc_id", least("prediction", lit(1.0)).alias("score"))


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text``, ``label``, ``weight`` and ``fold`` for a sample deduplicated by MinHash signature and label."""
    valid_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels = broadcast(
        sample_by_key(valid_labels, "doc_id", max_examples, by="label")
    )
    sample = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    with_signatures = sample.withColumn(
        "signature", coalesce(minhash_signature("text"), lit(0))
    )
    row_number = F.row_number().over(
        Window.partitionBy("signature", "label").orderBy("doc_id", "text")
    )
    deduplicated = with_signatures.withColumn("place", row_number).where("place = 1")
    fold = hash_bucket(FOLDS, "signature")
    return materialize(
        deduplicated.select("text", "label", "weight", fold.alias("fold")),
        "toxicity-sample",
    )


def _split_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for chunk in iter_row_chunks(batches, 1 << 23):
        for fold in range(FOLDS):
            yield fold, chunk.filter(pc.equal(chunk["fold"], fold))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms by fold and label (``cell = 2 * fold + label``). Each distinct word counts once per document."""
    for fold, batch in _split_by_fold(batches):
        words, _ = normalize_words(batch["text"])
        hashes = words.hashes()
        _, first_indices = np.unique(
            hashes.values.view(np.int64) ^ hashes.owners, return_index=True
        )
        labels = batch["label"].to_numpy()[hashes.owners[first_indices]]
        for kind, stem_bytes in enumerate(LEXICON_STEM_BYTES):
            term_hashes = words.hashes(stem_bytes).values.view(np.int64)[first_indices]
            for label in (0, 1):
                terms, counts = np.unique(
                    term_hashes[labels == label], return_counts=True
                )
                kinds = np.full(len(terms), kind)
                cells = np.full(len(terms), 2 * fold + label)
                yield pa.record_batch(
                    {"kind": kinds, "term": terms, "cell": cells, "uses": counts}
                )


def _find_candidate_terms(sample: DataFrame, toxic_rate: float) -> pa.Table:
    """Return the terms associated with the toxic class, with their counts for each fold and label."""
    counts = sample.mapInArrow(
        _term_counts, "kind long, term long, cell long, uses long"
    )
    cell_counts = [
        F.sum(when(col("cell") == cell, col("uses")).otherwise(0))
        for cell in range(2 * FOLDS)
    ]
    lift = (sum(cell_counts[1::2]) / toxic_rate + PRIOR_COUNT) / (
        sum(cell_counts[::2]) / (1 - toxic_rate) + PRIOR_COUNT
    )
    term_stats = counts.groupBy("kind", "term").agg(
        array(*cell_counts).alias("cells"),
        sum(cell_counts[1::2]).alias("toxic"),
        log(lift).alias("weight"),
    )
    candidates = term_stats.where(
        (col("toxic") > 1) & (col("weight") > MIN_TERM_WEIGHT / 2)
    )
    return candidates.select("kind", "term", "cells").toArrow()


def _build_lexicons(
    candidates: pa.Table, class_counts: np.ndarray, fold_mask: np.ndarray
) -> list[Lexicon]:
    """Build lexicons from the term counts in the folds selected by ``fold_mask``."""
    counts = (
        pc.list_flatten(candidates["cells"])
        .to_numpy()
        .reshape(-1, FOLDS, 2)[:, fold_mask]
        .sum(axis=1)
    )
    class_priors = (class_counts[fold_mask].sum(axis=0) + 1) / (
        class_counts[fold_mask].sum() + 2
    )
    non_toxic, toxic = (counts / class_priors + PRIOR_COUNT).T
    weights = np.log(toxic / non_toxic)
    terms = candidates["term"].to_numpy().view(np.uint64)
    kinds = np.where(
        (weights >= MIN_TERM_WEIGHT) & (counts[:, 1] > 1),
        candidates["kind"].to_numpy(),
        -1,
    )
    return [
        Lexicon(pd.Index(terms[kinds == kind]), weights[kinds == kind])
        for kind in range(len(LEXICON_STEM_BYTES))
    ]


def _compute_out_of_fold_features(
    sample: DataFrame, out_of_fold_lexicons: Sequence[Sequence[Lexicon]]
) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, batch in _split_by_fold(batches):
            features = rows_to_arrow(
                toxicity_features(batch["text"], out_of_fold_lexicons[fold])
            )
            yield batch.drop_columns("text").append_column("features", features)

    featurized = sample.mapInArrow(
        extract_features, "label int, weight double, fold long, features array<double>"
    )
    # Boosting runs a job for every level of every tree, so use few partitions; the sample size is bounded.
    materialized = materialize(featurized.repartition(4), "toxicity-features")
    return materialized.withColumn("features", array_to_vector("features"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    trees: int = 25,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train on the ``docs`` that ``labels`` (``doc_id``, ``label``) marks as toxic (1) or non-toxic (0).

    At most ``max_examples`` documents per class are sampled, and the lexicons include every qualifying term in
    the sample. The trees are trained on four folds and calibrated on the fifth, weighted to the true class
    distribution. If either split lacks a class, all folds are used for both steps. Null and other label values
    are ignored, and a document with several labels takes the maximum. If the sample lacks a class, every score
    is the fraction of toxic examples, or 0 for an empty sample.
    """
    sample = _training_sample(docs, labels.select("doc_id", "label"), max_examples)
    class_counts = np.zeros((FOLDS, 2))
    for fold, label, count in sample.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = count
    toxic_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
    if not 0 < toxic_rate < 1:
        return ToxicityModel(toxic_rate)

    candidates = _find_candidate_terms(sample, toxic_rate)
    featurized = _compute_out_of_fold_features(
        sample,
        [
            _build_lexicons(candidates, class_counts, ~holdout)
            for holdout in np.eye(FOLDS, dtype=bool)
        ],
    )
    train_set = calibration_set = featurized
    if class_counts[0].all() and class_counts[1:].sum(axis=0).all():
        train_set = featurized.where("fold > 0")
        calibration_set = featurized.where("fold = 0")
    gbt_model = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.2, maxBins=128, seed=1
    ).fit(train_set)
    calibrator = IsotonicRegression(featuresCol="margin", weightCol="weight").fit(
        _predict_margins(calibration_set, gbt_model).select("margin", "label", "weight")
    )
    return ToxicityModel(
        toxic_rate,
        _build_lexicons(candidates, class_counts, np.ones(FOLDS, bool)),
        gbt_model,
        calibrator,
    )
