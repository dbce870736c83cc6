"""Train, save and apply a binary classifier on sensor features that may be null."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dayofyear,
    get,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from stationqc.sources.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

HOLD_OUT_EVERY_DAYS = 4

# Features are clamped because the random forest rejects infinite values. Nulls are imputed with a sentinel
# far below that range so that a tree can split them into a separate branch.
_FEATURE_LIMIT = 1e6
_MISSING_SENTINEL = -1e9
_EXAMPLES_PER_TASK = 100_000


def is_held_out(ts: str) -> Column:
    """Return whether a timestamp falls on a holdout day, whose labels are used for testing only."""
    return dayofyear(ts) % HOLD_OUT_EVERY_DAYS == 0


def _feature_array(features: Sequence[str]) -> Column:
    def clamp_and_impute(name: str) -> Column:
        clamped = greatest(least(name, lit(_FEATURE_LIMIT)), lit(-_FEATURE_LIMIT))
        return when(isnull(name), _MISSING_SENTINEL).otherwise(clamped)

    return array(*map(clamp_and_impute, features))


def train(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    model_path: str,
    seed: int = 0,
) -> bool:
    """Fit a random forest with balanced class weights and save it to the new directory ``model_path``.

    Unlabeled rows are skipped. Returns ``False``, without saving a model, if there are no labeled rows.
    """
    labeled = examples.select(
        _feature_array(features).alias("values"),
        col(label).cast("double").alias("label"),
    )
    labeled, total, positives = materialize_with_metrics(
        labeled.filter("label IS NOT NULL"), "labeled", F.sum("label")
    )
    if not total:
        return False
    weight = when(col("label") == 1, total / max(positives, 1)).otherwise(
        total / max(total - positives, 1)
    )
    # Bootstrap sampling depends on row position, so partition and sort deterministically for reproducibility.
    counts = labeled.groupBy("values", "label").count()
    ordered = counts.repartition(
        total // _EXAMPLES_PER_TASK + 4, "values"
    ).sortWithinPartitions("values", "label")
    weighted = ordered.select(
        array_to_vector("values").alias("features"),
        "label",
        (weight * col("count")).alias("weight"),
    )
    forest = RandomForestClassifier(
        numTrees=24, maxDepth=6, minInstancesPerNode=3, weightCol="weight", seed=seed
    )
    forest.fit(weighted).save(model_path)
    return True


def score(df: DataFrame, features: Sequence[str], model_path: str) -> DataFrame:
    """Add the saved model's positive-class ``probability`` and a ``predicted`` flag (probability >= 0.5)."""
    model = (
        RandomForestClassificationModel.load(model_path)
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    scored = model.transform(
        df.withColumn("features", array_to_vector(_feature_array(features)))
    )
    # A model trained only on negative examples has no probability entry for the positive class.
    probability = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
    return _with_prediction(scored.drop("features"), probability)


def _with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    return df.withColumn("probability", probability).withColumn(
        "predicted", col("probability") >= 0.5
    )


def train_and_score(
    df: DataFrame, features: Sequence[str], label: str, model_path: str
) -> DataFrame:
    """Train on the rows that are not ``held_out``, save the model, and score all rows with the saved model."""
    if train(df.filter("NOT held_out"), features, label, model_path):
        return score(df, features, model_path)
    logger.warning(
        "No row has a usable %s label, so no model was saved and nothing is flagged",
        label,
    )
    return _with_prediction(df, lit(0.0))
