"""Test the quadratic discriminant quality model against its textbook formula, held-out labels and edge cases."""

import re
import zlib
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stationqc.llm.quality import (
    STATISTICS,
    SYMBOLS,
    document_statistics,
    fit_quality_model,
    filter_by_quality,
    materialize_statistics,
)
from stationqc.llm.queries import (
    train_quality_model,
    train_quality_model_from_texts,
    quality_scores,
)
from stationqc.sources.tables import read_table
from tests.building import tuples
from tests.inspecting import executed_plans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    spaced_words,
    with_conflicting_columns,
)


def make_low_quality_text(rng):
    """Generate low-quality text by corrupting synthetic prose."""
    words = prose(rng, rng.randint(60, 300)).split()
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), " ".join(sorted(words[:5] * 30))]
    )


def make_examples(spark, features, labels):
    columns = {
        "statistics": pa.array(list(features), pa.list_(pa.float64())),
        "label": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def scores(docs, model):
    return [
        score
        for _, score in tuples(
            docs.select("doc_id", model.score(document_statistics()))
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [
        prose(rng, rng.randint(5, 400)) if n % 4 else make_low_quality_text(rng)
        for n in range(300)
    ]
    labelled_df = documents(spark, texts).selectExpr(
        "*", "int(doc_id % 4 > 0) AS label"
    )
    return fit_quality_model(
        with_conflicting_columns(
            labelled_df.withColumn("statistics", document_statistics())
        )
    )


def test_scores_match_regularized_qda_posterior(spark):
    rng = np.random.default_rng(0)
    labels = (np.arange(300) % 3 > 0).astype(int)
    features = (
        rng.normal(size=(300, len(STATISTICS))) * np.where(labels, 1, 1.5)[:, None]
        + labels[:, None] / 3
    )
    examples_df = make_examples(spark, features, labels)
    fitted = fit_quality_model(examples_df.repartition(5), pooling=0.3, shrinkage=0.2)

    priors = [101 / 302, 201 / 302]
    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label in (0, 1):
        blended_cov = 0.7 * class_covs[label] + 0.3 * (
            priors[0] * class_covs[0] + priors[1] * class_covs[1]
        )
        covariance = 0.8 * blended_cov + np.diag(0.2 * features.var(axis=0) + 1e-4)
        centered = features - features[labels == label].mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        densities.append(
            priors[label]
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    actual = [
        row[0] for row in examples_df.select(fitted.score("statistics")).collect()
    ]
    assert actual == pytest.approx(densities[1] / sum(densities))


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    predictions = (
        quality_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert list(predictions["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions["doc_id"]
    ]
    holdout = predictions[predictions["held_out"]]
    assert len(predictions) == read_table(spark, sample_dir, "documents").count()
    assert (holdout["predicted"] == holdout["quality"]).groupby(
        holdout["quality"]
    ).mean().min() > 0.94


def test_trailing_spam_lowers_score(spark, model):
    clean_text = prose(Random(2), 300)
    clean_score, spam_score = scores(
        documents(spark, [clean_text, clean_text + " BUY!! NOW!!" * 300]), model
    )
    assert clean_score > 0.5 > spam_score


def test_edge_case_and_duplicate_texts_get_valid_consistent_scores(spark, model):
    actual = scores(documents(spark, EDGE_CASE_TEXTS * 2), model)
    assert all(0 <= score <= 1 for score in actual)
    assert actual[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        actual[len(EDGE_CASE_TEXTS) :]
    ) and actual[0] == pytest.approx(actual[1])


def test_filter_keeps_high_quality_documents_and_preserves_columns(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark, [prose(Random(3), 90), make_low_quality_text(Random(3)), None, " "]
        )
    )
    filtered_df = filter_by_quality(docs.union(docs), model)
    assert filtered_df.columns == docs.columns
    assert tuples(filtered_df, "doc_id", "score") == [(0, "mine")] * 2
    assert filter_by_quality(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([None, 7], 0.5), ([1, 1], 0.75), ([0, 0], 0.25)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    fitted = fit_quality_model(
        make_examples(spark, np.ones((len(labels), len(STATISTICS))), labels)
    )
    assert scores(documents(spark, ["a b", None]), fitted) == pytest.approx(
        [expected] * 2
    )


def test_statistics_match_reference_implementation(spark):
    def compute_reference_statistics(text):
        words = spaced_words(text)
        symbols = SYMBOLS.decode()
        trigrams = list(zip(words, words[1:], words[2:]))
        n_words = len(words) + 8
        n_bytes = len("".join(words).encode()) + 40
        ratios = [
            sum(map(text.count, symbols)) / n_bytes,
            sum(word[-1] in symbols for word in words) / n_words,
            len(re.findall("[A-Z]", text)) / n_bytes,
            (len(re.findall("[.,;:?]", text)) + 1) / n_bytes,
            (sum(len(word.encode()) in (2, 3) for word in words) + 2) / n_words,
            sum(first == second for first, second in pairwise(words)) / n_words,
            (len(words) - len(set(words))) / n_words,
            (len(trigrams) - len(set(trigrams))) / n_words,
        ]
        return [np.log(n_words), np.log(n_bytes / n_words), *np.arcsin(np.sqrt(ratios))]

    rng = Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "X x",
        *(make_low_quality_text(rng) for _ in range(9)),
    ]
    actual = tuples(
        documents(spark, texts).coalesce(1).select("doc_id", document_statistics())
    )
    np.testing.assert_allclose(
        [row for _, row in actual],
        [compute_reference_statistics(text or "") for text in texts],
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_featurizing_only_training_examples_gives_same_model_without_shuffling_text(
    request, session, sample_dir
):
    spark = request.getfixturevalue(session)
    models = []
    docs = read_table(spark, sample_dir, "documents")
    plans = "".join(
        executed_plans(
            spark,
            lambda: models.append(train_quality_model_from_texts(docs, sample_dir))
            or docs,
        )
    )
    assert ("LeftSemi" in plans) == (session == "spark") and not re.search(
        r"Exchange\nInput.*text#", plans
    )
    expected = train_quality_model(materialize_statistics(docs), sample_dir)
    for actual_params, expected_params in (
        (models[0].poor, expected.poor),
        (models[0].good, expected.good),
    ):
        assert all(
            np.allclose(value, getattr(expected_params, name))
            for name, value in vars(actual_params).items()
        )
