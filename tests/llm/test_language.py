"""Test codeword construction, decoding, and language identification on held-out and edge-case texts."""

import re
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stationqc.llm.language import (
    BUCKETS,
    SMOOTHING,
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from stationqc.llm.queries import document_languages
from stationqc.llm.words import mix64
from stationqc.sources.tables import read_table
from tests.building import make_df, tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)


def make_labelled_docs(spark, rows):
    return make_df(
        spark,
        "doc_id bigint, text string, lang string",
        [(n, *row) for n, row in enumerate(rows)],
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (prose(rng, 100, language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_labelled_docs(spark, [*rows, (None, "xx"), ("abc", None)])
        ),
        max_examples=20,
    )


@pytest.mark.parametrize(
    "languages, least_distance", [(2, 1), (3, 2), (4, 4), (6, 16), (7, 14), (60, 18)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, least_distance
):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= least_distance
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_decoding_corrects_single_bit_errors():
    codewords = build_codewords(4)
    decoder = LanguageModel(
        tuple("abcd"), codewords, np.zeros(0), np.full(codewords.shape, 1 / 7)
    )
    for language, codeword in enumerate(codewords):
        assert (
            decoder.losses(codeword * (1 - 2 * np.eye(7))).argmin(axis=1) == language
        ).all()


def test_decoding_weights_bits_by_reliability():
    codewords = np.array([[1, 1], [-1, -1]])
    bits = np.array([[0.5, -0.6]])
    uniform, weighted = (
        LanguageModel(("a", "b"), codewords, np.zeros(0), np.array([w, w]))
        for w in ([0.5, 0.5], [0.8, 0.2])
    )
    assert (uniform.losses(bits).argmin(), weighted.losses(bits).argmin()) == (1, 0)


def plain_ngram_counts(text):
    """Count the 3- to 5-byte n-grams of each lowercased, space-padded word by hash bucket."""
    words = [
        b" %b " % word
        for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    ]
    ngrams = Counter(
        word[i : i + n]
        for word in words
        for n in (3, 4, 5)
        for i in range(len(word) + 1 - n)
    )
    packed_ngrams = np.array(
        [int.from_bytes(ngram.rjust(8, b"\0"), "little") for ngram in ngrams], np.uint64
    )
    return np.bincount(
        (mix64(packed_ngrams) % BUCKETS).astype(int), list(ngrams.values()), BUCKETS
    )


def test_bit_scores_match_reference_naive_bayes(spark):
    rng = Random(4)
    texts = {language: prose(rng, 300, language) for language in sorted(SYLLABLES)}
    fitted = fit_language_model(
        make_labelled_docs(
            spark, [(text, language) for language, text in texts.items()]
        )
    )
    frequencies = np.array(
        [counts / counts.sum() for counts in map(plain_ngram_counts, texts.values())]
    )
    for text in ["", "Ä-b7c", *(prose(rng, 3, language) for language in texts)]:
        counts = plain_ngram_counts(text)
        log_probs = [
            [
                np.log(frequencies[bit == sign].mean(axis=0) + SMOOTHING)
                for bit in fitted.code.T
            ]
            for sign in (1, -1)
        ]
        expected = np.tanh(
            np.subtract(*log_probs) @ counts / (4 * np.sqrt(counts.sum() + 1))
        )
        assert fitted.bits(pa.array([text]))[0] == pytest.approx(expected, abs=1e-5)


def test_long_text_is_fully_counted_with_bounded_memory():
    sentence = prose(Random(5), 1000) + " "
    weights = np.random.default_rng(0).random((1, BUCKETS)) / 5000
    texts = pa.array(["x", sentence * 3000])
    counts = 3000 * plain_ngram_counts(sentence)
    tracemalloc.start()
    bits = LanguageModel(("a",), np.ones((1, 1)), weights, np.ones((1, 1))).bits(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bits[1] == pytest.approx(
        np.tanh(weights @ counts / (4 * np.sqrt(counts.sum() + 1))), rel=1e-11
    )
    assert peak_bytes < texts.nbytes + 64_000_000


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    rng = Random(2)
    texts = [prose(rng, 8, language).upper() for language in SYLLABLES]
    texts.append(f"{prose(rng, 500, 'de')} {prose(rng, 5000, 'fi')}")
    predictions = tuples(identify_languages(documents(spark, texts), model))
    assert [row[1] for row in predictions] == [*SYLLABLES, "fi"]
    assert all(score > 0.9 and not ambiguous for _, _, score, ambiguous in predictions)


def test_texts_without_letters_are_undetermined_and_scores_are_batch_independent(
    spark, model
):
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_TEXTS, "😀 ½ —"]))
    single_partition, multi_partition = (
        tuples(identify_languages(df, model))
        for df in (docs.coalesce(1), docs.union(docs))
    )
    assert [row[0] for row in single_partition if row[1:] == ("und", 0.0, True)] == [
        0,
        1,
        2,
        3,
        len(EDGE_CASE_TEXTS),
    ]
    assert all(
        row[1] in SYLLABLES and 0 < row[2] <= 1 for row in single_partition[4:-1]
    )
    assert [row[2] for row in multi_partition[::2]] == pytest.approx(
        [row[2] for row in single_partition]
    )


def test_ties_are_flagged_ambiguous_and_broken_alphabetically(spark):
    docs = make_labelled_docs(spark, [("same words", "b"), ("same words", "a")])
    assert tuples(identify_languages(docs, fit_language_model(docs))) == [
        (0, "a", 0.5, True),
        (1, "a", 0.5, True),
    ]


def test_filter_keeps_unambiguous_documents_in_allowed_languages(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark, [prose(Random(3), 20, "en"), prose(Random(3), 20, "el"), "42", None]
        )
    )
    assert filter_by_language(docs, model).columns == docs.columns
    assert tuples(filter_by_language(docs, model), "doc_id") == [(0,), (1,)]
    assert tuples(filter_by_language(docs, model, ["el"]), "doc_id") == [(1,)]
    assert identify_languages(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0, True)), ([("abc", "en")], ("en", 1.0, False))]
)
def test_fit_handles_zero_or_one_language(spark, rows, expected):
    fitted = fit_language_model(make_labelled_docs(spark, rows))
    assert tuples(identify_languages(documents(spark, ["xyz"]), fitted)) == [
        (0, *expected)
    ]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 256"):
        fit_language_model(
            make_labelled_docs(spark, [("a", str(n)) for n in range(300)])
        )
    with pytest.raises(ValueError, match="more than 2 "):
        fit_language_model(
            make_labelled_docs(spark, [("a", language) for language in "xyz"]),
            max_languages=2,
        )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    accuracy, ambiguous_rate = (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(int(ambiguous))")
        .first()
    )
    assert accuracy > 0.99 and ambiguous_rate < 0.01
