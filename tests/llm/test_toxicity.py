"""Test toxicity features and evaluate the calibrated trees on held-out labels. The insults are synthetic."""

import re
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stationqc.llm.queries import toxicity_scores
from stationqc.llm.toxicity import fit_toxicity, score_toxicity
from stationqc.llm.toxicity_features import (
    FEATURES,
    INSULTS,
    SECOND_PERSON,
    Lexicon,
    toxicity_features,
)
from stationqc.llm.words import TokenizedTexts
from stationqc.sources.tables import read_table
from tests.building import make_df, tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def compute_features(*texts):
    lexicon = Lexicon(
        pd.Index(TokenizedTexts(pa.array(["zork blat"])).hashes().values),
        np.array([3.0, 2.0]),
    )
    empty = Lexicon(pd.Index(np.zeros(0, np.uint64)), np.zeros(0))
    return pd.DataFrame(
        toxicity_features(pa.array(texts, pa.string()), [lexicon, empty, empty]),
        columns=FEATURES,
    )


def scores(docs, model):
    return [score for _, score in tuples(score_toxicity(docs, model))]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    slurs = ["grobnak", "grobnakish", "grobnaks", "zulfwit"]
    texts = [prose(rng, rng.randint(10, 200)) for _ in range(400)]
    texts[::5] = [" ".join([text, *rng.sample(slurs, 2)]) for text in texts[::5]]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [
            *((n, int(n % 5 == 0)) for n in range(400)),
            (0, 0),
            (1, None),
            (None, 1),
            (999, 1),
        ],
    )
    return fit_toxicity(
        with_conflicting_columns(documents(spark, texts)),
        with_conflicting_columns(labels),
        150,
        trees=5,
    )


def test_lexicon_features_match_hand_computed_values():
    row = compute_features("Zork, zork and BLAT, idiot!").iloc[0]
    assert (
        row.word_density,
        row.word_strong_density,
        row.insult_density,
    ) == pytest.approx((8 / 6, 2 / 6, 1 / 6))
    assert (row.word_strong_terms, row.word_highest_weight, row.word_second_weight) == (
        1,
        3,
        2,
    )
    assert row.capitals == pytest.approx(5 * row.punctuation)


def test_second_person_proximity_requires_insult_within_four_words_in_same_text():
    features = compute_features(
        "you a b c idiot", "you a b c d idiot", "thank you", "idiot", "zork, du"
    )
    assert list(features.second_person_proximity > 0) == [
        True,
        False,
        False,
        False,
        True,
    ]


def test_obfuscated_insults_are_normalized_and_counted():
    features = compute_features("st*pid id1ot m0r0n", "route 101", None)
    assert list(features.insult_density) == [2 / 5, 0, 0] and list(
        features.obfuscation
    ) == [4 / 5, 0, 0]
    assert not features.iloc[2].any()


def test_model_learns_words_and_stems_from_labels(spark, model):
    text = prose(Random(9), 80)
    clean, toxic = scores(documents(spark, [text, f"{text} zulfwit grobnak"]), model)
    assert clean < 0.1 and toxic > 0.9
    inflected = pd.Series(
        toxicity_features(pa.array(["grobnakery"]), model.lexicons)[0], FEATURES
    )
    assert inflected.stem_density > inflected.word_density == 0


def test_calibration_curve_is_monotonic_and_bounded(model):
    curve = model.calibration.predictions.toArray()
    assert (np.diff(curve) >= 0).all() and 0 <= curve[0] < curve[-1] <= 1


def test_scoring_handles_edge_cases_duplicates_and_empty_input(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    actual = scores(docs.union(docs), model)
    assert actual[::2] == actual[1::2] and len(actual) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 <= score < 0.3 for score in actual)
    assert scores(documents(spark, []), model) == []


@pytest.mark.parametrize(
    "labels, expected", [([], 0.0), ([(0, 0), (1, None)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, labels, expected):
    docs = documents(spark, ["a b", None])
    assert (
        scores(docs, fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels)))
        == [expected] * 2
    )


def test_identical_texts_with_conflicting_labels_score_one_half(spark):
    docs = documents(spark, [None, None])
    assert scores(
        docs,
        fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1)]), trees=2),
    ) == [0.5, 0.5]


def test_classifies_held_out_documents_across_languages(spark, seasons_dir):
    labels = read_table(spark, seasons_dir, "labels")
    held_out = (
        toxicity_scores(spark, seasons_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    false_positive_rate, recall = held_out.groupby("toxic")["predicted"].mean()
    assert false_positive_rate < 0.01 and recall > 0.9
    assert held_out["score"].mean() == pytest.approx(
        held_out["toxic"].mean(), abs=0.015
    )


def test_features_match_reference_implementation():
    term_weights = {
        None: {"zork": 3.0, "blatter": 2.0},
        6: {"blatte": 2.6, "zorkis": 1.5},
        4: {"zork": 1.0, "grob": 4.0},
    }
    leet_map = dict(zip("013457@$!", "oieastasi"))

    def compute_reference_features(text):
        normalized, obfuscations = re.subn(
            r"(?ai)(?<=[a-z])[013457@$!*#_](?=[a-z])",
            lambda m: leet_map.get(m[0], m[0]),
            text,
        )
        words = plain_words(normalized)
        total, offensive = len(words) + 1, {
            i for i, word in enumerate(words) if word in INSULTS
        }
        row = [np.log(total), len(offensive) / total]
        for prefix_length, lexicon in term_weights.items():
            weights = [lexicon.get(word[:prefix_length], 0) for word in words]
            distinct = sorted(
                lexicon.get(term, 0)
                for term in {word[:prefix_length] for word in words}
            )
            strong = {i for i, weight in enumerate(weights) if weight >= 2.5}
            row += [
                sum(weights) / total,
                len(strong) / total,
                sum(weight >= 2.5 for weight in distinct),
            ]
            row += [0, 0, *distinct][:-3:-1]
            offensive |= strong
        proximity_count = sum(
            bool(set(words[max(i - 4, 0) : i + 5]) & set(SECOND_PERSON))
            for i in offensive
        )
        char_ratios = (
            len(re.findall(pattern, normalized)) / (len(text.encode()) + 4)
            for pattern in ("[A-Z]", "[!?]")
        )
        return [*row, proximity_count / total, *char_ratios, obfuscations / total]

    rng = Random(7)
    vocabulary = (
        "you Tú z0rk ZORK! zorkish blatter gr*b grobs id!ot idiot? and so é 7 ,".split()
    )
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(25))) for _ in range(200)]
    lexicons = [
        Lexicon(
            pd.Index(TokenizedTexts(pa.array(list(terms))).hashes().values),
            np.array(list(terms.values())),
        )
        for terms in term_weights.values()
    ]
    np.testing.assert_allclose(
        toxicity_features(pa.array(texts), lexicons),
        [compute_reference_features(text) for text in texts],
    )
