"""Test license detection on synthetic files against hand-written expectations and a brute-force search."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stationqc.llm.licenses import (
    TEMPLATES,
    LicenseIndex,
    Template,
    build_license_index,
    scan_licenses,
)
from tests.building import tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    with_conflicting_columns,
)

NAMES = {
    "gpl-name": "gnu general public license",
    "cc-by-name": "cc by",
    "mit-name": "mit license",
}


@pytest.fixture(scope="module")
def index(spark):
    return build_license_index(
        documents(spark, ["the public license of the general", "by and by", None])
    )


def findings(index, *texts):
    return index.scan(pa.array(texts))[1].to_pylist()


def scan_license_labels(index, *texts):
    return [
        [match["label"] for match in matches] for matches in findings(index, *texts)
    ]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.name)
def test_each_template_matches_its_own_text_with_full_score(index, template):
    (matches,) = findings(index, f"/* {template.wording.upper()} */")
    assert [
        match["score"] for match in matches if match["template"] == template.name
    ] == [1.0]


@pytest.mark.parametrize("seed", range(3))
def test_finds_all_occurrences_regardless_of_idf(index, seed):
    rng = Random(seed)
    fragments = [
        "GNU General",
        "gnu",
        "public license",
        "Public",
        "license",
        "CC",
        "by",
        "mit",
        "x",
        "licenseé",
    ]
    texts = [
        rng.choice(" -\n").join(rng.choices(fragments, k=rng.randint(0, 30)))
        for _ in range(300)
    ]
    random_idf_index = LicenseIndex(
        TEMPLATES,
        1 + np.random.default_rng(seed).random(len(index.idf)),
        rare_words=seed + 1,
    )
    for words, matches in zip(
        map(plain_words, texts), findings(random_idf_index, *texts)
    ):
        expected = [
            (offset, name)
            for offset in range(len(words))
            for name, phrase in NAMES.items()
            if words[offset : offset + len(phrase.split())] == phrase.split()
        ]
        assert [(match["word"], match["template"]) for match in matches] == expected


def test_index_contains_rarest_corpus_words(spark):
    license_index = build_license_index(
        documents(spark, ["a a a b", "a b", "c"]), [Template("t", "t", "[a b c d]")]
    )
    assert sorted(license_index.posting_offsets) == [2, 3]
    assert sorted(license_index.idf) == pytest.approx(
        1 + np.log(4 / np.array([3, 3, 2, 1]))
    )


def test_match_requires_all_key_phrases_near_expected_offsets_in_same_text(index):
    prefix = "Redistribution and use in source and binary forms"
    texts = [
        f"{prefix}, as is, are permitted",
        f"{prefix} are not permitted",
        f"{prefix}{40 * ' x'} are permitted",
    ]
    assert scan_license_labels(index, *texts, prefix, "are permitted") == [
        ["bsd"],
        [],
        [],
        [],
        [],
    ]


def test_more_complete_notice_scores_higher_and_variants_add_labels(index):
    name_score, notice_score = (
        matches[0]["score"]
        for matches in findings(
            index, "an Apache license", "Licensed under the Apache License"
        )
    )
    assert 0 < name_score < notice_score < 1
    assert scan_license_labels(index, "CC BY-NC 4.0. All rights reserved.") == [
        ["cc-by", "cc-by-nc", "all-rights-reserved"]
    ]


def test_scan_handles_edge_case_texts_duplicates_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " MIT License"]
    docs = with_conflicting_columns(documents(spark, texts))
    actual = tuples(scan_licenses(docs.union(docs), build_license_index(docs)))
    assert actual[::2] == actual[1::2]
    assert [row[1] for row in actual[::2]] == [len(plain_words(text)) for text in texts]
    assert [
        (doc_id, match.word) for doc_id, _, matches in actual[::2] for match in matches
    ] == [(len(EDGE_CASE_TEXTS), 120_000)]
    empty_df = documents(spark, [])
    assert scan_licenses(empty_df, build_license_index(empty_df)).count() == 0


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="square brackets"):
        LicenseIndex([Template("t", "t", "no keys")], np.ones(2))
