"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from hashlib import sha256
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationqc.llm import jaccard
from stationqc.llm.jaccard import (
    drop_near_duplicates,
    hamming_lower_bound,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.building import make_df, tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    spaced_words,
    with_conflicting_columns,
)


def brute_force_similar_pairs(texts, shingle_size, threshold):
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(spaced_words, texts)
    ]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(texts)), 2)
    )
    similarities = (
        (a, b, Fraction(overlap, len(shingles[a] | shingles[b])))
        for a, b, overlap in overlaps
        if overlap
    )
    return shingles, [
        (a, b, float(score))
        for a, b, score in similarities
        if score >= Fraction(str(threshold))
    ]


def brute_force(texts, shingle_size, threshold):
    (shingles, edges), components = brute_force_similar_pairs(
        texts, shingle_size, threshold
    ), list(range(len(texts)))
    for a, b, _ in edges:
        root, merged_root = sorted((components[a], components[b]))
        components = [
            root if component == merged_root else component for component in components
        ]
    return [(n, len(shingles[n]), components[n]) for n in range(len(texts))]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = prose(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 3))
def test_suffix_filter_never_overestimates_hamming_distance(left, right, depth):
    token_arrays = [np.array(sorted(tokens), np.int64) for tokens in (left, right)]
    assert (
        hamming_lower_bound(*token_arrays, depth)
        <= hamming_lower_bound(*token_arrays, 9)
        == len(left ^ right)
    )


@pytest.mark.parametrize(
    "session, size, threshold",
    [
        ("spark", 4, 0.85),
        ("spark_at_scale", 5, 0.8),
        ("spark", 1, 0.5),
        ("spark", 2, 1.0),
    ],
)
def test_near_duplicate_groups_and_pairs_match_brute_force(
    request, monkeypatch, session, size, threshold
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    rng = Random(size)
    texts = [prose(rng, rng.choice([2, 6, 30, 80, 200])) for _ in range(25)]
    for _ in range(400):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.choice([0, 1, 1, 2, 3, 5]))
        )
    texts += [" ".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(150)]
    rng.shuffle(texts)
    docs = documents(request.getfixturevalue(session), texts)
    assert tuples(
        find_near_duplicate_groups(docs, size, threshold, chunk_bytes=9000)
    ) == brute_force(texts, size, threshold)

    pairs, members = find_similar_pairs(docs, size, threshold)
    canonical_ids = [texts.index(text) for text in texts]
    assert tuples(members) == list(enumerate(canonical_ids))
    assert tuples(pairs) == [
        pair
        for pair in brute_force_similar_pairs(texts, size, threshold)[1]
        if set(pair[:2]) <= set(canonical_ids)
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in zip("aabb", (20, 17, 200, 169))
    ]
    assert [
        row[2]
        for row in tuples(find_near_duplicate_groups(documents(spark, texts), 1, 0.85))
    ] == [0, 0, 2, 3]


def test_finds_pair_when_rarest_token_hub_is_dissimilar(spark):
    common_words = ["p q r s x y z"] * 8 + ["p q r s x y z b c d"] * 4
    filler_texts = [
        " ".join([words, *(f"own{n}-{i}" for i in range(50))])
        for n, words in enumerate(common_words)
    ]
    texts = ["a x y z", "a b c d p q", "a b c d r s", *filler_texts]
    assert [
        row[2]
        for row in tuples(find_near_duplicate_groups(documents(spark, texts), 1, 0.5))
    ][:3] == [0, 1, 1]


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    verified_pairs = []
    original_verify = jaccard._verified

    def spy(pairs, *args):
        verified_pairs.extend(tuples(pairs, "first", "second"))
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", spy)
    rng = Random(5)
    base_text = prose(rng, 200)
    texts = [
        *(apply_random_edits(rng, base_text, 2) for _ in range(1500)),
        *[base_text] * 1500,
    ]
    assert {
        row[2] for row in tuples(find_near_duplicate_groups(documents(spark, texts)))
    } == {0}
    assert len(set(verified_pairs)) == len(verified_pairs) < 5 * 1500


def test_edge_case_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " and one more",
        EDGE_CASE_TEXTS[-1][:400_000],
        "1\t2\n3",
        "X",
        "É",
        "é",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    assert tuples(find_near_duplicate_groups(docs)) == brute_force(texts, 5, 0.8)


def test_deduplication_handles_duplicate_and_null_ids(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (9, "A B"),
        (None, "a b"),
        (5, "a"),
        (5, "b"),
        (-1, "b"),
        (7, "a"),
    ]
    docs = with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))
    assert tuples(find_near_duplicate_groups(docs)) == [
        (-1, 1, -1),
        (3, 1, 3),
        (5, 1, -1),
        (7, 1, 7),
        (9, 1, 3),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in tuples(deduplicated_df, "doc_id")] == [None, -1, 3, 7]


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=len)
def test_handles_empty_table_and_empty_texts(spark, texts):
    assert tuples(find_near_duplicate_groups(documents(spark, texts))) == brute_force(
        texts, 5, 0.8
    )


def test_deduplication_keeps_one_row_per_id(spark):
    min_hash_text, other_text = sorted(
        ["first text", "second text"], key=lambda text: sha256(text.encode()).digest()
    )
    rows = [
        (1, other_text, "a"),
        (1, min_hash_text, "b"),
        (1, min_hash_text, "b"),
        (2, min_hash_text, "c"),
        (3, other_text, "d"),
    ]
    docs = make_df(spark, "doc_id bigint, text string, source string", rows).selectExpr(
        "*", "map(source, 1) AS tags"
    )
    assert tuples(drop_near_duplicates(docs)) == [
        (1, min_hash_text, "b", {"b": 1}),
        (3, other_text, "d", {"d": 1}),
    ]
