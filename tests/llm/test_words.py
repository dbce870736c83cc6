"""Test word and shingle hashes against string-based references, plus the sampling and filtering helpers."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationqc.llm.batches import minhash_signature, iter_text_chunks
from stationqc.llm.selection import sample_by_key, exclude_documents
from stationqc.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, TokenizedTexts, shingles
from tests.building import make_df, tuples
from tests.llm.corpus import (
    documents,
    plain_words,
    spaced_words,
    with_conflicting_columns,
)

TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from([*"aAb é\n\0.Éß", "abcdefgh", "😀"])).map("".join),
    max_size=6,
)


def assert_hashes_one_to_one(hashes, expected):
    assert hashes.counts.tolist() == [len(part) for part in expected]
    flat = [value for part in expected for value in part]
    assert (
        len(set(zip(hashes.values.tolist(), flat)))
        == len(set(flat))
        == len(set(hashes.values.tolist()))
    )


@pytest.mark.parametrize(
    "separators, split", [(WHITE_SPACE, spaced_words), (NOT_ALPHANUMERIC, plain_words)]
)
@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_map_one_to_one_to_words(separators, split, texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert_hashes_one_to_one(
        TokenizedTexts(sliced, separators).hashes(), [split(text) for text in texts]
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_respect_text_boundaries_and_short_text_yields_one_shingle(
    texts, size
):
    expected = [
        [
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        ]
        for words in map(spaced_words, texts)
    ]
    actual = shingles(TokenizedTexts(pa.array(texts, pa.string())).hashes(), size)
    assert_hashes_one_to_one(actual, expected)
    assert actual.distinct().counts.tolist() == [len(set(part)) for part in expected]


def test_chunks_contain_whole_texts_in_order():
    texts = ["aaaa", None, "b" * 50, "", "cc", "dddddddd", "e"]
    chunks = [
        chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), piece_bytes=8)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 8 for chunk in chunks)


def test_minhash_signature_matches_for_duplicates_and_is_null_for_blank_texts(spark):
    signatures_df = documents(spark, ["A b c", "a  b\nc", "a b d", " ", None]).select(
        "doc_id", minhash_signature("text")
    )
    first, second, third, *blank = (signature for _, signature in tuples(signatures_df))
    assert first == second != third and blank == [None, None]


def test_sample_is_bounded_weighted_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 20, 'rare', 'common') AS kind")
    samples = [
        tuples(sample_by_key(input_df, "id", 100, by="kind"))
        for input_df in (df, df.repartition(3))
    ]
    assert all(first == second for first, second in pairwise(samples))
    assert [row[1:] for row in samples[0]] == [("rare", 1.0)] * 20 + [
        ("common", 29.8)
    ] * 100


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_exclude_documents_preserves_columns_and_duplicate_rows(request, session):
    spark = request.getfixturevalue(session)
    rows = [("a", 1), ("a", 1), ("b", 2), ("c", None)]
    docs = with_conflicting_columns(make_df(spark, "text string, doc_id bigint", rows))
    filtered_docs = exclude_documents(docs, docs.filter("doc_id = 2"))
    assert filtered_docs.columns == docs.columns
    assert tuples(filtered_docs, "text") == [("a",), ("a",), ("c",)]
