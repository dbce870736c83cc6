"""Tests for suffix arrays and benchmark contamination, checked against brute-force search."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationqc.llm.benchmark_store import store_benchmark
from stationqc.llm.decontamination import (
    measure_contamination,
    decontaminate,
    longest_matches,
)
from stationqc.llm.suffix_array import SuffixArray
from stationqc.sources.filesystem import Folder
from tests.building import make_df, tuples
from tests.inspecting import executed_plans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    with_conflicting_columns,
)

REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def make_benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


def find_match_positions(pattern, sequence):
    return [
        i
        for i in range(len(sequence) - len(pattern) + 1)
        if sequence[i : i + len(pattern)] == pattern
    ]


def brute_force(texts, items, window):
    ngram_index = {}
    for item_id, words in ((item_id, plain_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, words in enumerate(map(plain_words, texts)):
        matched_positions, matched_ids = set(), set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


def make_random_texts(rng, count, max_words):
    return [
        " ".join(rng.choices(["a", "B,", "é", "7"], k=rng.randint(0, max_words)))
        for _ in range(count)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 9]), max_size=60),
    st.lists(st.integers(1, 3), min_size=1, max_size=12),
)
def test_suffix_array_finds_all_occurrences_and_longest_match(text, pattern):
    suffix_array = SuffixArray(np.array([*text, 0]))
    starts = np.arange(len(pattern))
    search_args = (np.array(pattern), starts, len(pattern) - starts)
    results = zip(
        starts,
        suffix_array.longest_matches(*search_args),
        *suffix_array.occurrences(*search_args),
    )
    for start, match_length, first_rank, count in results:
        suffix = pattern[start:]
        assert sorted(
            suffix_array.order[first_rank : first_rank + count]
        ) == find_match_positions(suffix, text)
        assert match_length == max(
            length
            for length in range(len(suffix) + 1)
            if find_match_positions(suffix[:length], text)
        )


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_contamination_matches_brute_force_for_any_block_size(spark, block_bytes):
    rng = Random(1)
    texts = [
        text + " other words" * rng.randint(0, 90)
        for text in make_random_texts(rng, 200, 40)
    ]
    items = [
        (n % 17, text)
        for n, text in enumerate(make_random_texts(rng, 25, 14))
        if len(text) > 7
    ]
    report = measure_contamination(
        documents(spark, texts),
        make_benchmark(spark, items),
        window=6,
        block_bytes=block_bytes,
    )
    assert tuples(report, *REPORT_COLUMNS) == list(brute_force(texts, items, 6))


def test_spans_locate_matches_within_document_and_item_boundaries(spark):
    docs = documents(spark, ["x A-b c, d y b c d", "a b", "c d e"]).coalesce(1)
    report = measure_contamination(
        docs, make_benchmark(spark, [(1, "a b c d"), (2, "e f g")]), window=3
    )
    assert tuples(report, "doc_id", "spans") == [
        (0, [(1, 5, 1), (6, 9, 1)]),
        (1, []),
        (2, []),
    ]


def test_longest_matches_equal_brute_force(spark):
    rng = Random(2)
    texts = make_random_texts(rng, 40, 30)
    items = [*enumerate(make_random_texts(rng, 12, 14)), (50, "unseen"), (51, None)]
    expected = []
    for item_id, words in ((item_id, plain_words(text)) for item_id, text in items):
        matches = [
            (start - end, start, doc_id, position)
            for start in range(len(words))
            for end in range(start + 1, len(words) + 1)
            for doc_id, text in enumerate(texts)
            for position in find_match_positions(words[start:end], plain_words(text))
        ]
        expected += [
            (item_id, -neg_length, *rest) for neg_length, *rest in sorted(matches)[:1]
        ]
    docs = (
        documents(spark, [*texts, *[None] * 30])
        .orderBy("doc_id", ascending=False)
        .repartitionByRange(4, "doc_id")
    )
    assert (
        tuples(longest_matches(docs, make_benchmark(spark, items), block_bytes=100))
        == expected
    )


def test_edge_case_and_duplicate_rows_in_corpus_and_benchmark(spark):
    items = [
        (1, None),
        (2, "..."),
        (3, "X"),
        (3, "X"),
        (None, "2 3"),
        (4, EDGE_CASE_TEXTS[-1][-2000:]),
        (5, "z " * 40),
    ]
    texts = [*EDGE_CASE_TEXTS, "z " * 30_000]
    docs = with_conflicting_columns(documents(spark, texts))
    report = measure_contamination(docs.union(docs), make_benchmark(spark, items))
    assert tuples(report, *REPORT_COLUMNS) == list(brute_force(texts, items, 13))


def test_empty_tables(spark):
    assert tuples(
        measure_contamination(documents(spark, ["a b"]), make_benchmark(spark, [])),
        *REPORT_COLUMNS,
    ) == [(0, 2, 0, [], False)]
    assert (
        measure_contamination(
            documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = with_conflicting_columns(
        documents(spark, ["secret" + " w" * 19, "secret" + " w" * 20, None])
    )
    clean_docs = decontaminate(docs, make_benchmark(spark, [(1, "Secret")]))
    assert clean_docs.columns == docs.columns
    assert tuples(clean_docs, "doc_id") == [(1,), (2,)]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_rows_with_duplicate_or_null_ids_are_filtered_independently(request, session):
    spark = request.getfixturevalue(session)
    rows = [
        (1, "secret"),
        (1, "clean"),
        (1, None),
        (None, "the secret"),
        (None, "clean"),
    ]
    clean_docs = decontaminate(
        make_df(spark, "doc_id int, text string", rows),
        make_benchmark(spark, [(1, "Secret")]),
    )
    assert sorted(map(tuple, clean_docs.collect()), key=rows.index) == [
        (1, "clean"),
        (1, None),
        (None, "clean"),
    ]


def test_supports_string_item_ids(spark):
    docs = documents(spark, ["a b c d", "x"])
    items = make_df(
        spark,
        "item_id string, text string",
        [("quiz/2", "c d"), ("quiz/10", "a b c"), ("quiz/3", "y")],
    )
    assert tuples(measure_contamination(docs, items), "doc_id", "item_ids") == [
        (0, ["quiz/10", "quiz/2"]),
        (1, []),
    ]
    assert tuples(longest_matches(docs, items)) == [
        ("quiz/10", 3, 0, 0, 0),
        ("quiz/2", 2, 0, 0, 2),
    ]


@pytest.mark.parametrize("window", [1, 5, 13])
def test_corpus_is_scanned_once_regardless_of_block_count(spark, tmp_path, window):
    rng = Random(window)
    texts = make_random_texts(rng, 60, 80)
    items = list(enumerate(make_random_texts(rng, 200, 20)))
    items += [(900 + i, text[20:70]) for i, text in enumerate(texts[::4])]
    documents(spark, texts).write.parquet(f"{tmp_path}/corpus")
    docs = spark.read.parquet(f"{tmp_path}/corpus")
    benchmark = make_benchmark(spark, items)
    assert (
        sum(1 for _ in store_benchmark(benchmark, window, block_bytes=1000).blocks())
        > 20
    )
    assert tuples(
        measure_contamination(docs, benchmark, window, 5, 1000), *REPORT_COLUMNS
    ) == list(brute_force(texts, items, window))
    plans = executed_plans(
        spark, lambda: measure_contamination(docs, benchmark, window, block_bytes=1000)
    )
    assert "".join(plans).count("ReadSchema: struct<doc_id") == 1


def test_shared_folder_is_distributed_when_tasks_cannot_access_it(spark, monkeypatch):
    monkeypatch.setattr(Folder, "is_open_to_tasks", lambda folder: False)
    report = measure_contamination(
        documents(spark, ["a b", "c"]), make_benchmark(spark, [(1, "b")])
    )
    assert tuples(report, "doc_id", "n_hit") == [(0, 1), (1, 0)]
