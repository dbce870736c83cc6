"""Test best-fit bin packing against a brute-force search and check the invariants of a packed corpus."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationqc.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from stationqc.llm.queries import packed_sequences, build_packing_plan, stored_tokens
from stationqc.sources.tables import read_table
from tests.building import make_df, tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


def assert_valid_packing(plan, docs, capacity, max_per_source):
    """Assert that all packing invariants hold and return the mean sequence fill ratio."""
    lengths = docs.selectExpr(
        "doc_id", "n_tokens AS length", "source", "string(cluster)"
    ).toPandas()
    chunks = plan.toPandas().merge(lengths)
    for key_col, offset_col in (
        ("doc_id", "token_start"),
        ("sequence_id", "sequence_start"),
    ):
        ordered = chunks.sort_values([key_col, offset_col])
        assert (
            ordered.groupby(key_col)["n_tokens"].cumsum() - ordered["n_tokens"]
        ).equals(ordered[offset_col])
    assert chunks.groupby("doc_id")["n_tokens"].sum().to_dict() == dict(
        zip(lengths["doc_id"], lengths["length"])
    )
    assert len(chunks) == (-(-lengths["length"] // capacity)).sum()
    assert chunks.groupby(["sequence_id", "source"]).size().max() <= max_per_source
    assert chunks.groupby(["sequence_id", "cluster"]).size().max() == 1
    sequence_lengths = chunks.groupby("sequence_id")["n_tokens"].sum()
    assert sequence_lengths.max() <= capacity
    return sequence_lengths.mean() / capacity


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.integers(-1, 2), st.integers(-1, 70)),
        max_size=60,
    ),
    st.integers(1, 2),
)
def test_assigns_each_chunk_to_fullest_compatible_bin(chunks, max_per_source):
    bins = []
    for (length, source, cluster), assignment in zip(
        chunks, pack_best_fit(chunks, 10, max_per_source), strict=True
    ):
        candidates = [
            (-sum(lengths), bin_id)
            for bin_id, (lengths, sources, clusters) in enumerate(
                zip(*bin_chunks) for bin_chunks in bins
            )
            if sum(lengths) + length <= 10
            and (source < 0 or sources.count(source) < max_per_source)
            and (cluster < 0 or cluster not in clusters)
        ]
        negated_load, bin_id = min(candidates, default=(0, len(bins)))
        assert assignment == (bin_id, -negated_load)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((length, source, cluster))


@pytest.mark.parametrize("max_per_source", [1, 3])
def test_skewed_sources_and_clusters_pack_densely_within_constraints(
    spark, max_per_source
):
    rng = Random(1)
    sources = ["hot"] * 5 + [None, *"abcdefghi"]
    rows = [
        (n, rng.randint(1, 250), rng.choice(sources), rng.choice([-1, n // 4, None]))
        for n in range(3000)
    ]
    docs = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    plan = pack_documents(docs, 100, max_per_source, shard_pieces=700)
    assert assert_valid_packing(plan, docs, 100, max_per_source) > 0.97
    assert tuples(plan) == tuples(
        pack_documents(docs.repartition(3), 100, max_per_source, shard_pieces=700)
    )


def test_packing_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (2, 4),
        (1, 4),
        (1, 4),
        (1, 2),
        (3, 0),
        (4, None),
        (5, -3),
        (None, 5),
        (6, 11),
    ]
    plan = pack_documents(make_df(spark, SCHEMA, rows), capacity=10)
    assert tuples(plan) == [
        (1, 0, 4, 1, 0),
        (2, 0, 4, 1, 4),
        (6, 0, 10, 0, 0),
        (6, 10, 1, 1, 8),
    ]
    assert pack_documents(make_df(spark, SCHEMA)).count() == 0


def test_assembles_sequences_from_chunks(spark):
    tokens = spark.createDataFrame(
        [(1, [1, 2, 3, 4, 5]), (2, [6, 7])], "doc_id long, ids array<int>"
    )
    plan = pack_documents(make_df(spark, SCHEMA, [(1, 5), (2, 2)]), capacity=4)
    assert tuples(assemble_sequences(plan, tokens)) == [
        (0, [1, 2, 3, 4], [1], [0]),
        (1, [6, 7, 5], [2, 1], [0, 2]),
    ]


def test_empty_texts_get_eos_token_and_long_texts_span_sequences(spark):
    plan = build_packing_plan(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)).selectExpr(
            "*", "string(NULL) AS source"
        )
    )
    token_counts = [
        count for _, count in tuples(plan.groupBy("doc_id").sum("n_tokens"))
    ]
    assert (
        token_counts[:3] == [1, 1, 1]
        and len(token_counts) == len(EDGE_CASE_TEXTS)
        and token_counts[-1] > 120_000
    )


def test_sample_corpus_is_fully_packed_with_duplicates_in_separate_sequences(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir, "documents").withColumnRenamed(
        "text", "cluster"
    )
    tokenized_df = docs.join(stored_tokens(spark, sample_dir), "doc_id")
    assert (
        assert_valid_packing(packed_sequences(spark, sample_dir), tokenized_df, 2048, 3)
        > 0.99
    )


def test_higher_source_limit_still_separates_near_duplicates(spark):
    words = prose(Random(2), 400).split()
    near_duplicates = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 10)
    ]
    docs = documents(
        spark, [*near_duplicates, *(prose(Random(seed), 20) for seed in range(10, 130))]
    )
    plan = build_packing_plan(
        docs.selectExpr("*", "'only' AS source"), max_per_source=100, exact_groups=True
    ).toPandas()
    assert plan["sequence_id"][plan["doc_id"] < len(near_duplicates)].is_unique
    assert (
        plan["sequence_id"].nunique() == len(near_duplicates)
        and plan["sequence_id"].value_counts().max() > 20
    )


def test_packed_sequences_separates_transitive_near_duplicates_by_default(
    spark, tmp_path
):
    words = prose(Random(2), 400).split()
    near_duplicates = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 10)
    ]
    docs = documents(spark, near_duplicates).selectExpr(
        "doc_id", "text", "string(doc_id) AS source"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sequence_ids = tuples(packed_sequences(spark, str(tmp_path)), "sequence_id")
    assert len(set(sequence_ids)) == len(sequence_ids) == len(near_duplicates)
