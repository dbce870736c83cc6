"""Test cover tree invariants and compare dual-tree search with brute force."""

import numpy as np
import pytest

from stationqc.llm.cover_tree import (
    BASE,
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    build_tree,
)
from stationqc.llm.search import build_index, route_queries, top_inner_products
from stationqc.llm.vectors import quantize, store_vectors
from tests.building import tuples
from tests.llm.corpus import with_conflicting_columns

RANDOM = np.random.default_rng(0)
POINT_CLOUDS = {
    "uniform": RANDOM.integers(-40, 40, (1500, 32)),
    "clustered": RANDOM.integers(-900, 900, (30, 16))[np.arange(6000) % 30]
    + RANDOM.integers(-9, 9, (6000, 16)),
    "tied": RANDOM.integers(-1, 2, (1500, 2)),
    "equal": np.ones((2500, 3), np.int64),
    "huge": 2**30 + RANDOM.integers(-3, 3, (300, 4)),
    "few": RANDOM.integers(-5, 5, (3, 4)),
}


def brute_force(ids, points, query_indices, k):
    rows = []
    for query in query_indices:
        scores = points @ points[query]
        top_k = [
            neighbor
            for neighbor in np.lexsort((ids, -scores))[: k + 1]
            if neighbor != query
        ][:k]
        rows += [
            (ids[query], rank, ids[neighbor], scores[neighbor])
            for rank, neighbor in enumerate(top_k, start=1)
        ]
    return sorted(rows)


def make_vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def test_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = build_tree(np.arange(6000), POINT_CLOUDS["clustered"], leaf_size=16)
    assert sorted(tree.ids) == list(range(6000))
    for node, (start, end, radius) in enumerate(zip(tree.start, tree.end, tree.radius)):
        assert np.linalg.norm(
            tree.points[start:end] - tree.points[start], axis=1
        ).max() == pytest.approx(radius)
        children = slice(tree.children[node], tree.children[node + 1])
        if children.start < children.stop:
            assert [*tree.start[children], end] == [start, *tree.end[children]]
            centres = tree.points[tree.start[children]]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(centres), 1)
            ]
            assert distances.min() > radius / BASE


@pytest.mark.parametrize("leaf_size", [2, 64])
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_search_matches_brute_force(cloud, leaf_size):
    points = POINT_CLOUDS[cloud]
    ids = np.random.default_rng(1).permutation(len(points)) - 5
    query_indices = np.arange(0, len(points), 7)
    data_tree = CoverTree.from_bytes(build_tree(ids, points, leaf_size).to_bytes())
    search = DualTreeSearch(
        build_tree(ids[query_indices], points[query_indices], leaf_size), data_tree, k=5
    )
    actual = [
        (
            search.queries.ids[row],
            rank + 1,
            search.ids[row, rank],
            search.scores[row, rank],
        )
        for row, rank in zip(*np.nonzero(search.scores != NO_SCORE))
    ]
    assert sorted(actual) == brute_force(ids, points, query_indices, 5)
    assert cloud != "clustered" or search.scored < len(query_indices) * len(points) / 4


def test_multi_block_search_matches_brute_force(spark):
    points = np.vstack([POINT_CLOUDS["uniform"][:400], np.full((200, 32), 20)])
    df = make_vectors(spark, list(enumerate(points.tolist())))
    result_df = top_inner_products(
        df.filter("vec_id % 3 = 0"), df, k=4, block_values=3000, leaf_size=8
    )
    assert tuples(result_df) == brute_force(np.arange(600), points, range(0, 600, 3), 4)


def test_clustered_queries_prune_blocks_without_missing_ties(spark):
    points = POINT_CLOUDS["clustered"][:3000] // 20 * 20
    df = make_vectors(spark, list(enumerate(points.tolist())))
    query_indices = range(0, 3000, 7)
    expected = brute_force(np.arange(3000), points, query_indices, 6)
    assert (
        tuples(
            top_inner_products(df.filter("vec_id % 7 = 0"), df, k=6, block_values=1000)
        )
        == expected
    )
    assert (
        sum(
            fifth[3] == sixth[3] for fifth, sixth in zip(expected[4::6], expected[5::6])
        )
        > 10
    )

    cells, trees = build_index(
        store_vectors(df), 16, block_values=1000, leaf_size=64, max_cells=100
    )
    query_rows = [
        (n, points[n].tolist(), int(last[3]) - 1, n % 30)
        for n, last in zip(query_indices, expected[5::6])
    ]
    queries = spark.createDataFrame(
        query_rows, "vec_id long, vector array<long>, bar long, group long"
    )
    assert (
        trees.count() > 48
        and route_queries(queries, cells, 64).count() < 30 * trees.count() / 10
    )


def test_handles_null_short_and_duplicate_vectors(spark):
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (2, [4]), (3, [])]
    df = make_vectors(spark, [*valid_rows, (4, None), (5, [1, None]), (None, [9])])
    assert tuples(top_inner_products(df.filter("vec_id IN (1, 4, 5)"), df, k=5)) == [
        (1, 1, 2, 3),
        (1, 2, 3, 0),
    ]
    empty_df = make_vectors(spark, [])
    assert (
        top_inner_products(df, empty_df, k=5).count()
        == top_inner_products(empty_df, df, k=5).count()
        == 0
    )


def test_score_overflow_raises(spark):
    df = make_vectors(spark, [(1, [2**32]), (2, [2**32])])
    with pytest.raises(OverflowError, match="64 bits"):
        top_inner_products(df, df, k=1).collect()


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.999, -0.001],
        [float("nan")],
        [1.0, float("-inf")],
        [1.0, None],
        None,
        [],
    ]
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id long, embedding array<float>"
    )
    assert [
        row[1] for row in tuples(df.select("vec_id", quantize("embedding", 256)))
    ] == [[255, -1], *[None] * 4, []]
