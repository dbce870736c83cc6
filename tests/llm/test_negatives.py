"""Test residue arithmetic and hard negative mining against Python's arbitrary-precision integers."""

from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationqc.llm.negatives import GREATEST, LEAST, WindowedTopK, mine_hard_negatives
from stationqc.llm.residues import PRIMES, inner_products, select_primes, to_residues
from tests.building import tuples
from tests.inspecting import executed_plans
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, label long, vector array<long>"


def compute_inner_products(left, right):
    primes = select_primes(left, right)
    return inner_products(to_residues(left, primes), to_residues(right, primes), primes)


def reference_triplets(
    anchors, rows, positives=5, negatives=5, window_percent=(80, 100)
):
    (low, high), triplets = window_percent, []
    for anchor_id, anchor_label, anchor in anchors:
        ranked = sorted(
            (-sum(map(mul, anchor, vector)), vec_id, label)
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        )
        scored = [
            (vec_id, -score, label == anchor_label) for score, vec_id, label in ranked
        ]
        for positive_id, positive_score, _ in [row for row in scored if row[2]][
            :positives
        ]:
            hard_negatives = [
                row
                for row in scored
                if not row[2]
                and low * positive_score <= 100 * row[1] <= high * positive_score
            ][:negatives]
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score, _) in enumerate(hard_negatives, 1)
            ]
    return sorted(triplets)


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 3, 64, 256, 257, 1500]),
    st.integers(0, 31),
)
def test_inner_products_are_exact_across_magnitudes(seed, dimensions, bits):
    limit = max(1, int(2**bits / dimensions**0.5))
    left, right = np.random.default_rng(seed).integers(
        -limit, limit + 1, (2, 5, dimensions)
    )
    left[0], right[0], right[1] = limit, limit, -limit
    assert (
        compute_inner_products(left, right).tolist()
        == (left.astype(object) @ right.astype(object).T).tolist()
    )


@pytest.mark.parametrize("prime", PRIMES)
def test_largest_residues_lose_no_precision_in_float32(prime):
    left = np.full((prime, 4096), prime // 2)
    left[:, 0] = np.arange(prime)
    right = np.stack([left[1], -left[1], left[prime // 2]])
    residues = [to_residues(rows, PRIMES) for rows in (left, right)]
    assert residues[0].dtype == np.float32
    assert np.array_equal(inner_products(*residues, PRIMES), left @ right.T)


def test_selects_fewest_primes_needed_for_score_range():
    counts = [
        len(select_primes(np.array([[value]]), np.array([[-1]])))
        for value in (0, 124, 126, 65536, 2**63 - 1)
    ]
    assert counts == [1, 1, 2, 3, 9]
    values = np.arange(-70_000, 70_000)[:, None]
    assert np.array_equal(
        compute_inner_products(values, np.array([[1]], np.int8)), values
    )


def test_window_bounds_are_inclusive_and_ties_break_by_smallest_id():
    top_k = WindowedTopK(
        np.array([[8, LEAST, GREATEST]]), np.array([[10, GREATEST, LEAST]]), k=3
    )
    top_k.offer(
        np.array([[7, 8, 8, 11, 10]]), np.array([1, 5, 6, 7, 8]), np.array([[True] * 5])
    )
    top_k.offer(
        np.array([[8, 10, 8]]), np.array([9, 2, 3]), np.array([[True, False, True]])
    )
    assert top_k.ids[0, :2].tolist() == [[8, 3, 5], [7, 8, 3]]
    assert top_k.scores[0].tolist() == [[10, 8, 8], [11, 10, 8], [LEAST] * 3]


@pytest.mark.parametrize(
    "limit, options",
    [
        (200, {}),
        (2, {"block_values": 400}),
        (
            10**9,
            {
                "block_values": 5000,
                "positives": 2,
                "negatives": 7,
                "window_percent": (33, 101),
            },
        ),
    ],
    ids=["one tile", "ties in many tiles", "scores beyond doubles"],
)
def test_mining_matches_brute_force(spark, limit, options):
    rng = np.random.default_rng(limit)
    points = rng.integers(-limit, limit + 1, (2600, 4))
    labels = rng.integers(-3, 8, 2600).clip(0)
    points[::3] = points[0]
    rows = list(zip(range(-100, 2500), labels.tolist(), points.tolist()))
    vectors = spark.createDataFrame(rows, SCHEMA)
    expected = reference_triplets(
        rows[::10],
        rows,
        **{name: options[name] for name in options.keys() - {"block_values"}},
    )
    assert len(expected) > 1000
    assert (
        tuples(
            mine_hard_negatives(vectors.filter("vec_id % 10 = 0"), vectors, **options)
        )
        == expected
    )


def test_mining_handles_ragged_vectors_nulls_and_duplicate_ids(spark):
    valid_rows = [
        (0, 1, [5, 0]),
        (1, 1, [5]),
        (2, 2, [4, 9]),
        (3, 2, []),
        (4, 3, [5, 5, 5]),
        (5, 1, [-5, 0]),
        (6, 2, [-4]),
    ]
    ignored_rows = [
        (None, 1, [9]),
        (7, None, [5]),
        (8, 1, None),
        (9, 2, [5, None]),
        (0, 1, [5, 0]),
        (2, 1, [4, 10]),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(valid_rows + ignored_rows, SCHEMA)
    )
    actual = tuples(mine_hard_negatives(vectors, vectors))
    assert actual == reference_triplets(valid_rows, valid_rows)
    assert [row for row in actual if row[0] == 0] == [
        (0, 1, 1, 4, 25, 25),
        (0, 1, 2, 2, 25, 20),
    ]


@pytest.mark.parametrize("empty_side", [0, 1])
def test_empty_input_produces_no_triplets(spark, empty_side):
    input_dfs = [
        spark.createDataFrame([(0, 1, [1]), (1, 1, [1]), (2, 0, [1])], SCHEMA)
    ] * 2
    input_dfs[empty_side] = input_dfs[0].limit(0)
    assert mine_hard_negatives(*input_dfs).collect() == []


def test_mining_uses_no_broadcast_or_cross_joins(spark_at_scale):
    vectors = spark_at_scale.createDataFrame(
        [(i, i % 2, [i]) for i in range(9)], SCHEMA
    )
    plans = "".join(
        executed_plans(
            spark_at_scale,
            lambda: mine_hard_negatives(vectors, vectors, block_values=4),
        )
    )
    assert (
        "MapInArrow" in plans and "Broadcast" not in plans and "Cartesian" not in plans
    )
