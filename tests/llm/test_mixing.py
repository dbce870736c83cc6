"""Test curriculum targets, sampling and ordering against reference calculations."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stationqc.llm.mixing import (
    mix_sources,
    assign_schedules_round_robin,
    word_count,
    write_mix,
)
from stationqc.llm.queries import source_mix
from tests.building import make_df, tuples
from tests.inspecting import executed_plans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    spaced_words,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, source string, size bigint"
SCHEDULES = {
    "falls": [4, 0],
    "late": [0, 0, 0, 6],
    "pauses": [3, 0, 0, 1, 3],
    "scarce": [1, 5],
    None: [1],
}


def make_schedule_table(spark, schedules):
    rows = [
        (source, weights and list(map(float, weights))) for source, weights in schedules
    ]
    return spark.createDataFrame(rows, "source string, schedule array<double>")


def reference_targets(sizes, weights, total_share, max_repeats):
    targets, excess = dict.fromkeys(sizes, Fraction(0)), Fraction(total_share) * sum(
        sizes.values()
    )
    while excess and (
        eligible := [
            name
            for name in sizes
            if weights[name] and targets[name] < max_repeats * sizes[name]
        ]
    ):
        for name in eligible:
            targets[name] += (
                excess * weights[name] / sum(weights[other] for other in eligible)
            )
        excess = sum(
            max(targets[name] - max_repeats * sizes[name], 0) for name in sizes
        )
        targets = {
            name: min(targets[name], max_repeats * sizes[name]) for name in sizes
        }
    return {name: float(target) for name, target in targets.items()}


def cumulative_demand(schedule, positions):
    """Integrate the schedule from 0 to each position using the midpoint rule."""
    grid = np.linspace(0, 1, 120_001)
    weights = np.interp(
        (grid[1:] + grid[:-1]) / 2, np.linspace(0, 1, len(schedule)), schedule
    )
    return np.interp(positions, grid, np.append(0, weights.cumsum() / len(weights)))


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    sources = rng.choices(list(SCHEDULES), [10, 5, 6, 1, 12], k=3000)
    return [
        (doc_id, source, rng.randrange(40)) for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        make_df(spark, SCHEMA, rows),
        make_schedule_table(spark, SCHEDULES.items()),
        1.3,
        bucket_rows=50,
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    rng = Random(1)
    sizes = {f"s{i}": int(rng.paretovariate(1) * 10) * (i % 9 > 0) for i in range(60)}
    weights = {name: rng.randrange(5) for name in sizes}
    docs = make_df(
        spark, SCHEMA, [(doc_id, *entry) for doc_id, entry in enumerate(sizes.items())]
    )
    schedules = make_schedule_table(
        spark, [(name, [weight]) for name, weight in weights.items()]
    )
    targets = dict(
        mix_sources(docs, schedules, 1.25, max_repeats=3)
        .sources.select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        reference_targets(sizes, weights, 1.25, 3), rel=1e-12
    )
    assert (
        5
        < sum(0 < targets[name] == 3 * sizes[name] for name in sizes)
        < sum(map(bool, targets.values()))
    )


def test_each_source_meets_target_and_completes_epoch_before_repeating(mix, rows):
    order = mix.order.toPandas()
    sizes = {doc_id: size for doc_id, _, size in rows}
    for source, source_size, weight, target in mix.sources.collect():
        samples = order[order["source"].map(lambda name: name == source)].sort_values(
            "position"
        )
        assert weight == pytest.approx(cumulative_demand(SCHEDULES[source], 1))
        assert samples["taken"].sum() == int(target) <= 2 * source_size
        assert list(samples["taken"])[:-1] == [
            sizes[doc_id] for doc_id in samples["doc_id"][:-1]
        ]
        assert (
            samples["epoch"].is_monotonic_increasing
            and not samples.duplicated(["doc_id", "epoch"]).any()
        )
        assert samples["taken"][samples["epoch"] == 0].sum() == min(
            int(target), source_size
        )


def test_document_positions_follow_cumulative_source_demand(mix):
    order = mix.order.toPandas().sort_values("position")
    for source, schedule in SCHEDULES.items():
        samples = order[order["source"].map(lambda name: name == source)]
        demand = (
            cumulative_demand(schedule, samples["position"])
            / cumulative_demand(schedule, 1)
            * samples["taken"].sum()
        )
        running_total = samples["taken"].cumsum()
        assert np.all(
            (running_total - samples["taken"] - 1e-3 <= demand)
            & (demand <= running_total + 1e-3)
        )
    assert order["position"][order["source"] == "late"].min() > 2 / 3
    assert not order["position"][order["source"] == "pauses"].between(0.25, 0.5).any()


def test_materialized_order_is_globally_sorted_with_cumulative_word_offsets(
    spark, rows, mix
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.stationqc.broadcastRows", "0")
    docs = make_df(session, SCHEMA, rows[::-1]).repartition(5)
    repartitioned_mix = mix_sources(
        docs, make_schedule_table(session, SCHEDULES.items()), 1.3, bucket_rows=700
    )
    files = sorted(repartitioned_mix.order.inputFiles())
    stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 4 and [tuple(row.values()) for row in stored_rows] == tuples(
        mix.order
    )
    assert [row["start"] for row in stored_rows] == [
        0,
        *accumulate(row["taken"] for row in stored_rows[:-1]),
    ]


def test_per_document_totals_reconcile_with_order(mix, rows):
    sampled_words = Counter()
    sample_counts = Counter()
    for sample in mix.order.collect():
        sampled_words[sample.doc_id] += sample.taken
        sample_counts[sample.doc_id] += 1
    actual = tuples(
        mix.documents.select("doc_id", "size", "taken", F.size("positions"))
    )
    assert actual == [
        (doc_id, size, sampled_words[doc_id], sample_counts[doc_id])
        for doc_id, _, size in rows
    ]
    assert {count for *_, count in actual} == {0, 1, 2}


def test_handles_edge_case_rows_and_infeasible_budget(spark):
    rows = [
        (1, None, 4),
        (1, None, 4),
        (1, "a", 3),
        (None, "a", 9),
        (2, "a", None),
        (3, "a", -1),
        (4, "unlisted", 7),
    ]
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, [*rows, (5, "", 10**12)])
    ).withColumn("key", lit(1))
    schedules = make_schedule_table(
        spark, [(None, [1]), (None, [1]), ("a", [1]), ("", [0, 1]), ("absent", [9])]
    )
    assert tuples(
        mix_sources(docs, schedules, total_share=5, max_repeats=2.5).documents.drop(
            "positions"
        )
    ) == [
        (1, 4, 4, 10, 10),
        (2, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
        (4, 7, 7, 0, 0),
        (5, 10**12, 10**12, 2.5e12, 25 * 10**11),
    ]


def test_empty_input_produces_empty_mix(spark, tmp_path):
    docs = make_df(spark, SCHEMA)
    mix = mix_sources(docs, assign_schedules_round_robin(docs, [[1]]))
    assert [df.collect() for df in mix] == [[], [], []]
    assert write_mix(mix, documents(spark, []), str(tmp_path / "run")).collect() == []


def test_written_shards_contain_planned_words_in_order(spark, tmp_path):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(f" a\u00a0{n}\x0bb\r\n" * (1 + 40 * n) for n in range(60)),
            ]
        )
    )
    rows = [
        (n, text, "long" if n == len(EDGE_CASE_TEXTS) - 1 else [None, "web"][n % 2])
        for n, text in texts.items()
    ]
    docs = make_df(
        spark,
        "doc_id bigint, text string, source string",
        [*rows, rows[20], (21, "short"), (None, "no id")],
    )
    schedules = make_schedule_table(
        spark, [("long", [1]), ("web", [2, 0]), (None, [0, 2])]
    )
    mix = mix_sources(docs.withColumn("size", word_count("text")), schedules)
    path = tmp_path / "run"
    conflicting_df = with_conflicting_columns(docs).withColumns(
        dict.fromkeys(["words", "taken", "position"], lit(0))
    )
    plans = executed_plans(
        spark, lambda: write_mix(mix, conflicting_df, str(path), shard_words=20_000)
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))

    shards = [pq.read_table(file).to_pylist() for file in sorted(path.glob("part-*"))]
    stored_rows = [row for shard in shards for row in shard]
    assert [tuple(row.values())[:-2] for row in stored_rows] == tuples(mix.order)
    assert len(shards) > 5 and all(
        len({row["start"] // 20_000 for row in shard}) == 1 for shard in shards
    )
    for row in stored_rows:
        full_text = texts[row["doc_id"]]
        word_ends = [
            match.end() for match in re.finditer(r"[^\x20\x09-\x0D]+", full_text)
        ]
        assert row["text"] == (
            full_text
            if row["taken"] == len(word_ends)
            else full_text[: word_ends[row["taken"] - 1]]
        )
    assert (
        max(row["taken"] for row in stored_rows if row["text"] != texts[row["doc_id"]])
        > 50_000
    )
    with pytest.raises(Exception, match="Document 30 lacks"):
        write_mix(mix, docs.where("doc_id != 30"), str(tmp_path / "incomplete"))


@pytest.mark.parametrize(
    "weights", [[[1], [2]], [[]], [None], [[1, -1]], [[float("nan")]]]
)
def test_rejects_invalid_or_conflicting_schedules(spark, weights):
    with pytest.raises(Exception, match="exactly one schedule"):
        mix_sources(
            make_df(spark, SCHEMA, [(1, "a", 1)]),
            make_schedule_table(spark, [("a", schedule) for schedule in weights]),
        )


def test_schedules_are_assigned_round_robin_in_code_point_order(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = ["", "B", "a", *(f"n{i:03}" for i in range(200)), "é", "～", "😀", None]
    docs = make_df(session, "source string", [(name,) for name in names[::-1] * 2])
    expected = {name: [i % 3, 9] for i, name in enumerate(names)}
    assert (
        dict(assign_schedules_round_robin(docs, [(0, 9), (1, 9), (2, 9)]).collect())
        == expected
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [*EDGE_CASE_TEXTS, "a\x0bb\x0cc\x1cd\u00a0e\u2003f\x85g"]
    actual = tuples(documents(spark, texts).select("doc_id", word_count("text")))
    assert actual == [
        (doc_id, len(spaced_words(text))) for doc_id, text in enumerate(texts)
    ]


def test_source_mix_uses_no_python_udfs_or_cross_joins(spark, sample_dir):
    plans = "".join(executed_plans(spark, lambda: source_mix(spark, sample_dir)))
    assert re.search(r"rangepartitioning\(position", plans)
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans)
