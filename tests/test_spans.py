"""Test materialized grids and the joins that avoid shuffling them."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stationqc.channels import AIR
from stationqc.operators.blocks import BLOCK_KEYS, materialize_blocks
from stationqc.operators.grid import GRID_COLUMNS, stored_grid
from stationqc.operators.joins import attach_columns, overlay
from stationqc.operators.resample import resample_mean, weekly_median
from stationqc.operators.rules import apply_patches
from stationqc.operators.spans import join_spans
from stationqc.sources.tables import PATCHES_SCHEMA
from tests.building import make_df, records, make_series_rows, slot_time, tuples
from tests.inspecting import physical_plan

SLOTS = 4500


@pytest.fixture(scope="module")
def grid(spark_at_scale):
    rows = [
        *make_series_rows("A", **{AIR: range(SLOTS)}),
        *make_series_rows("B", slot_time(-9.3), **{AIR: range(SLOTS)}),
    ]
    return stored_grid(records(spark_at_scale, rows), [AIR])


def drop_grid_columns(df):
    return df.drop(*set(GRID_COLUMNS) - {"station", "ts"})


def test_stored_grid_aggregates_and_joins_without_shuffle(grid):
    other_df = materialize_blocks(grid.withColumnRenamed(AIR, "x"), "test")
    hourly_df = resample_mean(
        attach_columns(
            overlay(grid, grid.filter("slot % 2 = 0"), AIR), other_df, ["x"]
        ),
        ["x"],
        keys=BLOCK_KEYS,
    )
    assert "Exchange" not in physical_plan(hourly_df) + physical_plan(
        weekly_median(grid, AIR)
    )
    assert len(grid.inputFiles()) <= 8 and not grid.sparkSession.catalog.listTables(
        pattern="stationqc*"
    )


@pytest.mark.parametrize(
    "chosen", ["true", "false", "hash(slot, station) % 3 = 0", "slot % 63 IN (0, 62)"]
)
def test_block_join_matches_timestamp_join(grid, chosen):
    patch_df = (
        grid.filter(chosen)
        .withColumn(AIR, expr(f"if(slot % 5 = 0, NULL, -{AIR})"))
        .withColumn("x", F.hash("ts"))
    )
    block_join_df, time_join_df = (
        attach_columns(overlay(grid, df, AIR), df, ["x"])
        for df in (patch_df, drop_grid_columns(patch_df))
    )
    assert tuples(block_join_df, "station", "ts", AIR, "x") == tuples(
        time_join_df, "station", "ts", AIR, "x"
    )


def test_attach_columns_matches_slots_without_residual_join_condition(grid):
    joined_df = attach_columns(
        grid, grid.filter("slot % 200 < 70").withColumn("x", -col("slot")), ["x"]
    )
    (join_node,) = (
        line for line in physical_plan(joined_df).splitlines() if "Join" in line
    )
    assert join_node.endswith("LeftOuter")
    assert (
        joined_df.filter("x <=> if(slot % 200 < 70, -slot, NULL)").count() == 2 * SLOTS
    )


def test_span_join_includes_both_endpoints_across_blocks(grid):
    first_slot = grid.filter("station = 'A'").first().first_slot
    span_rows = [
        ("A", first_slot + start, first_slot + end, end)
        for start, end in ((-5000, 3), (5, 5), (2015, 4032))
    ]
    spans = make_df(
        grid.sparkSession,
        "station string, from_slot bigint, to_slot bigint, x int",
        span_rows,
    )
    expected = [
        ("A", n, end)
        for _, start, _, end in span_rows
        for n in range(max(start - first_slot, 0), end + 1)
    ]
    assert tuples(join_spans(grid, spans, "inner"), "station", AIR, "x") == expected
    assert join_spans(grid, spans).count() == 2 * SLOTS


def test_patches_require_exact_timestamp_match(grid):
    rng = random.Random(2)
    timestamps = [
        slot_time(rng.randrange(-20, 80) + rng.choice([0, 0.5, 0.7]))
        for _ in range(400)
    ]
    rows = [
        (n, rng.choice("AB"), AIR, ts, rng.choice([None, -1.0, -2.0]))
        for n, ts in enumerate(timestamps)
    ]
    patches = make_df(grid.sparkSession, PATCHES_SCHEMA, rows)
    block_join_df, time_join_df = (
        apply_patches(slots, patches, [AIR])
        for slots in (grid, drop_grid_columns(grid))
    )
    assert (
        tuples(drop_grid_columns(block_join_df)) == tuples(time_join_df)
        and 50 < block_join_df.filter("patched = 1").count() < 150
    )
