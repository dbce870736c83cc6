"""Test the physical plan properties that scalability depends on."""

import re
from datetime import date

import pytest

from stationqc import queries
from stationqc.channels import AIR, DIRECTION_CHANNELS, HUMIDITY, LINEAR_CHANNELS
from stationqc.operators.blocks import BLOCK_KEYS
from stationqc.operators.grid import regularize, slice_dates
from stationqc.operators.resample import multiweek_mean, resample_mean, upsample_periods
from stationqc.plans.filling import interpolated_channels, short_gaps_filled
from stationqc.plans.hourly import ProductOptions, hourly_product
from stationqc.plans.readings import latest_readings
from stationqc.plans.ten_minute import ten_minute_product
from stationqc.sources.scratch import materialize
from stationqc.sources.tables import read_table, read_tables
from tests.inspecting import executed_plans, physical_plan


def count_shuffles(df):
    return physical_plan(df).count("Exchange hashpartitioning")


@pytest.mark.parametrize(
    "query", [queries.ten_minute_grid, queries.hourly_means, queries.latest_readings]
)
def test_grids_and_hourly_means_use_one_shuffle(spark, sample_dir, query):
    assert count_shuffles(query(spark, sample_dir)) == 1


def test_partial_deduplication_runs_before_shuffle(spark, spark_at_scale, sample_dir):
    for df in (
        queries.latest_readings(spark, sample_dir),
        queries.ten_minute_grid(spark_at_scale, sample_dir),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", physical_plan(df))


def test_blackouts_detect_duplicate_timestamps_without_per_key_aggregation(
    spark, odd_dir
):
    plans = "\n".join(
        executed_plans(spark, lambda: queries.apply_blackouts(spark, odd_dir))
    )
    assert "Keys [1]: [_hash#" not in plans
    assert re.search(r"\[_hash#.* row_number\(\), 2, Partial", plans)


@pytest.mark.parametrize("plan", [interpolated_channels, short_gaps_filled])
def test_extra_channels_add_no_shuffles_sorts_or_windows(spark, sample_dir, plan):
    records = read_table(spark, sample_dir, "station_records")
    narrow_plan, wide_plan = (
        physical_plan(plan(records, channels)) for channels in ([AIR], LINEAR_CHANNELS)
    )
    for operator in ("Exchange", "Sort [", "Window ["):
        assert wide_plan.count(operator) == narrow_plan.count(operator)


def test_upsampling_then_averaging_shuffles_only_periods(spark_at_scale, odd_dir):
    grid = regularize(read_table(spark_at_scale, odd_dir, "station_records"), [AIR])
    slots = upsample_periods(
        grid.drop(AIR), materialize(multiweek_mean(grid, [AIR]), "periods")
    )
    assert (
        count_shuffles(resample_mean(slots, [AIR], keys=BLOCK_KEYS))
        == count_shuffles(grid) + 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    records = slice_dates(
        read_table(spark, sample_dir, "station_records"),
        date(2019, 1, 1),
        date(2019, 7, 1),
    )
    plan = physical_plan(latest_readings(records, [AIR]), "formatted")
    assert (
        "GreaterThanOrEqual(ts,2019-01-01T00:00), LessThan(ts,2019-07-02T00:00)" in plan
    )
    assert (
        f"ReadSchema: struct<seq:bigint,station:string,ts:timestamp_ntz,{AIR}:string>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.daily_station_summary,
        queries.hourly_product,
        queries.ten_minute_product,
        queries.despike_longwave,
        queries.screened_distance,
        queries.two_week_warmth,
        queries.channel_gap_runs,
        queries.two_day_rolling_mean,
        queries.delivery_lateness,
        queries.decode_logger_lines,
        queries.missing_channels_report,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_broadcasts_and_station_wide_slot_windows(
    spark_at_scale, odd_dir, query
):
    plan = "\n".join(
        executed_plans(spark_at_scale, lambda: query(spark_at_scale, odd_dir))
    )
    assert re.search("(station_records|logger_files).parquet", plan)
    assert not re.search("Python|Pandas|CartesianProduct|Broadcast", plan)
    for partition_keys, order_key in re.findall(
        r"windowspecdefinition\(((?:\w+#\w+, )*)(\w+)#\w+ [AD]", plan
    ):
        assert partition_keys
        assert order_key in ("block", "day") or partition_keys.count("#") > 1


@pytest.mark.parametrize("product", ["hourly", "gap-filled", "ten-minute"])
def test_product_shuffles_wide_grid_once(spark, odd_dir, product):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    records, rules, patches = read_tables(
        session, odd_dir, "station_records", "site_rules", "channel_patches"
    )
    builders = {
        "hourly": lambda: hourly_product(records, rules),
        "gap-filled": lambda: hourly_product(records, rules, ProductOptions(fill=True)),
        "ten-minute": lambda: ten_minute_product(records, rules, patches),
    }
    plans = "\n".join(executed_plans(session, builders[product]))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+]: (.*)", plans)
    assert [
        "packed#" in columns
        for columns in shuffle_inputs
        if re.search(f"(packed|{HUMIDITY})#", columns)
    ] == [True]


def test_hourly_product_aggregates_wide_grid_without_sorting(spark, odd_dir):
    plan = physical_plan(
        hourly_product(*read_tables(spark, odd_dir, "station_records", "site_rules")),
        "formatted",
    )
    sort_inputs = re.findall(r"\) Sort\nInput \[\d+]: (.*)", plan)
    assert sort_inputs and not any(
        f"{DIRECTION_CHANNELS[0]}#" in columns for columns in sort_inputs
    )


def test_short_gap_fill_uses_three_window_expressions_and_one_shuffle(
    spark, sample_dir
):
    plan = physical_plan(
        short_gaps_filled(read_table(spark, sample_dir, "station_records"))
    )
    assert (plan.count("windowspecdefinition"), plan.count("Exchange")) == (3, 1)
