from datetime import date, datetime, timedelta

import pytest

from stationqc.channels import AIR, MissingColumnsError
from stationqc.operators.dedup import deduplicate
from stationqc.operators.grid import (
    regularize,
    reindex,
    slice_dates,
    subgrid,
    profile_timestamps,
    time_extent,
    time_grid,
)
from stationqc.plans.completeness import quality_report
from stationqc.plans.readings import latest_readings
from stationqc.sources.tables import read_table
from tests.building import MONDAY, column, make_record, records, slot_time, tuples


@pytest.fixture
def ragged(spark):
    readings = [(0, 1), (1, 2), (1, 3), (2.5, 9), (4, 5)]
    return records(
        spark,
        [
            make_record(seq, slot_time(slot), **{AIR: x})
            for seq, (slot, x) in enumerate(readings)
        ],
    )


def test_regularize_keeps_last_duplicate_adds_missing_slots_and_drops_off_grid_rows(
    ragged,
):
    grid_df = regularize(ragged, [AIR])
    assert tuples(grid_df, "ts", "observed", AIR) == [
        (slot_time(slot), value is not None, value)
        for slot, value in enumerate([1, 3, None, None, 5])
    ]


def test_deduplication_can_keep_first_record(ragged):
    assert column(regularize(ragged, [AIR], keep="first"), AIR) == [1, 2, None, None, 5]
    assert column(latest_readings(ragged, [AIR], keep="first"), AIR) == [1, 2, 9, 5]
    with pytest.raises(ValueError, match="keep must be"):
        deduplicate(ragged, keep="best")


def test_keeps_last_duplicate_even_if_values_are_null(spark):
    duplicates_df = records(
        spark, [make_record(1, MONDAY, **{AIR: 7}), make_record(2, MONDAY)]
    )
    assert tuples(regularize(duplicates_df, [AIR]), "observed", AIR) == [(True, None)]


def test_quality_report_counts(ragged):
    report_df = quality_report(
        regularize(ragged, [AIR]), profile_timestamps(ragged), [AIR]
    )
    assert tuples(
        report_df, "duplicates", "missing_slots", "off_grid_rows", "longest_gap"
    ) == [(1, 1, 1, 2)]


def test_grid_origin_defaults_to_first_reading(spark):
    df = records(
        spark,
        [
            make_record(seq, slot_time(slot), **{AIR: seq})
            for seq, slot in enumerate([0.3, 1, 2])
        ],
    )
    assert tuples(regularize(df, [AIR]), "ts", AIR) == [
        (slot_time(0.3), 0),
        (slot_time(1.3), None),
    ]
    assert tuples(regularize(df, [AIR], origin=MONDAY), "ts", AIR) == [
        (slot_time(1), 1),
        (slot_time(2), 2),
    ]


def test_regularize_with_custom_step(ragged):
    assert column(regularize(ragged, [AIR], step=timedelta(minutes=20)), AIR) == [
        1,
        None,
        5,
    ]


def test_regularize_raises_when_max_span_is_exceeded(spark):
    df = records(
        spark, [make_record(0, MONDAY), make_record(1, MONDAY.replace(year=2091))]
    )
    with pytest.raises(ValueError, match="such as A"):
        regularize(df, [AIR], max_span=timedelta(days=3650))


def test_error_lists_all_missing_columns(ragged):
    with pytest.raises(MissingColumnsError, match="seq, rh_10ft"):
        regularize(ragged.drop("seq", "rh_10ft"), ["rh_10ft", AIR])


def test_empty_input_returns_empty_grid(spark):
    assert regularize(records(spark, []), [AIR]).count() == 0


def test_regularize_matches_deduplicate_then_reindex_and_is_idempotent(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "station_records")
    grid_df = regularize(raw_df.repartition(5), [AIR])
    expected = tuples(
        reindex(latest_readings(raw_df, [AIR]), time_grid(time_extent(raw_df))),
        "station",
        "ts",
        "slot",
        AIR,
    )
    assert tuples(grid_df, "station", "ts", "slot", AIR) == expected
    rerun_df = regularize(
        grid_df.selectExpr("station", "ts", "slot AS seq", AIR), [AIR]
    )
    assert tuples(rerun_df, "station", "ts", "slot", AIR) == expected


def test_subgrid_matches_grid_of_filtered_records(ragged):
    full_grid_df = regularize(ragged, [AIR])
    aligned_df = ragged.filter("seq BETWEEN 1 AND 3")
    shifted_df = ragged.filter("seq >= 3")
    assert tuples(subgrid(full_grid_df, time_extent(aligned_df))) == tuples(
        regularize(aligned_df, [AIR])
    )
    assert subgrid(full_grid_df, time_extent(shifted_df)).count() == 0


def test_slice_dates_includes_entire_end_date(spark):
    timestamps = [
        datetime(2019, 1, 1) + timedelta(days=day, seconds=second)
        for day in (0, 2)
        for second in (-1, 0)
    ]
    df = records(spark, [make_record(seq, ts) for seq, ts in enumerate(timestamps)])
    assert column(slice_dates(df, date(2019, 1, 1), date(2019, 1, 2)), "seq") == [1, 2]
