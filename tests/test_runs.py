"""Compare the block-wise run (gaps-and-islands) operators with a single pass over each full series."""

import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from stationqc.channels import AIR
from stationqc.functions.times import HOUR, TEN_MINUTES
from stationqc.operators.runs import (
    day_runs,
    merge_spans,
    null_runs,
    slot_runs,
    state_runs,
)
from tests.building import make_df, make_series_with_gaps, make_grid, slot_time, tuples


def test_slot_runs_group_consecutive_slots(spark):
    series = make_series_with_gaps(seed=7)
    missing_df = make_grid(spark, series.index[0], **{AIR: series.tolist()}).filter(
        isnull(AIR)
    )
    gaps = [
        list(run) for is_gap, run in groupby(series.index, series.isna().get) if is_gap
    ]
    assert tuples(slot_runs(missing_df, ["station"])) == [
        ("A", gap[0], gap[-1], len(gap)) for gap in gaps
    ]


def test_null_runs_support_more_channels_than_fit_in_one_bitmask(spark):
    series = make_series_with_gaps(seed=8, slots=4500)
    channels = [f"copy_{n:02}" for n in range(70)]
    slots = make_grid(spark, series.index[0], **{AIR: series.tolist()}).withColumns(
        dict.fromkeys(channels, col(AIR))
    )
    gaps = [
        list(run) for is_gap, run in groupby(series.index, series.isna().get) if is_gap
    ]
    assert tuples(null_runs(slots, channels)) == [
        ("A", channel, gap[0], gap[-1], gap is gaps[0], gap is gaps[-1], len(gap))
        for channel in channels
        for gap in gaps
    ]


def test_day_runs_group_consecutive_days(spark):
    days = [("A", date(2000, 1, 1) + timedelta(n)) for n in range(5000) if n != 9]
    runs = day_runs(make_df(spark, "station string, day date", days), ["station"])
    assert tuples(runs, "first_day", "n_days") == [
        (date(2000, 1, 1), 9),
        (date(2000, 1, 11), 4990),
    ]


@pytest.mark.parametrize("max_gap", [0, 1, 9])
def test_merge_spans_matches_sequential_merge(spark, max_gap):
    rng = random.Random(max_gap)
    spans = sorted(
        (first, first + rng.choice([0, 0, 1, 2, 40]))
        for first in rng.choices(range(4000), k=300)
    )
    expected = []
    for first, last in spans:
        if expected and first <= expected[-1][1] + max_gap:
            expected[-1] = (
                expected[-1][0],
                max(last, expected[-1][1]),
                expected[-1][2] + 1,
            )
        else:
            expected.append((first, last, 1))
    schema = "station string, first_ts timestamp_ntz, last_ts timestamp_ntz, n bigint"
    spans_df = make_df(
        spark,
        schema,
        [("A", slot_time(first), slot_time(last), 1) for first, last in spans],
    )
    merged_df = merge_spans(
        spans_df, ["station"], max_gap * TEN_MINUTES, {"n": F.sum}, block=2 * HOUR
    )
    assert tuples(merged_df) == [
        ("A", slot_time(first), slot_time(last), n) for first, last, n in expected
    ]


def test_state_runs_group_consecutive_equal_states(spark):
    rng = random.Random(3)
    rows = [
        (station, slot_time(n / 3), rng.random() < 0.7, 1)
        for station in "AB"
        for n in sorted(rng.sample(range(3000), 600))
    ]
    runs = [list(run) for _, run in groupby(rows, lambda row: (row[0], row[2]))]
    last_ts_by_station = {row[0]: row[1] for row in rows}
    readings = make_df(
        spark, "station string, ts timestamp_ntz, low boolean, n bigint", rows
    )
    assert tuples(state_runs(readings, "low", {"n": F.sum}, block=HOUR)) == [
        (
            run[0][0],
            run[0][1],
            run[-1][1],
            run[0][2],
            len(run),
            run[-1][1] == last_ts_by_station[run[0][0]],
        )
        for run in runs
    ]
