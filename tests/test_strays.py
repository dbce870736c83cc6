"""Tests for timestamp outlier detection against a sequential per-station reference implementation."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest

from stationqc.channels import AIR
from stationqc.functions.times import DAY, MICROSECOND, TEN_MINUTES
from stationqc.jobs import product
from stationqc.jobs.quarantine import write_grid_without_outliers
from stationqc.operators.strays import StrayLimits, classify_timestamps
from stationqc.plans.hourly import ProductOptions, hourly_product
from stationqc.sources.sinks import read_by_station
from tests.building import (
    MONDAY,
    column,
    make_record,
    records,
    rules,
    make_series_rows,
    slot_time,
    tuples,
)

OUTLIER_TIMES = [
    (90, datetime(1, 1, 1)),
    (91, datetime(9999, 12, 31)),
    (92, slot_time(-0.3)),
]


def reference_statuses(timestamps, limits):
    sessions = []
    for ts in sorted(set(timestamps)):
        if not sessions or ts - sessions[-1][-1] > limits.max_pause:
            sessions.append([])
        sessions[-1].append(ts)
    max_size = max(map(len, sessions))
    inliers = [
        ts
        for session in sessions
        if len(session) >= limits.min_times or len(session) == max_size
        for ts in session
    ]
    offsets = {ts: (ts - MONDAY) % TEN_MINUTES for ts in inliers}
    modal_offset = min(
        Counter(offsets.values()).items(), key=lambda entry: (-entry[1], entry[0])
    )[0]
    aligned = [ts for ts in inliers if offsets[ts] == modal_offset]
    statuses = (
        "far" if ts not in offsets else "kept" if ts in aligned else "off_beat"
        for ts in timestamps
    )
    return [(status, aligned[0], aligned[-1]) for status in statuses]


def make_records_with_outlier_times(spark):
    return records(
        spark,
        [
            *make_series_rows(**{AIR: range(8)}),
            *(make_record(*outlier, **{AIR: "NAN"}) for outlier in OUTLIER_TIMES),
        ],
    )


def test_statuses_match_reference_implementation(spark_at_scale):
    rng, limits, rows, expected = (
        random.Random(1),
        StrayLimits(timedelta(hours=5), min_times=6),
        [],
        [],
    )
    steps = [
        timedelta(0),
        *[TEN_MINUTES] * 6,
        TEN_MINUTES / 2,
        limits.max_pause,
        limits.max_pause + MICROSECOND,
        DAY,
    ]
    for station in range(60):
        timestamps = [datetime(1969, 12, 31, 12)]
        for _ in range(station):
            timestamps.append(timestamps[-1] + rng.choice(steps))
        rows += [
            make_record(len(rows) + n, ts, "aA"[station % 2] * (station // 2 + 1))
            for n, ts in enumerate(timestamps)
        ]
        expected += reference_statuses(timestamps, limits)
    actual = tuples(
        classify_timestamps(records(spark_at_scale, rows), limits),
        "seq",
        "status",
        "grid_start",
        "grid_end",
    )
    assert [row[1:] for row in actual] == expected and min(
        Counter(row[1] for row in actual).values()
    ) > 100


def test_isolated_session_is_kept_with_full_day_of_distinct_timestamps(spark):
    slots = [
        *range(200),
        *range(10_000, 10_144),
        *range(20_000, 20_143),
        20_000,
        199 + 30 * 144,
    ]
    classified_df = classify_timestamps(
        records(
            spark, [make_record(n, slot_time(slot)) for n, slot in enumerate(slots)]
        )
    )
    assert [status for _, status in tuples(classified_df, "seq", "status")] == [
        "kept"
    ] * 344 + ["far"] * 144 + ["kept"]
    assert classify_timestamps(records(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        StrayLimits(max_pause=timedelta(0))


def test_outliers_are_quarantined_intact_and_excluded_from_grid(
    spark, tmp_path, caplog
):
    records_df = make_records_with_outlier_times(spark)
    write_grid_without_outliers(records_df, str(tmp_path))
    outliers_pdf = pd.read_parquet(tmp_path / "stray_times").sort_values("seq")
    assert (
        set(outliers_pdf.columns) == {*records_df.columns, "status"}
        and "3 records have stray times" in caplog.text
    )
    assert list(zip(outliers_pdf["status"], outliers_pdf[AIR])) == [
        ("far", "NAN"),
        ("far", "NAN"),
        ("off_beat", "NAN"),
    ]
    assert column(read_by_station(spark, str(tmp_path / "grid")), AIR) == list(range(8))


def test_hourly_product_excludes_outliers_only_when_enabled(spark, tmp_path):
    with pytest.raises(ValueError, match="longer than"):
        hourly_product(
            make_records_with_outlier_times(spark),
            rules(spark),
            ProductOptions(max_span=DAY),
        )
    options = ProductOptions(max_span=DAY, strays=StrayLimits())
    assert column(
        hourly_product(make_records_with_outlier_times(spark), rules(spark), options),
        AIR,
    ) == [2.5, 6.5]
    since = datetime(9000, 1, 1)
    hourly_df = product.refresh_hourly_table(
        make_records_with_outlier_times(spark),
        rules(spark),
        str(tmp_path),
        since,
        options,
    )
    assert tuples(hourly_df, AIR, "refreshed") == [(2.5, True), (6.5, True)]
    assert len(pd.read_parquet(tmp_path / "stray_times")) == 3
