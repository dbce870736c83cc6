"""Tests for shuffle volume when deduplicating readings, using synthetic records with few duplicates."""

import re
from datetime import datetime
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from stationqc.channels import AIR, CHANNELS
from stationqc.jobs.reading_store import ReadingStore
from stationqc.operators.columns import cast_to_numeric
from stationqc.operators.joins import BROADCAST_ROWS_SETTING
from stationqc.operators.sifting import (
    build_duplicate_filter,
    split_duplicate_candidates,
)
from stationqc.plans import climate, readings
from stationqc.sources.scratch import materialize
from stationqc.streaming.revising import HourlyMeansStream
from tests.building import (
    MONDAY,
    make_df,
    logger_files,
    make_logger_text,
    make_record,
    records,
    rules,
    tuples,
)
from tests.inspecting import physical_plan, measure_shuffle_bytes

TIMES, REPEATS = 10_000, 100
BOUNDS_SCHEMA = "channel string, valid_above double, valid_below double"


def run_noop_write(df):
    df.write.format("noop").mode("overwrite").save()


def measure_single_shuffle_bytes(df):
    return measure_shuffle_bytes(
        df.sparkSession, lambda: run_noop_write(df.repartition(8, "ts"))
    )


@pytest.fixture(scope="module")
def wide(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ts_expr = f"TIMESTAMP_NTZ '{MONDAY}' + INTERVAL 1 SECOND * (id % {TIMES}) AS ts"
    channel_exprs = (f"string(hash(id, '{name}') / 7) AS {name}" for name in CHANNELS)
    df = session.range(TIMES + REPEATS, numPartitions=2).selectExpr(
        "id AS seq", "'A' AS station", ts_expr, *channel_exprs
    )
    return materialize(df, "test")


@pytest.mark.parametrize("bitmap_rows", [0, 1000])
def test_duplicate_filter_has_no_false_negatives_at_any_bitmap_size(spark, bitmap_rows):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, str(bitmap_rows))
    df = session.range(3000).select("id", nullif(col("id") % 2500, lit(7)).alias("key"))
    unique_rows, candidate_rows = map(
        tuples, split_duplicate_candidates(df, build_duplicate_filter(df, ["key"]))
    )
    assert unique_rows and all(500 <= row_id < 2500 for row_id, _ in unique_rows)
    assert sorted(unique_rows + candidate_rows) == tuples(df)


def test_duplicate_filter_has_few_false_positives_with_dense_bitmap(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "300")
    df = session.range(60_000).selectExpr("id % 50000 AS key")
    _, candidates_df = split_duplicate_candidates(
        df, build_duplicate_filter(df, ["key"])
    )
    n_duplicates, n_false_positives = candidates_df.selectExpr(
        "count_if(key < 10000)", "count_if(key >= 10000)"
    ).first()
    assert n_duplicates == 20_000 and n_false_positives < 0.015 * 40_000


def test_upsert_merge_and_read_shuffle_channels_once(wide, tmp_path):
    store = ReadingStore(wide.sparkSession, str(tmp_path))
    files_df = logger_files(
        wide.sparkSession,
        (1, "A_T.dat", make_logger_text("TIMESTAMP,RH_10ft", f"{MONDAY},1")),
    )

    def upsert_merge_and_read():
        store.upsert(wide)
        run_noop_write(store.with_actions(store.merge_files(files_df)))

    assert measure_shuffle_bytes(
        wide.sparkSession, upsert_merge_and_read
    ) < 1.6 * measure_single_shuffle_bytes(cast_to_numeric(wide, CHANNELS))
    assert store.readings().count() == TIMES


def test_replayed_batch_shuffles_only_keys(wide, tmp_path):
    store = ReadingStore(wide.sparkSession, str(tmp_path))
    version = store.upsert(wide)
    assert (
        measure_shuffle_bytes(wide.sparkSession, lambda: store.upsert(wide))
        < measure_single_shuffle_bytes(wide) / 4
    )
    assert store.table.current().number == version


def test_conflict_detection_does_not_shuffle_unique_rows(wide):
    shuffle_bytes = measure_shuffle_bytes(
        wide.sparkSession,
        lambda: run_noop_write(readings.duplicate_conflicts(wide, CHANNELS)),
    )
    assert shuffle_bytes < measure_single_shuffle_bytes(wide) / 4
    assert readings.duplicate_conflicts(wide, CHANNELS).count() == REPEATS * len(
        CHANNELS
    )


def test_diurnal_climatology_aggregates_across_years_without_grouping_by_date(spark):
    timestamps = [
        datetime(year, 1, day, 5, minute)
        for year in (2019, 2020)
        for day in (1, 31)
        for minute in (0, 10)
    ][1:]
    values = [1e6 + i * i for i in range(len(timestamps))]
    rows = [make_record(i, ts, **{AIR: values[i]}) for i, ts in enumerate(timestamps)]
    rows.append(make_record(9, datetime(2019, 2, 1), **{AIR: 3}))
    climatology_df = climate.diurnal_climatology(
        records(spark, rows), make_df(spark, BOUNDS_SCHEMA), [AIR]
    )
    assert not re.search(r"keys=\[[^]]*\bday#", physical_plan(climatology_df))
    assert tuples(climatology_df) == [
        (
            "A",
            AIR,
            1,
            5,
            7,
            4,
            pytest.approx(mean(values), abs=1e-9),
            pytest.approx(stdev(values), abs=1e-9),
        ),
        ("A", AIR, 2, 0, 1, 1, 3, None),
    ]


def test_hourly_means_update_without_shuffling_stored_readings(wide, tmp_path):
    job = HourlyMeansStream(wide.sparkSession, str(tmp_path), CHANNELS)
    job.process(wide.filter("seq % 100 > 0"), 0)
    shuffle_bytes = measure_shuffle_bytes(
        wide.sparkSession, lambda: job.process(wide.filter("seq % 100 = 0"), 1)
    )
    assert (
        shuffle_bytes
        < measure_single_shuffle_bytes(cast_to_numeric(wide, CHANNELS)) / 2
    )
    assert job.result().agg(F.sum("readings")).first()[0] == TIMES


@pytest.mark.parametrize(("keep", "least_seq"), [("first", 0), ("last", REPEATS)])
def test_latest_readings_shuffle_only_keys_and_duplicates(wide, keep, least_seq):
    shuffle_bytes = measure_shuffle_bytes(
        wide.sparkSession,
        lambda: run_noop_write(readings.latest_readings(wide, keep=keep)),
    )
    assert shuffle_bytes < measure_single_shuffle_bytes(wide) / 4
    assert tuples(readings.latest_readings(wide, keep=keep), "seq") == [
        (least_seq + n,) for n in range(TIMES)
    ]


def test_range_checks_shuffle_only_keys_and_duplicates(wide):
    bounds_df = make_df(wide.sparkSession, BOUNDS_SCHEMA, [(AIR, 1e10, None)])
    shuffle_bytes = measure_shuffle_bytes(
        wide.sparkSession,
        lambda: run_noop_write(readings.range_checked_readings(wide, bounds_df)),
    )
    assert shuffle_bytes < measure_single_shuffle_bytes(wide) / 4
    assert (
        tuples(readings.range_checked_readings(wide, bounds_df, [AIR]), AIR, "masked")
        == [(None, 1)] * TIMES
    )


def test_range_checks_cast_duplicates_to_numeric_before_shuffle(wide):
    duplicated_df = wide.union(wide)
    bounds_df = make_df(wide.sparkSession, BOUNDS_SCHEMA)
    shuffle_bytes = measure_shuffle_bytes(
        wide.sparkSession,
        lambda: run_noop_write(
            readings.range_checked_readings(duplicated_df, bounds_df)
        ),
    )
    assert shuffle_bytes < 1.2 * measure_single_shuffle_bytes(
        cast_to_numeric(duplicated_df, CHANNELS)
    )


def test_blackouts_sort_and_shuffle_only_duplicates(wide):
    blackouts_df = rules(wide.sparkSession, ("blackout", "A", AIR))
    shuffle_bytes = measure_shuffle_bytes(
        wide.sparkSession,
        lambda: run_noop_write(
            readings.blacked_out_readings(wide, blackouts_df, CHANNELS)
        ),
    )
    assert shuffle_bytes < measure_single_shuffle_bytes(wide) / 4
    assert (
        tuples(readings.blacked_out_readings(wide, blackouts_df, [AIR]), AIR, "masked")
        == [(None, 1)] * TIMES
    )
