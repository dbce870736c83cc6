"""Tests comparing each stream with its batch equivalent under out-of-order rows, restarts and a replayed batch."""

import random
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, count

from stationqc.channels import AIR, SNOW_DISTANCE, LONGWAVE_OUT
from stationqc.functions.times import HOUR
from stationqc.operators.resample import resample
from stationqc.plans.longwave import flag_longwave_readings
from stationqc.plans.readings import latest_readings
from stationqc.sources.tables import (
    LOGGER_FILES_SCHEMA,
    OBSERVATIONS_SCHEMA,
    RECORDS_SCHEMA,
)
from stationqc.sources.versioned import ByTime
from stationqc.streaming.activity import ReportingSessionsStream, StationStatusStream
from stationqc.streaming.appending import IngestStream, RangeAlertStream
from stationqc.streaming.job import read_landing
from stationqc.streaming.revising import (
    HourlyMeansStream,
    LatestReadingsStream,
    LongwaveScreenStream,
    ObservationMatchStream,
)
from tests.building import (
    MONDAY,
    make_arrow_table,
    make_df,
    make_logger_text,
    make_record,
    records,
    rules,
    slot_time,
    tuples,
)
from tests.inspecting import executed_plans, count_rows_per_file

DAILY_PARTITIONING = ByTime(days=1)


@pytest.fixture
def replay(spark, tmp_path):
    """Run a job on each source's batches, replaying the second-to-last to simulate a crash before its commit."""

    def write_batch(sources, batch_id):
        for source_index, (schema, batches) in enumerate(sources):
            (tmp_path / f"input-{source_index}").mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(schema, batches[batch_id]),
                tmp_path / f"input-{source_index}/{batch_id}.parquet",
            )

    def run_job(job_factory, *sources):
        n_batches = len(sources[0][1])
        for batch_id in range(n_batches):
            write_batch(sources, batch_id)
            job = job_factory(spark, str(tmp_path / "job"))
            job.catch_up(
                *(
                    read_landing(spark, f"{tmp_path}/input-{i}", source[0], 1)
                    for i, source in enumerate(sources)
                )
            )
            if batch_id == n_batches - 2:
                for name in (f"{batch_id}", f".{batch_id}.crc"):
                    (tmp_path / "job/checkpoint/commits" / name).unlink()
        return job.result()

    return run_job


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    generated_rows = [
        make_record(
            seq,
            slot_time(rng.randrange(100, 330) + rng.choices([0, 0.5], [9, 1])[0]),
            rng.choice("AB"),
            **{
                AIR: rng.choice([1, 2, 4, "NAN"]),
                SNOW_DISTANCE: rng.choice([seq, "NAN"]),
                LONGWAVE_OUT: rng.choices([300, 310, 330, 1500, None], [9, 9, 1, 1, 1])[
                    0
                ],
            },
        )
        for seq in range(900)
    ]
    rng.shuffle(generated_rows)
    return generated_rows


def split_into_three_batches(schema, rows):
    return schema, [rows[start::3] for start in range(3)]


def test_latest_readings(spark, replay, rows):
    result_df = replay(
        partial(LatestReadingsStream, channels=[AIR], layout=DAILY_PARTITIONING),
        split_into_three_batches(RECORDS_SCHEMA, rows),
    )
    assert tuples(result_df) == tuples(latest_readings(records(spark, rows), [AIR]))


def test_hourly_means(spark, replay, rows):
    result_df = replay(
        partial(HourlyMeansStream, channels=[AIR], layout=DAILY_PARTITIONING),
        split_into_three_batches(RECORDS_SCHEMA, rows),
    )
    aggregations = {"readings": count("*"), AIR: avg(AIR)}
    assert tuples(result_df) == tuples(
        resample(latest_readings(records(spark, rows), [AIR]), aggregations, HOUR)
    )


def test_longwave_flags(spark, replay, rows):
    result_df = replay(
        partial(LongwaveScreenStream, layout=DAILY_PARTITIONING),
        split_into_three_batches(RECORDS_SCHEMA, rows),
    )
    assert tuples(result_df) == tuples(
        flag_longwave_readings(latest_readings(records(spark, rows), [LONGWAVE_OUT]))
    )


def test_late_reading_retracts_flag_in_next_partition(replay):
    batches = [
        [make_record(slot, slot_time(slot), **{LONGWAVE_OUT: 300})]
        for slot in (144, 143)
    ]
    result_df = replay(
        partial(LongwaveScreenStream, layout=DAILY_PARTITIONING),
        (RECORDS_SCHEMA, batches),
    )
    assert tuples(result_df, "ts", "reason") == [(slot_time(143), "step")]


def test_observation_matches(replay, rows):
    rng = random.Random(9)
    sparse_rows = rows[:90]
    observations = [
        (
            n,
            rng.choice("ABC"),
            slot_time(rng.randrange(200, 680) / 2),
            rng.choice([None, 0.5]),
        )
        for n in range(300)
    ]
    expected = []
    for obs_id, station, observed_at, depth in observations:
        if candidates := [
            row
            for row in sparse_rows
            if row["station"] == station
            and observed_at - HOUR <= row["ts"] <= observed_at
        ]:
            latest = max(candidates, key=lambda row: (row["ts"], row["seq"]))
            distance = (
                None if latest[SNOW_DISTANCE] == "NAN" else float(latest[SNOW_DISTANCE])
            )
            expected.append(
                (
                    obs_id,
                    station,
                    observed_at,
                    depth,
                    latest["seq"],
                    latest["ts"],
                    distance,
                )
            )
    observation_source = split_into_three_batches(
        OBSERVATIONS_SCHEMA, [*observations, (999, "A"), *observations[:50]]
    )
    result_df = replay(
        partial(ObservationMatchStream, layout=DAILY_PARTITIONING),
        split_into_three_batches(RECORDS_SCHEMA, sparse_rows),
        observation_source,
    )
    assert tuples(result_df) == expected


def test_reporting_sessions(replay):
    slots = random.Random(10).choices(range(5000), k=500)
    sorted_slots = sorted(slots)
    boundaries = [
        0,
        *(i + 1 for i, (a, b) in enumerate(pairwise(sorted_slots)) if b - a > 13),
        len(sorted_slots),
    ]
    expected = [
        ("A", slot_time(sorted_slots[a]), slot_time(sorted_slots[b - 1]), b - a)
        for a, b in pairwise(boundaries)
    ]
    input_rows = [make_record(seq, slot_time(slot)) for seq, slot in enumerate(slots)]
    assert (
        tuples(
            replay(
                ReportingSessionsStream,
                split_into_three_batches(RECORDS_SCHEMA, input_rows),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "open_job",
    [
        LatestReadingsStream,
        HourlyMeansStream,
        LongwaveScreenStream,
        ObservationMatchStream,
        ReportingSessionsStream,
    ],
)
def test_rows_written_are_proportional_to_batch_size(spark, tmp_path, open_job):
    def make_batch(*slots):
        readings_df = records(
            spark,
            [
                make_record(n, slot_time(n), s, **{LONGWAVE_OUT: 700})
                for n in slots
                for s in "ABCDE"
            ],
        )
        observations_df = readings_df.selectExpr(
            "xxhash64(station, ts) AS obs_id",
            "station",
            "ts AS observed_at",
            "0D AS depth_m",
        )
        return (
            readings_df.unionByName(observations_df, allowMissingColumns=True)
            if open_job is ObservationMatchStream
            else readings_df
        )

    job = open_job(spark, str(tmp_path))
    job.process(make_batch(*range(0, 2000, 20)), 0)
    initial_counts = count_rows_per_file(tmp_path)
    job.process(make_batch(501, 1981), 1)
    assert (
        0
        < sum(count_rows_per_file(tmp_path).values()) - sum(initial_counts.values())
        <= 3 * 10
    )
    assert (
        initial_counts.keys() <= count_rows_per_file(tmp_path).keys()
        and job.result().count() >= 500
    )


def test_station_status(replay):
    batches = [
        [make_record(5, slot_time(1), **{AIR: 1}), make_record(6, slot_time(2), "B")],
        [
            make_record(4, slot_time(1), **{AIR: 2}),
            make_record(7, slot_time(146), **{AIR: "NAN"}),
        ],
        [make_record(9, slot_time(0), **{AIR: 3}), make_record(8, slot_time(1), "C")],
    ]
    assert tuples(replay(StationStatusStream, (RECORDS_SCHEMA, batches))) == [
        ("A", 4, slot_time(146), slot_time(146), slot_time(1), 1, False),
        ("B", 1, slot_time(2), slot_time(2), None, None, False),
        ("C", 1, slot_time(1), slot_time(1), None, None, True),
    ]


def test_range_alerts(spark, replay):
    bounds_df = make_df(
        spark,
        "channel string, valid_above double, valid_below double",
        [(AIR, -55.0, 45.0)],
    )
    blackouts_df = rules(
        spark, ("blackout", "B", AIR), ("blackout", None, AIR, slot_time(9))
    )
    values = [
        (0, "A", -55),
        (0, "A", 45),
        (1, "A", 44),
        (2, "A", "INF"),
        (3, "B", 99),
        (9, "A", 99),
    ]
    input_rows = [
        make_record(seq, slot_time(n), s, **{AIR: x, LONGWAVE_OUT: 1e9})
        for seq, (n, s, x) in enumerate(values)
    ]
    job_factory = partial(RangeAlertStream, dictionary=bounds_df, rules=blackouts_df)
    alerts_df = replay(
        job_factory, split_into_three_batches(RECORDS_SCHEMA, input_rows)
    )
    assert tuples(alerts_df) == [
        (0, AIR, "A", MONDAY, -55, "low"),
        (1, AIR, "A", MONDAY, 45, "high"),
    ]


def test_ingest_handles_corrupt_files_and_schema_drift(replay):
    # Synthetic files: two different schemas, an empty file, and one truncated mid-character.
    ts = datetime(2020, 3, 8, 2, 30)
    payloads = [
        make_logger_text("TIMESTAMP,AirTC_10ft_Avg", f"{ts},1").encode("utf-16"),
        make_logger_text("TIMESTAMP,RECORD,AirTC_10ft_Avg", f"{ts},0,2").encode(
            "utf-16"
        ),
        b"",
        b"\xff\xfe\x3d\xd8\x00",
    ]
    files = [
        (n, "A_T.dat", ts + timedelta(days=n), payload)
        for n, payload in enumerate(payloads)
    ]
    result_df = replay(
        IngestStream, split_into_three_batches(LOGGER_FILES_SCHEMA, files)
    )
    assert tuples(result_df, "file_id", "ts", AIR) == [(0, ts, "1"), (1, ts, "2")]


def test_readings_and_their_hours_are_not_broadcast(spark, tmp_path, rows):
    job = LongwaveScreenStream(spark, str(tmp_path / "job"))

    def process_two_batches():
        for batch_id in range(2):
            pq.write_table(
                make_arrow_table(RECORDS_SCHEMA, rows[batch_id::2]),
                tmp_path / f"{batch_id}.parquet",
            )
            job.process(spark.read.parquet(f"{tmp_path}/{batch_id}.parquet"), batch_id)
        return job.result()

    plans = "\n".join(executed_plans(spark, process_two_batches))
    assert "Join" in plans and "Broadcast" not in plans
