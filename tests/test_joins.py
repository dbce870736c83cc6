import random

import pytest

from stationqc.functions.times import HOUR
from stationqc.operators.joins import asof_join, attach_columns, join_summary, overlay
from tests.building import column, make_df, slot_time, tuples
from tests.inspecting import physical_plan

SERIES_SCHEMA = "station string, ts timestamp_ntz, x double"


def test_overlay_overwrites_values_even_with_null(spark):
    base_df = make_df(
        spark, SERIES_SCHEMA, [("A", slot_time(n), n + 1.0) for n in range(3)]
    )
    updates_df = make_df(
        spark,
        SERIES_SCHEMA,
        [("A", slot_time(1), None), ("A", slot_time(2), 9.0), ("B", slot_time(0), 9.0)],
    )
    assert column(overlay(base_df, updates_df, "x"), "x") == [1, None, 9]
    assert column(attach_columns(base_df.drop("x"), updates_df, ["x"]), "x") == [
        None,
        None,
        9,
    ]


@pytest.mark.parametrize(
    ("session", "broadcast"), [("spark", True), ("spark_at_scale", False)]
)
def test_summary_is_broadcast_only_if_small(request, session, broadcast):
    df = make_df(
        request.getfixturevalue(session),
        SERIES_SCHEMA,
        [("AAAB"[n % 4], slot_time(n), 1.0) for n in range(40)],
    )
    joined_df = join_summary(df, df.groupBy("station").count())
    assert ("Broadcast" in physical_plan(joined_df)) == broadcast
    assert column(joined_df, "count") == [30] * 30 + [10] * 10


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(2)
    readings = [
        (station, slot_time(n), float(n))
        for station in "AB"
        for n in rng.sample(range(400), 40)
    ]
    events = [
        (i, rng.choice("ABC"), slot_time(rng.randrange(800) / 2)) for i in range(500)
    ]
    expected = []
    for event_id, station, event_ts in events:
        candidates = [
            (ts, x)
            for s, ts, x in readings
            if s == station and event_ts - HOUR <= ts <= event_ts
        ]
        expected.append(
            (event_id, station, event_ts, *max(candidates, default=(None, None)))
        )
    events = make_df(spark, "id bigint, station string, seen timestamp_ntz", events)
    assert (
        tuples(asof_join(events, make_df(spark, SERIES_SCHEMA, readings), "seen", HOUR))
        == expected
    )
