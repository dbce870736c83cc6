from pathlib import Path

from stationqc.operators.rules import (
    apply_patches,
    apply_blackouts,
    filter_to_despike_period,
    mask_implausible,
    with_warmth_rule,
)
from stationqc.sources.tables import read_rules
from tests.building import column, make_df, rules, slot_time, tuples

N = None


def readings(spark):
    rows = [
        (station, slot_time(n), float(n), None if n else 5.0)
        for station in "AB"
        for n in range(3)
    ]
    return make_df(spark, "station string, ts timestamp_ntz, x double, y double", rows)


def test_blackouts_are_start_inclusive_and_end_exclusive(spark):
    bounded_rule = ("blackout", "A", "x", slot_time(1), slot_time(2))
    other_rules = [
        ("blackout", N, "y"),
        ("blackout", "B", N),
        ("blackout", "B", "X"),
        ("despike", "B", "x"),
    ]
    masked_df = apply_blackouts(
        readings(spark),
        rules(spark, bounded_rule, bounded_rule, *other_rules),
        ["x", "y"],
    )
    assert [row[2:] for row in tuples(masked_df)] == [
        (0, N, 1),
        (N, N, 1),
        (2, N, 0),
        (0, N, 1),
        (1, N, 0),
        (2, N, 0),
    ]


def test_blackouts_mask_nothing_without_rules(spark):
    assert (
        column(apply_blackouts(readings(spark), rules(spark), ["x", "y"]), "masked")
        == [0] * 6
    )


def test_uses_latest_despike_rule_per_station(spark):
    rules_df = rules(
        spark, ("despike", "A"), ("despike", "A", N, slot_time(1)), ("despike", N)
    )
    assert tuples(
        filter_to_despike_period(readings(spark), rules_df), "station", "x"
    ) == [("A", 1), ("A", 2)]


def test_station_warmth_rule_overrides_newer_global_rule(spark):
    stations = readings(spark).select("station").distinct()
    station_rule = ("warm_air", "A")
    global_rule = ("warm_infrared", N, N, N, N, 10.0)
    assert tuples(
        with_warmth_rule(stations, rules(spark, station_rule, global_rule))
    ) == [
        ("A", "warm_air", N),
        ("B", "warm_infrared", 10),
    ]
    assert tuples(
        with_warmth_rule(stations, rules(spark, station_rule)), "station"
    ) == [("A",)]


def test_bounds_are_exclusive_and_unlisted_channels_are_unbounded(spark):
    bounds_df = make_df(
        spark,
        "channel string, valid_above double, valid_below double",
        [("x", 0.0, 2.0)],
    )
    masked_df = mask_implausible(
        readings(spark).filter("station = 'A'"), bounds_df, ["x", "y"]
    )
    assert [row[2:] for row in tuples(masked_df)] == [(N, 5, 1), (1, N, 0), (N, N, 1)]


def test_applies_latest_patch_even_when_null(spark):
    patch_rows = [
        (1, "x", 0, 7.0),
        (2, "x", 0, N),
        (3, "y", 1, 8.0),
        (4, "z", 2, 9.0),
        (5, "x", 2.5, 9.0),
    ]
    patches = make_df(
        spark,
        "patch_id bigint, station string, channel string, ts timestamp_ntz, patch_value double",
        [
            (patch_id, "A", channel, slot_time(slot), value)
            for patch_id, channel, slot, value in patch_rows
        ],
    )
    patched_df = apply_patches(
        readings(spark).filter("station = 'A'"), patches, ["x", "y"]
    )
    assert [row[2:] for row in tuples(patched_df)] == [(N, 5, 1), (1, 8, 1), (2, N, 0)]


def test_reads_example_rules_csv(spark):
    rules_df = read_rules(
        spark, str(Path(__file__).parents[1] / "examples" / "site_rules.csv")
    )
    assert [
        str(rule.end_ts) for rule in rules_df.collect() if rule.kind == "despike"
    ] == ["2019-07-02 00:00:00"]
