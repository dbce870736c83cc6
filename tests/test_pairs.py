import math
import random
from itertools import combinations

from stationqc.functions.times import TEN_MINUTES
from stationqc.operators.pairs import nearby_pairs, paired_values, same_site_pairs
from tests.building import make_df, slot_time, tuples


def test_same_site_pairs_exclude_null_sites(spark):
    stations_df = make_df(
        spark, "station string, site string", zip("ABCDE", ["X", "X", "Y", None, None])
    )
    assert tuples(same_site_pairs(stations_df)) == [("A", "B"), ("B", "A")]


def test_nearby_pairs_match_brute_force(spark):
    rng = random.Random(12)
    locations = [
        (f"S{n:03}", float(rng.randint(-20, 20)), float(rng.randint(-20, 20)))
        for n in range(150)
    ]
    stations_df = make_df(
        spark,
        "station string, easting_m double, northing_m double",
        [*locations, ("roaming", 0.0)],
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(locations, 2)
        if math.dist(a[1:], b[1:]) <= 5
    ]
    assert tuples(nearby_pairs(stations_df, 5.0)) == expected


def test_paired_values_joins_given_pairs_on_exact_timestamp(spark):
    rng = random.Random(13)
    offsets = {"A": 0, "B": 0, "C": 0, "shifted": 0.3}
    series = {
        s: {slot_time(n + d): rng.random() for n in rng.sample(range(400), 250)}
        for s, d in offsets.items()
    }
    pairs = [("A", "B"), ("C", "A"), ("A", "shifted"), ("A", "unknown")]
    rows = [
        (station, ts, x)
        for station, values in series.items()
        for ts, x in values.items()
    ]
    readings_df = make_df(spark, "station string, ts timestamp_ntz, x double", rows)
    result_df = paired_values(
        readings_df,
        readings_df,
        make_df(spark, "station string, partner string", pairs),
        "x",
        TEN_MINUTES,
    )
    expected = [
        (a, b, series[a][ts], series[b][ts])
        for a, b in pairs[:2]
        for ts in series[a]
        if ts in series[b]
    ]
    assert tuples(result_df) == sorted(expected)
