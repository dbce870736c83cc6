from datetime import date, datetime

import pytest

from stationqc.channels import (
    AIR,
    SNOW_DISTANCE,
    SNOW_DISTANCE_STD,
    INFRARED,
    MissingColumnsError,
)
from stationqc.plans import snow
from tests.building import MONDAY, column, make_grid, rules, tuples

N = None
SLOTS_PER_WEEK = 1008


def make_snow_grid(spark, distances, start=MONDAY, **channels):
    constant_values = {AIR: 0, INFRARED: -5, SNOW_DISTANCE_STD: 0.01}
    defaults = {
        name: [value] * len(distances) for name, value in constant_values.items()
    }
    return make_grid(spark, start, **{SNOW_DISTANCE: distances, **defaults, **channels})


def test_distance_correction_interpolates_factor_instead_of_temperature(spark):
    corrected_df = snow.correct_distance(
        make_snow_grid(spark, [2, 2, 2, N, 2], **{AIR: [N, 0, -7999, 819.45, N]})
    )
    assert column(corrected_df, "distance_m") == pytest.approx([N, 2, 3, N, 4])


def test_screening_uses_exclusive_thresholds_and_nulls_temperature_of_rejected_rows(
    spark,
):
    stddevs = [0.01, 0.01, 0.01, 0.04, N, 0.01, 0.01, 0.01]
    slots = make_snow_grid(
        spark, [0.15, 0, 0.1, 0.1, 0.1, 0.001, N, 0.1], **{SNOW_DISTANCE_STD: stddevs}
    )
    screened_df = snow.screen_distance(slots)
    assert (
        column(screened_df, "status")
        == "step step kept noisy noisy near_zero missing step".split()
    )
    assert column(screened_df, INFRARED) == [N, N, -5, N, N, N, N, N]


def test_ground_level_uses_earliest_week_with_maximum_distance(spark):
    distances = [N] * SLOTS_PER_WEEK + [3.0] * 2 * SLOTS_PER_WEEK + [2.0] * 5
    ground_df = snow.ground_level(
        snow.screen_distance(make_snow_grid(spark, distances))
    )
    assert tuples(ground_df) == [("A", 2019, 3, 3.0, date(2019, 1, 20))]


@pytest.mark.parametrize(
    ("distances", "depths"),
    [
        (
            [3.0] * SLOTS_PER_WEEK + [2.5] * SLOTS_PER_WEEK,
            [N] * (SLOTS_PER_WEEK + 1) + [0.5] * (SLOTS_PER_WEEK - 1),
        ),
        (
            [2.5] * SLOTS_PER_WEEK + [3.0] * SLOTS_PER_WEEK,
            [N] + [0.5] * (2 * SLOTS_PER_WEEK - 1),
        ),
    ],
    ids=["snow_after_bare_ground", "bare_ground_is_bridged"],
)
def test_filtered_snow_depth(spark, distances, depths):
    assert (
        column(
            snow.snow_depth(make_snow_grid(spark, distances), rules(spark)),
            "snow_depth_filtered",
        )
        == depths
    )


def test_fills_gaps_up_to_three_days(spark):
    # The step check also rejects the first slot after a gap, extending each gap by one slot.
    distances = (
        [3.0] * SLOTS_PER_WEEK
        + [2.5] * 9
        + [N] * 431
        + [2.5] * 9
        + [N] * 432
        + [2.5] * 9
    )
    depths = snow.unfiltered_depth(
        snow.materialize_screened_distance(make_snow_grid(spark, distances))
    )
    assert set(tuples(depths.filter("gap_slots > 1"), "gap_slots", "snow_depth")) == {
        (432, 0.5),
        (433, N),
    }


@pytest.mark.parametrize(
    ("kind", "threshold", "warm"),
    [
        ("warm_air", 13.0, False),
        ("warm_air", 12.9, True),
        ("warm_infrared", 10.0, False),
    ],
)
def test_warm_flag_requires_mean_above_threshold_and_starts_on_first_sunday(
    spark, kind, threshold, warm
):
    slots = make_snow_grid(
        spark,
        [3.0] * 300,
        datetime(2019, 1, 5),
        **{AIR: [13] * 300, INFRARED: [10] * 300},
    )
    screened_df = snow.materialize_screened_distance(slots)
    flags = snow.flag_snow_free(
        screened_df,
        snow.two_week_mean_temperature(
            screened_df, rules(spark, (kind, "A", N, N, N, threshold))
        ),
    )
    assert column(flags, "warm") == [False] * 144 + [warm] * 156


def test_snow_depth_raises_error_listing_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match=f"{SNOW_DISTANCE_STD}, {INFRARED}"):
        snow.snow_depth(
            make_snow_grid(spark, [3.0]).drop(SNOW_DISTANCE_STD, INFRARED), rules(spark)
        )
