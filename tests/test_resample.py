from datetime import date, datetime

import numpy as np
import pytest

from stationqc.channels import AIR
from stationqc.operators import resample
from stationqc.operators.blocks import BLOCK_KEYS
from tests.building import (
    to_time_indexed_pandas,
    make_series_with_gaps,
    make_grid,
    tuples,
)


@pytest.fixture(scope="module")
def series():
    return make_series_with_gaps(seed=5, start=datetime(2020, 2, 19, 7, 23))


@pytest.fixture(scope="module")
def slots(spark, series):
    return make_grid(spark, series.index[0], **{AIR: series.tolist()})


@pytest.mark.parametrize("keys", [resample.STATION, BLOCK_KEYS])
def test_hourly_means_match_pandas(series, slots, keys):
    actual = to_time_indexed_pandas(resample.resample_mean(slots, [AIR], keys=keys))
    expected = series.resample("h").mean()
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(actual[AIR], expected, atol=1e-9)


def test_daily_median_and_stddev_match_pandas(series, slots):
    actual = to_time_indexed_pandas(resample.resample_median_std(slots, AIR))
    expected = series.resample("D").agg(["count", "median", "std"])
    np.testing.assert_allclose(
        actual[["valid_slots", "median", "std"]], expected, atol=1e-9
    )


def test_weekly_median_splits_at_water_year_boundary(spark):
    weekly_df = resample.weekly_median(
        make_grid(
            spark, datetime(2019, 9, 29), **{AIR: [1] * 144 + [2] * 144 + [3, 4]}
        ),
        AIR,
    )
    assert tuples(weekly_df, "water_year", "week_end", "median") == [
        (2019, date(2019, 9, 29), 1),
        (2019, date(2019, 10, 6), 2),
        (2020, date(2019, 10, 6), 3.5),
    ]


@pytest.mark.parametrize(
    "start", [datetime(2024, 1, 3), datetime(2024, 1, 7), datetime(2024, 1, 7, 9, 10)]
)
def test_two_week_resampling_and_upsampling_match_pandas(spark, start):
    series = make_series_with_gaps(seed=6, start=start)
    slots = make_grid(spark, start, **{AIR: series.tolist()})
    periods = resample.multiweek_mean(slots, [AIR])
    expected = series.resample("2W").mean()
    assert tuples(periods, "period_end") == [(day,) for day in expected.index.date]
    expected_upsampled = expected.reindex(series.index, method="bfill").where(
        series.index >= expected.index[0]
    )
    np.testing.assert_allclose(
        to_time_indexed_pandas(resample.upsample_periods(slots.drop(AIR), periods))[
            AIR
        ],
        expected_upsampled,
        atol=1e-9,
    )
