import numpy as np
import pytest

from stationqc.channels import AIR, SNOW_DISTANCE, SNOW_DISTANCE_STD, LONGWAVE_OUT
from stationqc.operators import windows
from tests.building import (
    to_time_indexed_pandas,
    column,
    make_series_with_gaps,
    make_grid,
)

N = None


def test_mask_steps_also_masks_first_slot_and_slots_after_gaps_and_spikes(spark):
    grid_df = make_grid(
        spark, **{LONGWAVE_OUT: [300, 305, 400, 306, 307, N, 308, 309, 329]}
    )
    assert column(windows.mask_steps(grid_df, LONGWAVE_OUT, 20), LONGWAVE_OUT) == [
        N,
        305,
        N,
        N,
        307,
        N,
        N,
        309,
        N,
    ]


@pytest.mark.parametrize(("peak", "masked"), [(6, [6, 7, 8, 9, 10, 11]), (1, [5, 6])])
def test_peak_masks_following_slots_once_window_is_full(spark, peak, masked):
    grid_df = make_grid(
        spark, **{LONGWAVE_OUT: [-1500 if slot == peak else 300 for slot in range(14)]}
    )
    values = column(windows.mask_after_peak(grid_df, LONGWAVE_OUT), LONGWAVE_OUT)
    assert [slot for slot, value in enumerate(values) if value is None] == masked


def test_row_masks_treat_null_as_failed(spark):
    grid_df = make_grid(
        spark,
        **{
            SNOW_DISTANCE: [2, 0.001, N],
            SNOW_DISTANCE_STD: [0.04, 0.01, N],
            AIR: [1, 2, 3],
        }
    )
    assert column(
        windows.mask_noisy(grid_df, SNOW_DISTANCE_STD, [SNOW_DISTANCE_STD, AIR]), AIR
    ) == [N, 2, N]
    assert column(
        windows.mask_near_zero(grid_df, SNOW_DISTANCE, [SNOW_DISTANCE, AIR]), AIR
    ) == [1, N, N]


def test_differences_across_blocks_match_pandas(spark):
    series = make_series_with_gaps(seed=3).fillna(0.5)
    diff_df = windows.difference(
        make_grid(spark, series.index[0], **{AIR: series.tolist()}), AIR
    )
    np.testing.assert_array_equal(
        to_time_indexed_pandas(diff_df)["difference"], series.diff()
    )


@pytest.mark.parametrize(
    ("slots", "min_periods"), [(288, 1), (7, None), (1, None), (3000, 100)]
)
def test_rolling_means_across_blocks_match_pandas(spark, slots, min_periods):
    series = make_series_with_gaps(seed=4)
    grid_df = make_grid(spark, series.index[0], **{AIR: series.tolist()})
    means_pdf = to_time_indexed_pandas(
        windows.rolling_mean(grid_df, AIR, slots, min_periods)
    )
    np.testing.assert_allclose(
        means_pdf["rolling_mean"], series.rolling(slots, min_periods).mean(), atol=1e-9
    )
    np.testing.assert_array_equal(
        means_pdf["valid_slots"], series.rolling(slots, 0).count()
    )


def test_extreme_value_does_not_cause_precision_loss_in_later_means(spark):
    means_df = windows.rolling_mean(
        make_grid(spark, **{AIR: [1e300, 1, 2, 3]}), AIR, slots=2
    )
    assert column(means_df, "rolling_mean") == [N, 5e299, 1.5, 2.5]
