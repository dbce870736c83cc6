from datetime import timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from stationqc.channels import AIR, HUMIDITY, WIND_DIRECTION
from stationqc.operators.gaps import (
    fill_gaps,
    fill_gaps_circular,
    fill_gaps_measured_on,
    gap_lengths,
    interpolate,
)
from stationqc.operators.grid import stored_grid
from tests.building import (
    to_time_indexed_pandas,
    column,
    make_series_with_gaps,
    make_grid,
    slot_time,
)

N = None
WEEK = timedelta(weeks=1)


def run_lengths(series):
    runs = [(is_missing, len(list(run))) for is_missing, run in groupby(series.isna())]
    return np.concatenate(
        [
            np.full(length, length if is_missing else np.nan)
            for is_missing, length in runs
        ]
    )


def test_leading_and_trailing_gaps(spark):
    grid_df = make_grid(spark, **{AIR: [N, 1, N, N, 7, N, N], HUMIDITY: [N] * 7})
    filled_df = interpolate(grid_df, [AIR, HUMIDITY])
    gaps_df = gap_lengths(grid_df, [AIR, HUMIDITY])
    assert column(filled_df, AIR) == [N, 1, 3, 5, 7, 7, 7]
    assert column(filled_df, HUMIDITY) == [N] * 7
    assert column(gaps_df, f"{AIR}_gap") == [1, N, 2, 2, N, 2, 2]
    assert column(gaps_df, f"{HUMIDITY}_gap") == [7] * 7


@pytest.mark.parametrize(
    ("given", "filled"),
    [
        ([0, *[N] * 12, 13], list(range(14))),
        ([0, *[N] * 13, 14], [0, *[N] * 13, 14]),
        ([5, *[N] * 12], [5] * 13),
        ([5, *[N] * 13], [5, *[N] * 13]),
    ],
)
def test_gaps_are_never_partially_filled(spark, given, filled):
    assert column(fill_gaps(make_grid(spark, **{AIR: given}), [AIR]), AIR) == filled


def test_interpolation_and_gap_lengths_across_blocks_match_pandas(spark):
    series = make_series_with_gaps(seed=1)
    grid_df = make_grid(spark, series.index[0], **{AIR: series.tolist()})
    np.testing.assert_allclose(
        to_time_indexed_pandas(interpolate(grid_df, [AIR]))[AIR],
        series.interpolate(),
        atol=1e-9,
    )
    np.testing.assert_array_equal(
        to_time_indexed_pandas(gap_lengths(grid_df, [AIR]))[f"{AIR}_gap"],
        run_lengths(series),
    )


@pytest.mark.parametrize("max_gap", [0, 12, 432, 5000])
def test_filling_with_max_gap_across_blocks_matches_pandas(spark, max_gap):
    series = make_series_with_gaps(seed=2)
    filled_df = fill_gaps(
        make_grid(spark, series.index[0], **{AIR: series.tolist()}), [AIR], max_gap
    )
    expected = series.interpolate().mask(run_lengths(series) > max_gap)
    np.testing.assert_allclose(
        to_time_indexed_pandas(filled_df)[AIR], expected, atol=1e-9
    )


def test_fills_many_channels_independently_across_block_boundary(spark):
    rng = np.random.default_rng(3)
    channels = [f"c{i}" for i in range(66)]
    input_pdf = pd.DataFrame(rng.normal(size=(40, 66)), columns=channels).mask(
        rng.random((40, 66)) < np.linspace(0, 1, 66)
    )
    df = spark.createDataFrame(
        input_pdf.assign(
            station="A", seq=0, ts=[str(slot_time(n - 20)) for n in range(40)]
        )
    )
    df = df.withColumn("ts", df["ts"].cast("timestamp_ntz"))
    grid_df = stored_grid(
        df.union(df.withColumns({"station": lit("B"), "ts": col("ts") + WEEK})),
        channels,
    )
    assert grid_df.select("station", "block").distinct().count() == 3
    filled_pdf = (
        fill_gaps(grid_df, channels, max_gap=3)
        .toPandas()
        .sort_values(["station", "ts"])[channels]
    )
    expected = input_pdf.interpolate().mask(input_pdf.apply(run_lengths) > 3)
    np.testing.assert_allclose(filled_pdf, pd.concat([expected] * 2), atol=1e-9)


def test_gaps_measured_on_another_channel(spark):
    grid_df = make_grid(
        spark, **{AIR: [0, N, N, N, N, N, N, 7], HUMIDITY: [1, 1, 1, N, 1, N, N, 1]}
    )
    filled_df = fill_gaps_measured_on(grid_df, AIR, HUMIDITY, max_gap=1)
    assert column(filled_df, AIR) == [0, 1, 2, 3, 4, N, N, 7]


def test_circular_interpolation_wraps_at_north(spark):
    grid_df = make_grid(spark, **{WIND_DIRECTION: [N, 350, N, 10, 270]})
    filled_df = fill_gaps_circular(grid_df, [WIND_DIRECTION])
    assert column(filled_df, WIND_DIRECTION) == pytest.approx(
        [N, -10, 0, 10, -90], abs=1e-9
    )
