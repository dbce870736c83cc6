import pandas as pd
import pytest

from stationqc.channels import LONGWAVE_OUT
from stationqc.plans.longwave import (
    LongwaveLimits,
    despike,
    flag_longwave_readings,
    screen_longwave,
)
from tests.building import (
    to_time_indexed_pandas,
    column,
    make_df,
    make_grid,
    slot_time,
    tuples,
)

N = None


def test_status_reports_first_failed_check(spark):
    values = [
        300,
        319.9,
        339.9,
        340,
        N,
        340,
        600,
        340,
        340,
        1000,
        340,
        340,
        -1001,
        340,
        340,
        340,
        340,
        340,
        340,
    ]
    expected = "step kept step kept missing step range step kept range step kept range step peak peak peak peak kept"
    assert (
        column(screen_longwave(make_grid(spark, **{LONGWAVE_OUT: values})), "status")
        == expected.split()
    )


def test_limits_are_configurable(spark):
    screened_df = screen_longwave(
        make_grid(spark, **{LONGWAVE_OUT: [650, 700]}),
        LongwaveLimits(magnitude=800, step=60),
    )
    assert column(screened_df, LONGWAVE_OUT) == [N, 700]


def test_baseline_is_two_day_rolling_mean_of_daily_medians(spark):
    baseline = column(
        despike(
            make_grid(spark, **{LONGWAVE_OUT: [100] * 144 + [200] * 144 + [300] * 144})
        ),
        "baseline",
    )
    assert baseline[:287] == [N] * 287
    assert [baseline[287], baseline[288], baseline[431]] == pytest.approx(
        [150, 150.694444, 250]
    )


def test_missing_day_nulls_baseline_for_next_two_days(spark):
    baseline = column(
        despike(
            make_grid(spark, **{LONGWAVE_OUT: [100] * 288 + [N] * 144 + [100] * 432})
        ),
        "baseline",
    )
    assert [slot for slot, value in enumerate(baseline) if value is not None] == [
        287,
        *range(719, 864),
    ]


@pytest.mark.parametrize("min_periods", [1, 100, 288])
def test_baseline_respects_min_periods(spark, min_periods):
    values = [100] * 100 + [200] * 144 + [N] * 144 + [300] * 144 + [400] * 200
    despiked_df = despike(
        make_grid(spark, slot_time(44), **{LONGWAVE_OUT: values}),
        LongwaveLimits(min_periods=min_periods),
    )
    expected = (
        pd.Series(values, dtype=float).rolling(288, min_periods=min_periods).mean()
    )
    assert list(to_time_indexed_pandas(despiked_df)["baseline"]) == pytest.approx(
        list(expected), nan_ok=True
    )


@pytest.mark.parametrize(("outlier", "kept"), [(315, N), (287, 287)])
def test_envelope_masks_only_high_outliers(spark, outlier, kept):
    values = [300, 302] * 216
    values[400] = outlier
    despiked = column(despike(make_grid(spark, **{LONGWAVE_OUT: values})), LONGWAVE_OUT)
    assert despiked == [N] * 287 + values[287:400] + [kept] + values[401:]


def test_ungridded_readings_match_predecessors_by_exact_timestamp(spark):
    values = {
        0: 1500.0,
        0.5: 300.0,
        1.5: 301.0,
        2: 300.0,
        3: 300.0,
        5: 300.0,
        6: 300.0,
        7: N,
    }
    schema = f"station string, ts timestamp_ntz, {LONGWAVE_OUT} double"
    flags_df = flag_longwave_readings(
        make_df(spark, schema, [("A", slot_time(n), x) for n, x in values.items()])
    )
    reasons = {0: "range", 0.5: "step", 2: "step", 3: "peak", 5: "step"}
    assert tuples(flags_df, "ts", "reason") == [
        (slot_time(n), reason) for n, reason in reasons.items()
    ]
