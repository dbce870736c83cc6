"""Check profiling sketches and day sampling against exact counts."""

from datetime import timedelta

import numpy as np
import pytest

from stationqc import queries
from stationqc.channels import AIR, HUMIDITY
from stationqc.plans.profiling import channel_quantiles, frequent_values, sample_days
from stationqc.statements import load_statements
from tests.building import MONDAY, make_record, records, make_series_rows, tuples
from tests.comparing import run_sql


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def network(request):
    data_dir = request.getfixturevalue(request.param)
    statement = f"SELECT station, ts, channel, value FROM ({load_statements()['record_cells']}) WHERE is_met"
    return data_dir, run_sql(statement, data_dir).to_pandas().dropna()


def test_profiling_normalizes_numeric_strings_and_omits_all_null_channels(spark):
    df = records(
        spark,
        make_series_rows(**{AIR: ["0", "-0.0", "0e3", "NAN"], HUMIDITY: [None] * 4}),
    )
    assert tuples(frequent_values(df, [AIR, HUMIDITY])) == [(AIR, 0, 3, 3)]
    assert tuples(channel_quantiles(df, [AIR, HUMIDITY])) == [(AIR, 1, 3, 0, 0, 0)]


def test_day_sampling_is_uniform_and_deterministic(spark):
    # The first day has far more rows than the others, which must not increase its sampling probability.
    timestamps = [MONDAY + timedelta(days=n) for n in range(10)] + [
        MONDAY + timedelta(minutes=n) for n in range(30)
    ]
    rows = [make_record(0, ts, f"S{n}") for n in range(400) for ts in timestamps] + [
        make_record(0, MONDAY, "short")
    ]
    df = records(spark, rows)
    sampled = tuples(sample_days(df, size=3, seed=1))
    assert sampled[-1] == ("short", 1, MONDAY.date(), 1, 1)
    assert [row[1] for row in sampled[:-1]] == [1, 2, 3] * 400
    assert sampled == sorted(sampled, key=lambda row: (row[0], row[2]))
    assert {row[3:] for row in sampled[:-1]} == {(30, 10), (1, 10)}
    assert np.bincount(
        [(row[2] - MONDAY.date()).days for row in sampled]
    ) == pytest.approx([120] * 10, abs=35)
    assert (
        tuples(sample_days(df.where("station = 'S0'").repartition(3), size=3, seed=1))
        == sampled[:3]
    )
    assert tuples(sample_days(df, size=3, seed=2)) != sampled
