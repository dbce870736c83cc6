import numpy as np
import pytest

from stationqc.operators.quantiles import exact_median
from tests.building import make_df, tuples


@pytest.mark.parametrize("values_per_task", [16, 40, 10_000, 100_000])
def test_median_is_exact_regardless_of_values_per_task(spark, values_per_task):
    rng = np.random.default_rng(0)
    groups = [rng.lognormal(size=size) for size in (1, 2, 3, 41, 42, 999, 20_000)]
    groups += [
        np.repeat([1.0, 9.0], 500),
        rng.integers(0, 3, 1001).astype(float),
        np.arange(5000.0),
    ]
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    medians = exact_median(
        make_df(spark, "key int, x double", rows), ["key"], "x", values_per_task
    )
    assert tuples(medians) == [
        (key, np.median(values)) for key, values in enumerate(groups)
    ]
