import math
import random
import re
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from stationqc.functions import angles, masks, physics, statistics, text, times
from tests.building import make_df


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_to_numeric_accepts_only_finite_decimals(spark):
    valid = {
        "7": 7,
        "7.": 7,
        ".5": 0.5,
        " -1.5 ": -1.5,
        "+5": 5,
        "1e3": 1000,
        "2.5E-1": 0.25,
        "-7999": -7999,
    }
    invalid = [
        None,
        "",
        " ",
        "NAN",
        '"NAN"',
        "inf",
        "Infinity",
        "1d",
        "2f",
        "1_0",
        "0x1A",
        "1,5",
        "１２",
        "1e999",
        "7\n",
    ]
    assert evaluate(spark, "string", valid, text.to_numeric("x")) == list(
        valid.values()
    )
    assert evaluate(spark, "string", invalid, text.to_numeric("x")) == [None] * len(
        invalid
    )


def test_to_numeric_matches_reference_regex_on_random_strings(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("0123456789.+-eE d\t", k=rng.randint(0, 6)))
        for _ in range(5000)
    ]
    number_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    expected = [
        float(t) if number_pattern.fullmatch(t) and math.isfinite(float(t)) else None
        for t in texts
    ]
    assert evaluate(spark, "string", texts, text.to_numeric("x")) == expected


def test_nan_and_infinity_become_null(spark):
    assert evaluate(
        spark, "double", [1.5, math.nan, -math.inf, None], text.finite_or_null("x")
    ) == [1.5, None, None, None]


def test_parse_timestamp_requires_valid_time_in_exact_format(spark):
    invalid = [
        "2019-02-29 00:00:00",
        "2020-3-8 02:30:00",
        "2020-03-08T02:30:00",
        "2020-03-08 24:00:00",
        "2020-03-08",
        "",
    ]
    invalid += [
        "2020-03-08 23:59:60",
        "2020-03-08 02:30:00 ",
        "2020-03-08 02:30:00\n",
        "0000-01-01 00:00:00",
        None,
    ]
    parsed = evaluate(
        spark,
        "string",
        ["2020-03-08 02:30:00", *invalid],
        text.parse_timestamp(col("x")),
    )
    assert parsed == [datetime(2020, 3, 8, 2, 30)] + [None] * len(invalid)
    with pytest.raises(PySparkException, match="Not a valid time: soon"):
        evaluate(spark, "string", ["soon"], text.parse_timestamp(col("x"), strict=True))


def test_unquote_and_strip_quotes(spark):
    texts = ['"a""b"', '""a""', '"a', '"', '""', '"a\rb"']
    assert evaluate(spark, "string", texts, text.unquote(col("x"))) == [
        'a""b',
        '"a"',
        '"a',
        '"',
        "",
        "a\rb",
    ]
    assert evaluate(spark, "string", texts, text.strip_quotes(col("x"))) == [
        'a""b',
        "a",
        "a",
        "",
        "",
        "a\rb",
    ]


def test_sql_expressions_escape_special_characters_in_names(spark):
    name = "it's `x`.\\(m)"
    df = spark.range(1).select(lit("2").alias(name))
    assert tuple(
        df.select(text.to_numeric(name), text.string_array_literal([name])).first()
    ) == (2.0, [name])


def test_timestamp_arithmetic_ignores_dst_and_handles_pre_epoch_times(spark):
    timestamps = [
        datetime(2020, 3, 8, 2, 30),
        datetime(2020, 11, 1, 1, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 30),
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert (
        evaluate(
            spark, "timestamp_ntz", timestamps, times.floor_timestamp("x", times.HOUR)
        )
        == hours
    )
    since_midnight = times.seconds_between(times.floor_timestamp("x", times.DAY), "x")
    assert evaluate(spark, "timestamp_ntz", timestamps, since_midnight) == [
        9000,
        7199.999999,
        84600,
    ]


def test_water_year_and_week_end(spark):
    days = [date(2019, 9, 29), date(2019, 9, 30), date(2019, 10, 1)]
    assert evaluate(spark, "date", days, times.water_year("x")) == [2019, 2019, 2020]
    assert (
        evaluate(spark, "date", days, times.water_year("x", start_month=1))
        == [2019] * 3
    )
    assert evaluate(spark, "date", days, times.week_end("x")) == [
        days[0],
        date(2019, 10, 6),
        date(2019, 10, 6),
    ]


def test_in_season_uses_day_of_year(spark):
    days = ["2019-07-01", "2019-07-02", "2019-09-16", "2019-09-17"]
    days += ["2020-06-30", "2020-07-01", "2020-09-15", "2020-09-16"]
    flags = evaluate(spark, "date", map(date.fromisoformat, days), times.in_season("x"))
    assert flags == [False, True, True, False] * 2


@pytest.mark.parametrize(
    ("degrees", "wrap", "mean"),
    [
        ([350, 10], False, 0),
        ([260, 280], False, -90),
        ([260, 280], True, 270),
        ([450, None], False, 90),
    ],
)
def test_circular_mean(spark, degrees, wrap, mean):
    assert evaluate(spark, "double", degrees, angles.circular_mean("x", wrap)) == [
        pytest.approx(mean, abs=1e-9)
    ]


def test_wrapped_angles_exclude_upper_bound(spark):
    assert evaluate(
        spark, "double", [-1e-20], angles.components_to_angle("x", lit(1.0), wrap=True)
    ) == [0]
    differences = evaluate(
        spark,
        "double",
        [180, -180, 350, -350],
        angles.angle_difference(col("x"), lit(0)),
    )
    assert differences == [-180, -180, -10, 10]


def test_sound_speed_ratio(spark):
    ratios = evaluate(
        spark,
        "double",
        [-20, 0, 20, -273.15, -300],
        physics.sound_speed_ratio(col("x")),
    )
    assert ratios == pytest.approx([0.962694, 1, 1.035963, 0, None], abs=1e-6)


def test_value_thresholds_are_strict(spark):
    assert evaluate(
        spark, "double", [-600, 0, 600], masks.mask_range("x", -600, 600)
    ) == [None, 0, None]
    assert evaluate(spark, "double", [-1e9], masks.mask_range("x")) == [-1e9]
    assert evaluate(
        spark, "double", [1000, -1000.5, None], masks.flag_extreme(col("x"))
    ) == [0, 1, 0]
    masked = masks.mask_above_envelope(col("x"), lit(300), lit(5))
    assert evaluate(spark, "double", [-500, 309.9, 310], masked) == [-500, 309.9, None]


def test_constant_series_has_exact_mean_and_null_correlation(spark):
    assert evaluate(spark, "double", [0.1] * 3, statistics.stable_mean("x")) == [0.1]
    assert evaluate(spark, "double", [0.1] * 3, statistics.correlation("x", "x")) == [
        None
    ]
