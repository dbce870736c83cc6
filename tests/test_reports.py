"""Test report thresholds using synthetic readings and hand-calculated expected results."""

from datetime import timedelta

import pytest

from stationqc.channels import (
    AIR,
    HUMIDITY,
    INFRARED,
    LONGWAVE_IN,
    LONGWAVE_OUT,
    PRESSURE,
    SHORTWAVE_IN,
    SHORTWAVE_OUT,
    SOIL_TEMPERATURE,
    WIND_DIRECTION,
    WIND_SPEED,
)
from stationqc.models.coherence import coherent_groups, regression_fill
from stationqc.models.emission import emission_model
from stationqc.plans import (
    climate,
    completeness,
    deliveries,
    neighbors,
    sensors,
    snowpack,
)
from tests.building import (
    MONDAY,
    make_df,
    make_grid,
    make_record,
    records,
    rules,
    make_series_rows,
    slot_time,
    tuples,
)

N = None
HOURS_SCHEMA = "station string, ts timestamp_ntz, air_c double"
STATIONS_SCHEMA = "station string, site string, easting_m double, northing_m double"


def day(offset):
    return MONDAY.date() + timedelta(offset)


def make_series(spark, **channels):
    return records(spark, make_series_rows(**channels))


def make_daily_records(spark, channel, values):
    return records(
        spark,
        [
            make_record(n, slot_time(144 * n), **{channel: value})
            for n, value in enumerate(values)
        ],
    )


def make_daily_depths(spark, depths):
    rows = [("A", day(n), depth) for n, depth in enumerate(depths)]
    return make_df(spark, "station string, day date, mean_filtered double", rows)


def make_hourly_air(spark, **stations):
    rows = [
        (name, slot_time(6 * n), x)
        for name, values in stations.items()
        for n, x in enumerate(values)
    ]
    return make_df(spark, HOURS_SCHEMA, [row for row in rows if row[2] is not None])


@pytest.fixture
def no_bounds(spark):
    return make_df(spark, "channel string, valid_above double, valid_below double")


def test_stuck_sensor_requires_18_consecutive_equal_values(spark):
    values = [1] * 17 + [2] * 18 + [3] * 9 + [N] + [3] * 9
    runs = sensors.stuck_runs(make_series(spark, **{AIR: values}))
    assert tuples(runs) == [("A", AIR, slot_time(17), slot_time(34), 18, 2)]


def test_low_pressure_episodes_are_strictly_below_55_and_continue_across_nulls(spark):
    episodes = sensors.low_pressure_episodes(
        make_series(spark, **{PRESSURE: [55, 54.9, N, 40, 55, 54]})
    )
    assert tuples(episodes) == [
        ("A", slot_time(1), slot_time(3), 2, 40, False),
        ("A", slot_time(5), slot_time(5), 1, 54, True),
    ]


@pytest.mark.parametrize(
    ("after", "expected"), [(60, []), (59, [("A", day(2), 70, 59, False)])]
)
def test_pressure_drop_must_exceed_10(spark, after, expected):
    assert (
        tuples(
            sensors.pressure_drop_onset(
                make_daily_records(spark, PRESSURE, [70, 70, after, after]),
                rules(spark),
            )
        )
        == expected
    )


def test_tower_wind_direction_differences_wrap_around_north(spark, no_bounds):
    readings = make_series(
        spark, winddir_10ft_sd1_wvt=[359, 2], winddir_20ft_sd1_wvt=[0, 355]
    )
    assert tuples(sensors.tower_level_consistency(readings, no_bounds)) == [
        ("A", day(0), "winddir", 2, -3, 5, 7)
    ]


def test_wind_rose_bins_include_lower_bound(spark, no_bounds):
    wind = {
        WIND_DIRECTION: [11.24, 11.25, 348.74, 348.75, 360, 90],
        WIND_SPEED: [0.5, 2, 5, 1.99, 10, 0.49],
    }
    wind_rose = climate.wind_rose(make_series(spark, **wind), no_bounds).select(
        "sector", "speed_class", "readings"
    )
    assert tuples(wind_rose) == [
        (-1, 0, 1),
        (0, 1, 2),
        (0, 4, 1),
        (1, 2, 1),
        (15, 3, 1),
    ]


def test_radiation_budget_excludes_incomplete_readings(spark, no_bounds):
    components = {
        SHORTWAVE_IN: [600, 200, 9],
        SHORTWAVE_OUT: [480, 160, 9],
        LONGWAVE_IN: [250, 270, 9],
    }
    budget = climate.radiation_budget(
        make_series(spark, **components, **{LONGWAVE_OUT: [300, 300, N]}), no_bounds
    )
    assert tuples(budget) == [("A", day(0), 2, 80, -40, 40, 0.8)]


def test_soil_freeze_spells_exclude_zero_and_split_on_missing_days(spark, no_bounds):
    spells = climate.soil_freeze_spells(
        make_daily_records(spark, SOIL_TEMPERATURE, [-1, -0.1, 0, -2, N, -3]), no_bounds
    )
    assert tuples(spells, "first_day", "frozen", "n_days") == [
        (day(0), True, 2),
        (day(2), False, 1),
        (day(3), True, 1),
        (day(5), True, 1),
    ]


def test_snowfall_event_requires_depth_increase_above_2_cm(spark):
    events = snowpack.snowfall_events(
        make_daily_depths(spark, [0, 0.02, 0, 0.021, 0.121, N, 0.5])
    )
    assert tuples(events) == [
        pytest.approx(("A", day(3), day(4), 2, 0.121, 0.1, 0.121))
    ]


def test_season_summary_counts_days_above_5_cm_and_breaks_ties_by_earliest_date(spark):
    summary = snowpack.season_summary(
        make_daily_depths(spark, [0.05, 0.051, 0.3, 0.05, 0.3, 0.2, N, 0.1])
    )
    assert tuples(summary) == [("A", 2019, 0.3, day(2), 5, day(1), day(2))]


def test_concurrent_outages_require_overlap_and_merge_when_adjacent(spark):
    spans = [("A", 0, 4), ("B", 5, 9), ("A", 20, 29), ("B", 20, 24), ("C", 25, 27)]
    outages = make_df(
        spark,
        "station string, first_ts timestamp_ntz, last_ts timestamp_ntz",
        [(name, slot_time(first), slot_time(last)) for name, first, last in spans],
    )
    concurrent_df = completeness.concurrent_site_outages(
        outages, make_df(spark, STATIONS_SCHEMA, [(name, "X") for name in "ABC"])
    )
    assert tuples(concurrent_df) == [("X", slot_time(20), slot_time(28), 2)]


def test_non_leading_gaps_up_to_12_slots_are_fillable(spark):
    runs = completeness.gap_runs(
        make_grid(spark, **{AIR: [N, 1, *[N] * 12, 1, *[N] * 13, 1, N]}), [AIR]
    )
    assert [row[4:] for row in tuples(runs)] == [
        (1, "leading", False),
        (12, "inner", True),
        (13, "inner", False),
        (1, "trailing", True),
    ]


def test_isolated_readings_and_monthly_completeness(spark):
    slots = make_grid(spark, **{HUMIDITY: [1, N, 1, N, 1, 1, N, N]})
    assert tuples(
        completeness.isolated_readings(slots, [HUMIDITY]), "isolated", "valid_slots"
    ) == [(2, 4)]
    monthly_df = completeness.monthly_completeness(slots, [HUMIDITY])
    assert tuples(monthly_df, "period", "completeness") == [
        ("2019-01", 0.5),
        ("all", 0.5),
    ]


def test_lateness_ignores_order_within_delivery_and_allows_exactly_one_day(spark):
    arrivals = [(2, 2), (1, 2), (0, 144), (2, 147)]
    rows = [
        make_record(n, slot_time(slot)) | {"received_at": slot_time(arrival_slot)}
        for n, (slot, arrival_slot) in enumerate(arrivals)
    ]
    assert tuples(deliveries.delivery_lateness(records(spark, rows))) == [
        ("A", 4, 1, 1, 43_500, 87_000)
    ]


def test_temperature_check_flags_deviation_above_five_degrees_with_at_least_two_neighbors(
    spark,
):
    stations_df = make_df(spark, STATIONS_SCHEMA, [(name, "X") for name in "ABC"])
    result_df = neighbors.temperature_check(
        make_hourly_air(spark, A=[6, 6.5, 50], B=[0, 0, 0], C=[2, 2]), stations_df
    )
    assert [row[3:] for row in tuples(result_df.filter("station = 'A'"))] == [
        (2, 1, False),
        (2, 1, True),
        (1, N, N),
    ]


def test_regression_fill_requires_12_overlapping_hours_and_breaks_ties_by_donor_name(
    spark,
):
    ramp = list(range(14))
    air_df = make_hourly_air(
        spark,
        A=[*ramp[:12], N, 13],
        B=[N, N, *ramp[2:]],
        C=[N, *(2 * x for x in ramp[1:12]), 100, 26],
        D=ramp,
    )
    filled_df = regression_fill(
        air_df, make_df(spark, STATIONS_SCHEMA, [(name, "X") for name in "ABCD"])
    )
    assert tuples(filled_df) == [
        ("A", slot_time(72), "C", pytest.approx(1), pytest.approx(50))
    ]


def test_coherent_groups_link_transitively_within_25_km_and_with_12_overlapping_hours(
    spark,
):
    ramp = list(range(12))
    air_df = make_hourly_air(
        spark, A=ramp, B=ramp, C=ramp, D=ramp, E=ramp[:11], F=ramp[::-1]
    )
    eastings = dict(zip("ABCDEF", [0.0, 25_000.0, 50_000.0, 75_001.0, 0.0, 0.0]))
    groups = coherent_groups(
        air_df,
        air_df,
        make_df(
            spark,
            STATIONS_SCHEMA,
            [(name, N, easting, 0.0) for name, easting in eastings.items()],
        ),
    )
    assert [(row[1], row[3]) for row in tuples(groups)] == list(
        zip("AAADEF", [1, 2, 1, 0, 0, 0])
    )


@pytest.mark.parametrize(("slots", "fits"), [(30, False), (31, True)])
def test_emission_model_requires_30_slots_excluding_the_first(spark, slots, fits):
    surface_temps = [n / 2 for n in range(slots)]
    longwave_out = [
        10 + 0.9 * 5.670374419e-8 * (celsius + 273.15) ** 4 for celsius in surface_temps
    ]
    model_df = emission_model(
        make_series(spark, **{INFRARED: surface_temps, LONGWAVE_OUT: longwave_out})
    )
    assert (
        tuples(model_df) == [pytest.approx(("A", 30, 0.9, 10, 0, 1), abs=1e-4)] * fits
    )
