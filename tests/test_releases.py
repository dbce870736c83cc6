from stationqc.channels import AIR, WIND_DIRECTION
from stationqc.plans.releases import changes_since, release_changes
from tests.building import (
    MONDAY,
    make_df,
    make_record,
    records,
    rules,
    slot_time,
    tuples,
)

N = None


def test_release_diff_classifies_changes_and_handles_direction_wraparound(spark):
    def make_release(*hourly_rows):
        rows = [("A", slot_time(6 * hour), *values) for hour, *values in hourly_rows]
        return make_df(
            spark,
            f"station string, ts timestamp_ntz, {AIR} double, {WIND_DIRECTION} double",
            rows,
        )

    old_df = make_release(
        (0, 0.0, 180.0), (1, 0.0, 179.0), (2, N, N), (3, 1.0, N), (4, -180.0, 5.0)
    )
    new_df = make_release(
        (0, 1e-6, -180.0), (1, 2e-6, -179.0), (2, 3.0, N), (4, 180.0, N), (5, 9.0, 9.0)
    )
    assert [
        (row[1].hour, *row[2:])
        for row in tuples(release_changes(old_df, new_df, [AIR, WIND_DIRECTION]))
    ] == [
        (1, AIR, "revised", 0, 2e-6),
        (1, WIND_DIRECTION, "revised", 179, -179),
        (2, AIR, "filled", N, 3),
        (3, AIR, "withdrawn", 1, N),
        (4, AIR, "revised", -180, 180),
        (4, WIND_DIRECTION, "withdrawn", 5, N),
    ]


def test_late_arriving_records_affect_only_their_own_station(spark):
    since = slot_time(1000)
    initial_rows = [
        make_record(n, MONDAY, station, **{AIR: 1})
        for n, station in enumerate(["corrected", "shifted", "quiet"])
    ]
    late_rows = [
        make_record(3, MONDAY, "corrected", **{AIR: 2}),
        make_record(4, slot_time(-0.5), "shifted"),
        make_record(5, MONDAY, "new"),
    ]
    df = records(
        spark, initial_rows + [row | {"received_at": since} for row in late_rows]
    )
    assert tuples(changes_since(df, rules(spark), since)) == [
        ("corrected", MONDAY, AIR, "revised", 1, 2),
        ("shifted", MONDAY, AIR, "withdrawn", 1, N),
    ]
