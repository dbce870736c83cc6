"""A synthetic station network covering edge cases that the sample data lacks.

It includes station codes that look like numbers or paths, fractional-second timestamps, outages
longer than a block, stuck and missing sensors, one timestamp with hundreds of duplicates, global and
conflicting rules, and deliberately corrupted files.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from stationqc.channels import CHANNELS, LOGGER_NAMES, MET_CHANNELS
from stationqc.sources.tables import (
    LOGGER_FILES_SCHEMA,
    OBSERVATIONS_SCHEMA,
    RECORDS_SCHEMA,
    RULES_SCHEMA,
)
from tests.building import make_arrow_table, make_logger_text, slot_time

SPRING = datetime(2020, 3, 4, 22, 0)
AUTUMN = datetime(2020, 8, 9, 0, 0)

_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NAN",
    '"NAN"',
    "inf",
    "1e999",
    "1d",
    "0x1p3",
    "1,5",
    "１２",
    "7\n",
    "\t7",
    "-7999",
    " 7. ",
]

# Station, site, easting, start timestamp, and the slot ranges that have records.
_STATIONS = [
    ("007", "north", 0.0, SPRING, [(0, 700), (712, 900), (913, 1500)]),
    ("7", "north", 15_000.0, SPRING, [(0, 650), (800, 1400)]),
    ("a/b=c d", "north", 40_000.0, SPRING + timedelta(days=1), [(0, 500), (620, 1100)]),
    (
        "Ünï",
        "north",
        65_000.5,
        SPRING + timedelta(minutes=3, microseconds=250),
        [(0, 400), (690, 1000)],
    ),
    ("stuck", "north", 100.0, SPRING, [(0, 600)]),
    (
        "long",
        "south",
        -30_000.0,
        AUTUMN,
        [(0, 500), (5400, 6000), (6432, 6900), (7333, 8100)],
    ),
    ("Long", "south", -31_000.0, AUTUMN, [(0, 300), (5000, 5800), (7500, 7900)]),
    ("single", None, None, datetime(1969, 12, 31, 23, 55), [(0, 1)]),
    ("unregistered", None, None, datetime(2019, 6, 30, 12, 0), [(0, 450)]),
]

_RULES = [
    ("warm_infrared", None, None, None, None, 30.0),
    ("warm_infrared", None, None, None, None, 3.0),
    ("warm_air", "7", None, None, None, 1.0),
    ("warm_air", "Long", None, None, None, None),
    ("despike", None, None, None, None, None),
    ("despike", "007", None, None, SPRING, None),
    ("despike", "007", None, slot_time(33, SPRING), slot_time(1300, SPRING), None),
    ("despike", "7", None, slot_time(100.1, SPRING), None, None),
    ("despike", "long", None, None, None, None),
    ("despike", "stuck", None, None, None, None),
    ("despike", "Ünï", None, None, None, None),
    ("despike", "Long", None, AUTUMN, AUTUMN, None),
    ("blackout", None, "rh_20ft", slot_time(201, SPRING), slot_time(300, SPRING), None),
    (
        "blackout",
        "007",
        "rh_20ft",
        slot_time(250, SPRING),
        slot_time(400, SPRING),
        None,
    ),
    (
        "blackout",
        "007",
        "rh_20ft",
        slot_time(250, SPRING),
        slot_time(400, SPRING),
        None,
    ),
    ("blackout", "long", "bp_kpa_avg", None, None, None),
    ("blackout", "7", None, None, None, None),
    ("blackout", "7", "RH_10ft", None, None, None),
    ("blackout", "7", "snow_depth", None, None, None),
]


def _make_channel_values(
    rng: random.Random, station: str, ts: datetime, slot: int
) -> dict[str, str | None]:
    if station == "stuck":
        return dict.fromkeys(CHANNELS, "0") | {
            "ldnco_avg": "300",
            "tcdt_avg": "2.5",
            "sm_5cm_avg": None,
        }
    solar_factor = math.sin((ts.hour + ts.minute / 60 - 6) / 12 * math.pi)
    air_temp = 2 + 8 * solar_factor + rng.gauss(0, 0.5)
    values = {name: rng.uniform(1, 40) for name in CHANNELS} | {
        "airtc_10ft_avg": air_temp + (6 if station == "7" else 0),
        "airtc_20ft_avg": air_temp + rng.gauss(0, 0.3),
        "irsensor_nadir1_c_avg": air_temp + rng.choices([0, -60], [30, 1])[0],
        "winddir_10ft_sd1_wvt": rng.uniform(-50, 50) % 360,
        "winddir_20ft_sd1_wvt": rng.uniform(130, 230),
        "wsms_10ft_avg": rng.uniform(0, 12),
        "bp_kpa_avg": rng.gauss(42 if slot > 950 or slot % 97 < 3 else 70, 1),
        "sup_avg": max(0, 700 * solar_factor),
        "ldnco_avg": 300
        + 10 * solar_factor
        + rng.gauss(0, 5)
        + rng.choices([0, 90, 400, 1500], [200, 3, 1, 1])[0],
        "tc_5cm_avg": 3 * math.sin(slot / 130) + rng.gauss(0, 0.1),
        "tcdt_avg": (
            0
            if slot % 211 < 3
            else 3 - 0.3 * math.sin(slot / 400) ** 2 + rng.choices([0, 0.4], [99, 1])[0]
        ),
        "tcdt_std": rng.choices([0.01, 0.04], [30, 1])[0],
    }
    return {
        name: rng.choice(_EDGE_CASE_TEXTS) if rng.random() < 0.02 else f"{x:.3f}"
        for name, x in values.items()
    }


def _records(rng: random.Random) -> list[dict]:
    times = [
        (station, slot_time(slot, start), slot)
        for station, _, _, start, ranges in _STATIONS
        for first, end in ranges
        for slot in range(first, end)
    ]
    off_grid = [
        (code, ts + timedelta(seconds=rng.choice([0.5, 420])), n)
        for code, ts, n in rng.sample(times, 150)
    ]
    off_grid += [("7", slot_time(slot + 0.5, SPRING), slot) for slot in range(100, 450)]
    times += rng.sample(times, 300) + off_grid + [times[40]] * 400
    rng.shuffle(times)
    return [
        {
            "seq": seq - 10,
            "station": station,
            "ts": ts,
            "received_at": ts.replace(minute=0)
            + timedelta(hours=rng.choices([0, 3, 24, 6000], [9, 30, 2, 1])[0]),
            **_make_channel_values(rng, station, ts, slot),
        }
        for seq, (station, ts, slot) in enumerate(times)
    ]


def _make_logger_files() -> list[tuple]:
    body = make_logger_text(
        '"TIMESTAMP,""RECORD"",""rh_10FT"",""RH_10ft"", BP_kPa_Avg,""LDnCo_Avg"""',
        '"2020-03-08 02:30:00,1,""NAN"",2,3,300"',
        '"2020-03-08 02:20:00",2,61.5',
        "",
        '""',
        "2020-02-30 00:00:00,3,1,2,3,4",
        "2020-03-08 02:20:00,4,,😀,3,301,surplus",
        " 2020-03-08 02:40:00,5,1,2,3,4",
    )
    surrogate_body = (
        "banner\r\nTIMESTAMP,TCDT_Avg\r\n\r\n\r\n2020-03-05 00:00:00,2.5\r\n"
    )
    surrogate_body += "2021-01-01 00:00:00,\ud83d\r\n\udc00x\r"
    files = [
        ("007_Table1.dat", body.encode("utf-16")),
        ("007_Table1.dat", b"\xfe\xff" + body.encode("utf-16-be")[:-41]),
        ("7_Table2_0001.dat", surrogate_body.encode("utf-16", "surrogatepass")),
        ("Ünï.v2_x.dat", body.encode("utf-16-le")),
        ("7_Table1.dat", body.encode("utf-16")),
        ("7_Table1.dat", b""),
        ("long_Table1.dat", body.replace("TIMESTAMP", "timestamp").encode("utf-16")),
        ("long_Table2.dat", b"\xff"),
    ]
    return [
        (i, name, SPRING + timedelta(days=60 * i), payload)
        for i, (name, payload) in enumerate(files)
    ]


def write_edge_case_network(folder: Path) -> None:
    """Write all tables of the network to ``folder`` as Parquet files."""
    rng = random.Random(7)
    records = _records(rng)
    snow_obs = [
        (
            i,
            r["station"],
            r["ts"] + timedelta(minutes=rng.choice([0, 7, 60, 61])),
            rng.choice([None, 0.1, 35.0]),
        )
        + (rng.choice([None, True, False]),)
        for i, r in enumerate(rng.sample(records, 400))
    ]
    patches = [
        (
            r["station"],
            rng.choice([*MET_CHANNELS[:3], "tcdt", "RH_10ft"]),
            r["ts"],
            rng.choice([None, 1.0, 2.0]),
        )
        for r in rng.choices(records[:60], k=300)
    ]
    bounds = {
        "airtc_10ft_avg": (-55.0, 45.0),
        "rh_10ft": (7.0, None),
        "sup_avg": (None, 690.0),
    }
    tables = {
        "station_records": (RECORDS_SCHEMA, records),
        "logger_files": (LOGGER_FILES_SCHEMA, _make_logger_files()),
        "station_csv_files": ("csv_id bigint, file_name string, csv_text string", []),
        "site_rules": (RULES_SCHEMA, [(i, *rule) for i, rule in enumerate(_RULES)]),
        "snow_observations": (
            OBSERVATIONS_SCHEMA,
            [*snow_obs, *snow_obs[:30], (900, "7"), (901, "nowhere", SPRING, 1.0)],
        ),
        "longwave_reviews": (
            "review_id bigint, station string, ts timestamp_ntz, is_faulty boolean",
            [],
        ),
        "channel_patches": (
            "patch_id bigint, station string, channel string, ts timestamp_ntz, patch_value double",
            [
                (i, *patch)
                for i, patch in enumerate(
                    [*patches, ("007", "rh_10ft", slot_time(705, SPRING), 5.0)]
                )
            ],
        ),
        "stations": (
            "station string, site string, easting_m double, northing_m double, elevation_m double",
            [
                (station, site, easting, -10.0)
                for station, site, easting, _, _ in _STATIONS[:-1]
            ],
        ),
        "channels": (
            "channel string, logger_name string, valid_above double, valid_below double, needed_by array<string>",
            [
                (
                    c,
                    LOGGER_NAMES[c],
                    *bounds.get(c, (-100.0, 1000.0)),
                    ["met", "snow", "met"],
                )
                for c in CHANNELS[:-1]
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")
