"""Test station CSV parsing with synthetic, deliberately malformed files."""

import csv
import io
import random
from datetime import datetime

from stationqc.channels import AIR, HUMIDITY
from stationqc.sources.station_csv import csv_readings, parse_csv, find_rejected_files
from tests.building import make_df, slot_time, tuples

TIME = "2020-03-08 02:30:00"


def make_csv_files(spark, file_contents):
    rows = [(csv_id, *file) for csv_id, file in enumerate(file_contents.items())]
    return make_df(spark, "csv_id bigint, file_name string, csv_text string", rows)


def load(files_df):
    parsed_df = parse_csv(files_df, [HUMIDITY, AIR])
    return tuples(csv_readings(parsed_df, find_rejected_files(parsed_df)))


def test_parses_both_layouts_quoted_fields_and_truncated_lines(spark):
    file_contents = {
        "A_T_1_ready.csv": f'\n"AirTC_10ft_Avg",TIMESTAMP,rh_10FT,RH_10ft\r\n\r\n"1,5","{TIME}","2",9,9\r\n3,{TIME},"4',
        "B.x_T_2_legacy.dat": f"RH_10ft,TIMESTAMP,RH_10ft\n0,{TIME},5\n1,{TIME}\n\n",
        "C_T_3_ready.csv": "TIMESTAMP\n",
    }
    ts = datetime.fromisoformat(TIME)
    assert load(make_csv_files(spark, file_contents)) == [
        (0, 1, "A", ts, 2, None),
        (0, 2, "A", ts, None, 3),
        (1, 1, "B.x", ts, 5, None),
        (1, 2, "B.x", ts, None, None),
    ]


def test_rejects_entire_file_on_invalid_or_missing_timestamp(spark):
    file_contents = {
        "A_ready.csv": f"TIMESTAMP\n{TIME}\n2020-02-30 00:00:00\n2020-03",
        "B_ready.csv": f"time\n{TIME}\n",
        "C_ready.csv": "",
        "D_legacy.dat": f"TIMESTAMP,x\n{TIME},1\n",
        "E_ready.csv": "TIMESTAMP",
    }
    files_df = make_csv_files(spark, file_contents)
    assert tuples(
        find_rejected_files(parse_csv(files_df)),
        "file_name",
        "reason",
        "bad_rows",
        "first_bad_row",
    ) == [
        ("A_ready.csv", "bad_time", 2, 2),
        ("B_ready.csv", "no_time_column", 1, 1),
        ("C_ready.csv", "no_time_column", 0, None),
        ("D_legacy.dat", "no_time_column", 1, 1),
    ]
    assert load(files_df) == []


def test_csv_writer_output_round_trips(spark):
    rng, buffer = random.Random(6), io.StringIO()
    rows = [
        ("".join(rng.choices('a,"\r\n ', k=rng.randrange(6))), slot_time(n), n, n / 4)
        for n in range(20_000)
    ]
    csv.writer(buffer).writerows(
        [("remark", "TIMESTAMP", "RH_10ft", "AirTC_10ft_Avg"), *rows]
    )
    expected = [(0, n + 1, "A", ts, n, air) for _, ts, n, air in rows]
    assert (
        load(make_csv_files(spark, {"A_ready.csv": buffer.getvalue()}).repartition(1))
        == expected
    )
