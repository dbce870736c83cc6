"""Tests for both stages' named output files and the CSV handoff between the stages, using synthetic deliveries."""

import csv
import io

import pandas as pd
import pytest

from stationqc.channels import AIR
from stationqc.jobs import ingest, product
from stationqc.jobs.table_files import publish_table_files
from stationqc.sources.station_csv import parse_csv
from tests.building import (
    MONDAY,
    column,
    make_df,
    write_logger_file,
    make_logger_text,
    rules,
    slot_time,
    tuples,
)
from tests.inspecting import list_data_files, physical_plan

N = None


def test_publishes_one_product_per_logger_table_from_latest_deliveries(spark, tmp_path):
    def read_air_temps(file_name):
        return list(
            pd.read_csv(tmp_path / "hourly_files" / file_name)["AirTC_10ft_Avg"].fillna(
                -1
            )
        )

    raw_dir = tmp_path / "raw"
    write_logger_file(raw_dir, "1~A_T1.dat", (0, 50))
    write_logger_file(raw_dir, "2~A_T1.old.dat", (6, 1), (0, 2))
    write_logger_file(raw_dir, "3~A_T1_0002.dat", (6, 3))
    write_logger_file(raw_dir, "4~A_t1.dat", (0.5, 4), (6.5, 5))
    write_logger_file(raw_dir, "5~B_T1.dat", (0, 6))
    write_logger_file(raw_dir, "6~B_T1.dat")
    write_logger_file(raw_dir, "7~C.dat", (0, 7))
    write_logger_file(raw_dir, "8~_T+2.dat", (0, 8))
    blackouts_df = rules(
        spark, ("blackout", "A", AIR, N, slot_time(6)), ("blackout", "T1 A", AIR)
    )
    assert tuples(
        publish_table_files(spark, str(raw_dir), blackouts_df, str(tmp_path))
    ) == [
        ("A_T1_0002_ready.csv", "clean", "A", "T1", 1, slot_time(6), slot_time(6), N),
        ("A_T1_final_output.csv", "hourly", "A", "T1", 2, MONDAY, slot_time(6), 41),
        ("A_T1_ready.csv", "clean", "A", "T1", 2, MONDAY, slot_time(6), N),
        ("A_t1_final_output.csv", "hourly", "A", "t1", 2, MONDAY, slot_time(6), 41),
        ("A_t1_ready.csv", "clean", "A", "t1", 2, slot_time(0.5), slot_time(6.5), N),
        ("_T 2_final_output.csv", "hourly", "", "T 2", 1, MONDAY, MONDAY, 20),
        ("_T 2_ready.csv", "clean", "", "T 2", 1, MONDAY, MONDAY, N),
    ]
    assert (
        read_air_temps("A_T1_final_output.csv"),
        read_air_temps("A_t1_final_output.csv"),
    ) == ([-1, 3], [-1, 5])
    clean_csv = (tmp_path / "clean_files/A_T1_ready.csv").read_text()
    assert (
        clean_csv
        == f"TIMESTAMP,RECORD,AirTC_10ft_Avg\n{MONDAY},1,2\n{slot_time(6)},0,1\n"
    )

    assert (
        publish_table_files(
            spark, str(raw_dir), rules(spark), str(tmp_path), tables=["t1"]
        ).count()
        == 7
    )
    assert (
        read_air_temps("A_T1_final_output.csv"),
        read_air_temps("A_t1_final_output.csv"),
    ) == ([-1, 3], [4, 5])
    write_logger_file(tmp_path / "later", "9~A_T1.dat")
    assert (
        publish_table_files(
            spark, str(tmp_path / "later"), blackouts_df, str(tmp_path)
        ).collect()
        == []
    )


def test_pipeline_filters_by_logger_table(spark, tmp_path):
    write_logger_file(tmp_path / "raw", "1~A_Table1.dat", (0, 1))
    write_logger_file(tmp_path / "raw", "2~A_Table2.dat", (0, 2))
    hourly_df = product.run_product_pipeline(
        spark, str(tmp_path / "raw"), rules(spark), str(tmp_path), tables=["Table1"]
    )
    assert column(hourly_df, AIR) == [1] and set(
        pd.read_parquet(tmp_path / "report")["files"]
    ) == {1}


def test_csv_handoff_preserves_fields_of_file_truncated_at_any_byte(spark, tmp_path):
    lines = [
        f'"{slot_time(1)},a""b,1.5"',
        f"{slot_time(0)}, \ufdd1\r😀 ,2",
        f'"{slot_time(2)}",,3',
    ]
    payload = (
        make_logger_text("TIMESTAMP,Note,AirTC_10ft_Avg", *lines)
        .replace("\n", "\r\n")
        .encode("utf-16")
    )
    (tmp_path / "raw").mkdir()
    for size in range(len(payload) + 1):
        (tmp_path / f"raw/{size}~A_T.dat").write_bytes(payload[:size])
    loaded_df = ingest.ingest_via_csv(spark, str(tmp_path / "raw"), str(tmp_path))
    clean_df = ingest.read_completed_clean_table(spark, str(tmp_path))
    ingested_rows = tuples(
        clean_df.selectExpr("file_id", "string(ts)", "other_columns.Note", AIR).fillna(
            ""
        )
    )
    assert tuples(loaded_df.selectExpr("file_id", "string(ts)")) == [
        row[:2] for row in ingested_rows
    ]
    exported_rows = [
        (int(file.parent.name.removeprefix("file_id=")), *fields)
        for file in list_data_files(tmp_path / "clean_csv")
        for fields in list(
            csv.reader(io.StringIO(file.read_bytes().decode(), newline=""))
        )[1:]
    ]
    assert sorted(exported_rows) == ingested_rows and {"2\r", "3\r"} < {
        row[3] for row in ingested_rows
    }


def test_csv_handoff_fails_when_file_cannot_be_reloaded(spark, tmp_path, monkeypatch):
    write_logger_file(tmp_path / "raw", "1~A_T.dat", (0, 1))
    (tmp_path / "spoiled").mkdir()
    (tmp_path / "spoiled/A_T_ready.csv").write_text("TIMESTAMP\nnever\n")
    monkeypatch.setattr(
        ingest, "export_clean_csv", lambda clean_df, folder: f"{folder}/spoiled"
    )
    with pytest.raises(RuntimeError, match="could not be loaded again"):
        ingest.ingest_via_csv(spark, str(tmp_path / "raw"), str(tmp_path))


def test_csv_handoff_reports_deliveries_that_fail_reconciliation(
    spark, tmp_path, monkeypatch
):
    for file_id in range(1, 5):
        write_logger_file(tmp_path / "raw", f"{file_id}~A_T.dat", (0, 1), (1, 2))
    original_export = ingest.export_clean_csv

    def export_and_corrupt(clean_df, folder):
        export_path = original_export(clean_df, folder)
        emptied_file, truncated_file, shifted_file, _ = list_data_files(
            tmp_path / "clean_csv"
        )
        emptied_file.write_text("TIMESTAMP\n")
        truncated_file.write_text(
            "".join(truncated_file.read_text().splitlines(keepends=True)[:-1])
        )
        shifted_file.write_text(
            shifted_file.read_text().replace(str(slot_time(1)), str(slot_time(2)))
        )
        return export_path

    monkeypatch.setattr(ingest, "export_clean_csv", export_and_corrupt)
    with pytest.raises(RuntimeError, match="did not come back"):
        ingest.ingest_via_csv(spark, str(tmp_path / "raw"), str(tmp_path))
    assert tuples(spark.read.parquet(str(tmp_path / "unmatched"))) == [
        (1, "A", 2, 0),
        (2, "A", 2, 1),
        (3, "A", 2, 2),
    ]


def test_csv_handoff_flags_latest_readings_without_self_join(spark, tmp_path):
    write_logger_file(tmp_path / "raw", "1~A_T.dat", (0, 1), (1, 2))
    write_logger_file(tmp_path / "raw", "2~A_T.dat", (0, 3), (0, 4))
    loaded_df = ingest.ingest_via_csv(spark, str(tmp_path / "raw"), str(tmp_path))
    assert "Join" not in physical_plan(loaded_df)
    assert tuples(loaded_df, AIR, "wins") == [
        (1, False),
        (2, True),
        (3, False),
        (4, True),
    ]


@pytest.mark.parametrize(
    ("name", "index"), [("A_ready.csv", ""), ("A_legacy.dat", "7,")]
)
def test_quoted_and_unquoted_csv_parse_identically(spark, name, index):
    header = f"{index}TIMESTAMP,Note,AirTC_10ft_Avg"
    text = (
        f"\n{header}\r\n\r\n{index}{MONDAY},x,1\r\r\n\r\r\n,\n{index}{MONDAY},x,2,\n\r"
    )
    files = [(1, name, text), (2, name, text.replace("x", '"x"'))]
    parsed_df = parse_csv(
        make_df(spark, "csv_id bigint, file_name string, csv_text string", files), [AIR]
    )
    expected = [(1, MONDAY, N), (2, N, N), (3, N, N), (4, MONDAY, 2), (5, N, N)]
    assert tuples(parsed_df, "csv_id", "row_no", "ts", AIR) == [
        (n, *row) for n in (1, 2) for row in expected
    ]
