"""End-to-end tests that chain CLI commands on synthetic input files."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from stationqc.channels import AIR
from stationqc.cli import QUERIES, main
from stationqc.jobs.reading_store import ReadingStore
from stationqc.sources.tables import RECORDS_SCHEMA
from stationqc.streaming.activity import StationStatusStream
from tests.building import (
    make_arrow_table,
    column,
    make_logger_text,
    make_record,
    make_series_rows,
    slot_time,
)


@pytest.fixture
def run(spark, tmp_path):
    for folder in ("raw", "records"):
        (tmp_path / folder).mkdir()
    text = make_logger_text(
        "TIMESTAMP,RECORD,AirTC_10ft_Avg",
        f"{slot_time(6)},1,6",
        f"{slot_time(0)},2,0",
        "broken",
    )
    (tmp_path / "raw/007_Table1.dat").write_text(text, encoding="utf-16")
    (tmp_path / "rules.csv").write_text(
        "rule_id,kind,station,channel,start_ts,end_ts,threshold\n"
    )
    pq.write_table(
        make_arrow_table(RECORDS_SCHEMA, make_series_rows("007", **{AIR: [8, 9]})),
        tmp_path / "records/0.parquet",
    )
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_ingest_then_hourly(run, tmp_path):
    run("ingest @raw @out --csv")
    run("hourly @out/clean @out --rules @rules.csv --fill --csv")
    [clean], [published] = (
        tmp_path.glob(f"out/{name}/station=007/**/*.csv")
        for name in ("clean_csv", "published")
    )
    assert list(pd.read_csv(clean)["RECORD"]) == [2, 1]
    assert list(pd.read_csv(published)["AirTC_10ft_Avg"]) == [2.5, 6]
    assert list(pd.read_parquet(tmp_path / "out/quarantine")["line"]) == ["broken"]


def test_ten_minute_stage_runs_from_exported_csv_files(run, tmp_path):
    run("ingest @raw @first --csv")
    run("load-csv @first/clean_csv @second")
    run(
        "ten-minute @second/readings @second --rules @rules.csv --origin 2000-01-01T00:00 --min-periods 1"
    )
    result_df = pd.read_parquet(tmp_path / "second/ten_minute/station=007")
    assert (
        list(result_df[AIR]) == list(range(7))
        and "".join(result_df["flags"].str[4]) == "GFFFFFG"
    )


def test_upsert_then_merge(spark, run, tmp_path):
    run("upsert @records @store")
    run("merge @raw @store")
    assert column(ReadingStore(spark, str(tmp_path / "store")).readings(), AIR) == [
        0,
        9,
        6,
    ]


@pytest.mark.parametrize("command", ["archive", "redeliver"])
def test_files_are_loaded_once(run, capsys, command):
    for _ in range(2):
        run(f"{command} @raw @out")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "1",
        "0",
    ]


def test_missing_columns_exit_with_clear_error(run, sample_dir):
    with pytest.raises(
        SystemExit, match="Columns missing from the station records: ts, seq"
    ):
        run(f"hourly {sample_dir}/stations.parquet @out --rules @rules.csv")


def test_extract(run, tmp_path):
    run(
        f"extract @records @out --first-day 2019-01-07 --last-day 2019-01-07 --channels {AIR}"
    )
    assert list(pd.read_parquet(tmp_path / "out/extract")[AIR]) == [8, 9]


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    run("stream-status @records @out")
    assert StationStatusStream(spark, str(tmp_path / "out")).result().first().air_c == 9


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream-hourly --partition-days 1", "hours"),
        ("stream-matches --observations @none", "readings"),
        ("stream-alerts --rules @rules.csv --dictionary @dictionary.parquet", "alerts"),
    ],
)
def test_streams_with_options(run, tmp_path, command, table):
    (tmp_path / "none").mkdir()
    dictionary = make_arrow_table(
        "channel string, valid_above double, valid_below double", [(AIR, 0.0, 9.0)]
    )
    pq.write_table(dictionary, tmp_path / "dictionary.parquet")
    run(f"{command} @records @out")
    assert list(tmp_path.glob(f"out/{table}/**/*.parquet"))


def test_named_queries(run, tmp_path, sample_dir, capsys):
    run(f"query station_time_census {sample_dir} --output @out")
    assert pd.read_parquet(tmp_path / "out/station_time_census")["duplicates"].sum() > 0
    with pytest.raises(SystemExit):
        run("query --help")
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_table_files_exports_only_selected_logger_table(run, tmp_path):
    (tmp_path / "raw/007_Table2.dat").write_bytes(
        (tmp_path / "raw/007_Table1.dat").read_bytes()
    )
    run("table-files @raw @out --rules @rules.csv --tables Table2")
    names = sorted(file.name for file in tmp_path.glob("out/*/*.csv"))
    assert names == ["007_Table2_final_output.csv", "007_Table2_ready.csv"]


def test_quarantined_timestamp_outlier_is_reported_as_withdrawn(run, tmp_path):
    outlier_table = make_arrow_table(
        RECORDS_SCHEMA, [make_record(9, slot_time(500), "007", **{AIR: 1})]
    )
    pq.write_table(outlier_table, tmp_path / "records/1.parquet")
    run("grid @records @out --max-pause-days 2")
    assert list(pd.read_parquet(tmp_path / "out/grid/station=007")[AIR]) == [8, 9]
    run("hourly @records @old --rules @rules.csv")
    run("hourly @records @new --rules @rules.csv --quarantine --max-pause-days 2")
    run("changes @new/hourly @new --earlier @old/hourly")
    assert list(pd.read_parquet(tmp_path / "new/stray_times")["status"]) == ["far"]
    assert list(pd.read_parquet(tmp_path / "new/changes")["change"]) == ["withdrawn"]


def test_superseded_lists_stale_partition_directories(run, tmp_path, capsys):
    run("redeliver @raw @out")
    [old_partition] = tmp_path.glob("out/data/*/part=*")
    os.utime(tmp_path / "raw/007_Table1.dat", (0, 2**32))
    run("redeliver @raw @out")
    run("superseded @out")
    assert capsys.readouterr().out.splitlines()[2:] == [str(old_partition)]
