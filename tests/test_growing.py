"""Tests comparing incremental loads of growing files with full loads. All files, including corrupt ones, are synthetic."""

import os
import random

import pyarrow as pa
import pytest

from stationqc.channels import AIR
from stationqc.cli import main
from stationqc.jobs.growing import GrowingFiles, IncrementalLoadStats
from stationqc.sources import bookmarks
from stationqc.sources.bookmarks import CHECKSUM_BYTES, continues, compute_bookmark
from stationqc.sources.deliveries import read_deliveries
from stationqc.sources.logger_files import logger_records
from stationqc.sources.pieces import SPLIT_BYTES_SETTING
from tests.building import (
    write_logger_file,
    logger_files,
    make_logger_text,
    slot_time,
    tuples,
)

HEADER = '"TIMESTAMP,""RECORD"",""AirTC_10ft_Avg"""'
LINES = [
    f'"{slot_time(0)},0,1.5"',
    "",
    f"{slot_time(1)},1,\u0a0a\u0a00\U0001f321",
    "no time",
    f"{slot_time(2)},2,-12",
]


def make_payload(charset, line_ending, header=HEADER):
    return (
        "\ufeff" + make_logger_text(header, *LINES).replace("\n", line_ending)
    ).encode(charset)


def append(path, text):
    with path.open("ab") as file:
        return file.write(text.encode("utf-16-le"))


@pytest.mark.parametrize("charset", ["utf-16-le", "utf-16-be"])
@pytest.mark.parametrize("search_bytes", [2, 16, 4096])
def test_bookmark_points_after_last_newline_for_any_file_size(
    monkeypatch, charset, search_bytes
):
    monkeypatch.setattr(bookmarks, "_SEARCH_BYTES", search_bytes)
    data = make_payload(charset, "\r\n")
    for size in range(len(data) + 1):
        line_ends = [
            end
            for end in range(2, size + 1, 2)
            if data[end - 2 : end] == "\n".encode(charset)
        ]
        bookmark = compute_bookmark(pa.BufferReader(data[:size]), size)
        assert bookmark[:2] == (
            (line_ends[-1], line_ends[1]) if len(line_ends) >= 2 else (0, 0)
        )
        assert bookmark == compute_bookmark(pa.BufferReader(data), size)
        assert continues(pa.BufferReader(data), len(data), bookmark)


def test_bookmark_is_invalidated_by_head_or_tail_change_or_truncation():
    data = make_logger_text(HEADER, *LINES * 500).encode("utf-16")
    bookmark = compute_bookmark(pa.BufferReader(data), len(data))
    for modified in (
        data[:9] + b"x" + data[10:],
        data[:-9] + b"x" + data[-8:],
        data[:-1],
    ):
        assert not continues(pa.BufferReader(modified), len(modified), bookmark)


@pytest.mark.parametrize(
    "session_name, split_bytes, skip_lines",
    [("spark", 1 << 20, 4), ("spark_at_scale", 90, 1)],
)
def test_incremental_load_matches_full_load_at_every_byte_offset(
    request, tmp_path, session_name, split_bytes, skip_lines
):
    session = request.getfixturevalue(session_name)
    rng = random.Random(3)
    request.addfinalizer(lambda: session.conf.unset(SPLIT_BYTES_SETTING))
    session.conf.set(SPLIT_BYTES_SETTING, split_bytes)
    payloads = (
        make_payload("utf-16-le", "\r\n", f"banner\n{HEADER}"),
        make_payload("utf-16-be", "\n", f"{HEADER}\n{LINES[0]}")[:-2],
    )
    snapshots = [
        (data[:offset], data[: offset + rng.randrange(80)], data)
        for data in payloads
        for offset in range(len(data))
    ]
    (tmp_path / "raw").mkdir()
    for contents in zip(*snapshots):
        for file_id, data in enumerate(contents):
            (tmp_path / f"raw/{file_id}~A_T.dat").write_bytes(data)
        loader = GrowingFiles(session, str(tmp_path / "store"))
        assert loader.load(str(tmp_path / "raw"), skip_lines).restarted == 0
        files_df = logger_files(
            session,
            *((file_id, "A_T.dat", data) for file_id, data in enumerate(contents)),
        )
        expected = tuples(logger_records(files_df, skip_lines=skip_lines))
        assert expected and tuples(loader.records()) == expected


def test_only_appended_bytes_are_read(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    loader = GrowingFiles(spark, str(tmp_path / "store"))
    write_logger_file(raw_dir, "A_T.dat", *((slot, slot) for slot in range(1000)))
    write_logger_file(raw_dir, "B_T.dat", (0, 5))
    os.utime(raw_dir / "A_T.dat", (0, 1000))
    assert loader.load(str(raw_dir)) == (
        2,
        sum(file.stat().st_size for file in raw_dir.iterdir()),
        0,
    )
    assert loader.load(str(raw_dir)) == IncrementalLoadStats()
    with (raw_dir / "A_T.dat").open("r+b") as file:
        file.seek(CHECKSUM_BYTES)
        file.write(bytes(2 * CHECKSUM_BYTES))
    appended_bytes = append(raw_dir / "A_T.dat", f"{slot_time(1000)},1000,1000\n")
    assert loader.load(str(raw_dir)) == (1, appended_bytes, 0)
    file_id = dict(
        tuples(read_deliveries(spark, str(raw_dir)), "file_name", "file_id")
    )["A_T.dat"]
    actual = tuples(loader.records().filter("station = 'A'"), "file_id", "line_no", AIR)
    assert actual == [(file_id, slot + 5, str(slot)) for slot in range(1001)]


def test_records_of_deleted_or_rotated_files_are_retained_unless_delivery_number_is_reused(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    loader = GrowingFiles(spark, str(tmp_path / "store"))
    for name in ("GONE_T.dat", "ROTATED_T.dat", "7~NUMBERED_T.dat"):
        write_logger_file(raw_dir, name, (0, "old"), (1, "old"))
        os.utime(raw_dir / name, (0, 1000))
    loader.load(str(raw_dir))
    (raw_dir / "GONE_T.dat").unlink()
    write_logger_file(raw_dir, "ROTATED_T.dat", (2, "new"), (3, "new"))
    write_logger_file(raw_dir, "7~NUMBERED_T.dat", (2, "new"))
    assert loader.load(str(raw_dir)).restarted == 2
    expected = [("GONE", "old"), ("ROTATED", "old"), ("ROTATED", "new")] * 2 + [
        ("NUMBERED", "new")
    ]
    actual = tuples(loader.records(), "station", AIR, "file_id", "line_no")
    assert [row[:2] for row in actual] == sorted(expected) and len(
        {row[2:] for row in actual}
    ) == len(expected)


def test_interrupted_load_commits_nothing_and_next_load_recovers(
    spark, tmp_path, monkeypatch, capsys
):
    raw_dir = tmp_path / "raw"
    loader = GrowingFiles(spark, str(tmp_path / "store"))
    write_logger_file(raw_dir, "A_T.dat", (0, 1))
    with monkeypatch.context() as patch, pytest.raises(KeyError, match="stopped"):
        patch.setattr(GrowingFiles, "_enter", lambda *_: {}["stopped"])
        loader.load(str(raw_dir))
    assert list(tmp_path.glob("store/lines/*/part-*")) and loader.records().isEmpty()
    append(raw_dir / "A_T.dat", f"{slot_time(1)},1,2\n")
    main(["tail", str(raw_dir), str(tmp_path / "store")])
    assert capsys.readouterr().out.startswith("1 files")
    assert tuples(loader.records(), "line_no", AIR) == [(5, "1"), (6, "2")]


def test_empty_folder_loads_nothing_and_missing_folder_raises(spark, tmp_path):
    loader = GrowingFiles(spark, str(tmp_path / "store"))
    assert (
        loader.load(str(tmp_path)) == IncrementalLoadStats()
        and loader.records().isEmpty()
    )
    with pytest.raises(NotADirectoryError):
        loader.load(str(tmp_path / "absent"))
    with pytest.raises(SystemExit, match="absent is no folder"):
        main(["tail", str(tmp_path / "absent"), str(tmp_path / "store")])
