"""Tests for distributed file listing and for writing named output files on the executors."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import expr, unix_seconds

from stationqc.sources import deliveries, listing, named_files
from stationqc.sources.deliveries import read_deliveries
from stationqc.sources.filesystem import Folder, TaskFileSystem
from stationqc.sources.listing import MAX_SUBFOLDERS_PER_TASK, list_files
from stationqc.sources.logger_files import logger_headers, logger_lines
from stationqc.sources.named_files import FileNames, write_csv_files, write_text_files
from tests.building import make_df, tuples
from tests.inspecting import executed_plans

LINES_SCHEMA = "station string, place int, line string"
FLAT_FILE_NAMES = FileNames(["station"], "{station}.txt")


def contents(folder):
    files = (
        file
        for file in folder.rglob("[!._]*")
        if file.is_file() and ".drafts" not in str(file)
    )
    return {str(file.relative_to(folder)): file.read_bytes().decode() for file in files}


def track_py4j_calls(spark, monkeypatch, action):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    with monkeypatch.context() as patch:
        patch.setattr(
            client,
            "send_command",
            lambda command, **kwargs: calls.append(command)
            or original_send(command, **kwargs),
        )
        return action(), sum(command.startswith("c\n") for command in calls)


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a URI for ``tmp_path`` on ViewFs, which Hadoop supports but Arrow does not."""
    mount_table = f"mount{abs(hash(tmp_path))}"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    assert Folder(spark, f"viewfs://{mount_table}/data").exists()
    return f"viewfs://{mount_table}/data"


def test_lists_wide_and_deep_tree_in_parallel(spark, tmp_path):
    names = [
        f"site {n}/year=2020/{n}%é.dat" for n in range(3 * MAX_SUBFOLDERS_PER_TASK)
    ] + ["top", "a/" * 80 + "deep"]
    for size, name in enumerate(
        [*names, ".hidden", "_SUCCESS", "_temporary/0/part", "site 1/new._COPYING_"]
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
        os.utime(tmp_path / name, (0, 1_000_000 + size))
    (tmp_path / "empty folder").mkdir()
    files_df = list_files(spark, str(tmp_path)).select(
        "path", "size", unix_seconds("modified")
    )
    assert tuples(files_df) == sorted(
        (f"file:{tmp_path}/{name}", n, 1_000_000 + n) for n, name in enumerate(names)
    )
    assert len(files_df.inputFiles()) > 2


def test_flat_folder_metadata_lookups_are_split_across_tasks(spark, tmp_path):
    names = [*(f"{i}.dat" for i in range(400)), "below/deep.dat"]
    (tmp_path / "below").mkdir()
    for size, name in enumerate(names):
        (tmp_path / name).write_bytes(bytes(size))
        os.utime(tmp_path / name, (0, 1_000_000 + size))
        (tmp_path / f"{name}.gone").symlink_to(tmp_path / "nothing")
    files_df = list_files(spark, str(tmp_path), lookups=40)
    expected = sorted(
        (f"file:{tmp_path}/{name}", size, 1_000_000 + size)
        for size, name in enumerate(names)
    )
    assert tuples(files_df.select("path", "size", unix_seconds("modified"))) == expected
    sizes_by_task = (
        pq.read_table(part)["size"].drop_null() for part in files_df.inputFiles()
    )
    assert max(map(len, sizes_by_task)) <= 45


def test_listing_that_includes_sizes_needs_no_metadata_lookups(tmp_path, monkeypatch):
    (tmp_path / "raw/below").mkdir(parents=True)
    (tmp_path / "raw/empty").touch()
    (tmp_path / "raw/below/file").write_text("abc")
    remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    monkeypatch.setattr(TaskFileSystem, "_locate", lambda _, path: (remote_fs, path))
    entries = listing._walk(TaskFileSystem(), ["raw"], lookups=0)
    assert {entry.path: entry.size for entry in entries} == {
        "raw/empty": 0,
        "raw/below/file": 3,
    }


def test_driver_py4j_calls_do_not_grow_with_empty_file_count(
    spark, tmp_path, monkeypatch
):
    def count_empty_files():
        return (
            logger_headers(read_deliveries(spark, str(tmp_path)))
            .filter("header IS NULL")
            .count()
        )

    (tmp_path / "0~A_T.dat").touch()
    _, baseline_calls = track_py4j_calls(spark, monkeypatch, count_empty_files)
    for i in range(3000):
        (tmp_path / f"{i}~A_T.dat").touch()
    file_count, calls = track_py4j_calls(spark, monkeypatch, count_empty_files)
    assert file_count == 3000 and 0 < calls <= baseline_calls


def test_empty_folder_has_no_deliveries_and_missing_folder_raises(spark, tmp_path):
    assert logger_lines(read_deliveries(spark, str(tmp_path))).collect() == []
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_deliveries(spark, str(tmp_path / "absent"))


def test_files_with_same_mtime_get_unique_deterministic_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "_TIE_BREAK_RANGE", 64)
    for name, mtime in [
        ("old", 900),
        *((f"S{i}", 1000) for i in range(24)),
        ("new", 1100),
    ]:
        (tmp_path / name).touch()
        os.utime(tmp_path / name, (0, mtime))
    first_run, second_run = (
        tuples(read_deliveries(spark, str(tmp_path)), "file_id", "file_name")
        for _ in range(2)
    )
    assert len(dict(first_run)) == 26 and first_run == second_run
    assert (first_run[0][1], first_run[-1][1]) == ("old", "new")


def test_rejects_duplicate_delivery_numbers(spark, tmp_path):
    for name in ("1~A_T.dat", "1~B_T.dat", "2~A_T.dat"):
        (tmp_path / name).touch()
    with pytest.raises(ValueError, match="1~A_T.dat and .*1~B_T.dat"):
        read_deliveries(spark, str(tmp_path))


def test_lines_are_written_byte_for_byte_and_in_order(spark, tmp_path):
    lines = [
        "",
        " padded ",
        "a\r",
        '"quoted,"',
        "\ufdd0\ufdd1\x00\\",
        *map(str, range(500)),
    ]
    rows = [
        (station, position, line)
        for position, line in enumerate(lines)
        for station in "AB"
    ]
    write_text_files(
        make_df(spark, LINES_SCHEMA, rows[::-1]).repartition(4),
        str(tmp_path / "out"),
        FLAT_FILE_NAMES,
        ["place"],
    )
    assert contents(tmp_path / "out") == dict.fromkeys(
        ["A.txt", "B.txt"], "\n".join(lines) + "\n"
    )
    assert not list(tmp_path.rglob(".drafts*"))


@pytest.mark.parametrize(
    "write, header, record",
    [(write_text_files, "", "é{0}\n"), (write_csv_files, "place,line\n", "{0},é{0}\n")],
)
def test_large_file_write_is_split_across_tasks(
    spark, tmp_path, monkeypatch, write, header, record
):
    session = spark.newSession()
    sizes = {"A": 1, "HOT": 12_000, "Z": 40}
    part_row_counts = []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    original_rename = named_files._rename_drafts

    def count_rows_and_rename(*args):
        part_row_counts.extend(
            part.read_bytes().count(b"\n") for part in tmp_path.rglob("part-*")
        )
        original_rename(*args)

    monkeypatch.setattr(named_files, "_rename_drafts", count_rows_and_rename)
    rows = [
        (station, position, f"é{position}")
        for station, size in sizes.items()
        for position in range(size)
    ]
    write(
        make_df(session, LINES_SCHEMA, rows[::-1]).repartition(4),
        str(tmp_path / "out"),
        FLAT_FILE_NAMES,
        ["place"],
    )
    expected = {
        f"{station}.txt": header + "".join(map(record.format, range(size)))
        for station, size in sizes.items()
    }
    assert contents(tmp_path / "out") == expected
    assert max(part_row_counts) < sizes["HOT"] / 4 and not list(
        tmp_path.rglob(".drafts*")
    )


def test_concatenating_parts_is_atomic_and_idempotent(tmp_path):
    parts = [f"file:{tmp_path}/.drafts/{i}" for i in range(2)]
    target = f"file:{tmp_path}/name"
    (tmp_path / ".drafts").mkdir()
    (tmp_path / ".drafts/0").write_text("header\n0\n")
    (tmp_path / "name").write_text("old")
    with pytest.raises(OSError):
        TaskFileSystem().join(parts, target, header_lines=1)
    assert contents(tmp_path) == {"name": "old"}
    (tmp_path / ".drafts/1").write_text("header\n1\n")
    for _ in range(2):
        TaskFileSystem().join(parts, target, header_lines=1)
        assert contents(tmp_path) == {"name": "header\n0\n1\n"}


def test_file_names_escape_only_unsafe_characters(spark, tmp_path):
    escaped_names = {
        "é 7+=?": "é 7+=?",
        "../x": "%2E.%2Fx",
        "_a": "%5Fa",
        "%5Fa": "%255Fa",
        "c:d": "c%3Ad",
        "a": "a",
        "A": "A",
    }
    df = make_df(
        spark, LINES_SCHEMA, [(station, 0, station) for station in [*escaped_names, ""]]
    )
    write_text_files(df, str(tmp_path / "out"), FLAT_FILE_NAMES, ["place"])
    assert contents(tmp_path / "out") == {
        f"{name}.txt": f"{key}\n" for key, name in escaped_names.items()
    } | {"%2Etxt": "\n"}


@pytest.mark.parametrize("stop", ["writing", "renaming"])
def test_interrupted_write_leaves_no_partial_output_files(
    spark, tmp_path, monkeypatch, stop
):
    def make_lines_df(text):
        return make_df(
            spark,
            LINES_SCHEMA,
            [(station, position, text) for station in "ABCD" for position in range(3)],
        )

    folder = tmp_path / "out"
    new_df = make_lines_df("new")
    write_text_files(make_lines_df("old"), str(folder), FLAT_FILE_NAMES, ["place"])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        if stop == "writing":
            new_df = new_df.withColumn(
                "line",
                expr("if(station = 'C' AND place = 2, raise_error('stopped'), line)"),
            )
        original_rename = named_files._rename_drafts

        def rename_with_failure(session, staging, get_target):
            original_rename(
                session,
                staging,
                lambda path: {}["stopped"] if "station=C" in path else get_target(path),
            )

        patch.setattr(named_files, "_rename_drafts", rename_with_failure)
        write_text_files(
            new_df, str(folder), FLAT_FILE_NAMES, ["place"], keep_other_files=True
        )
    actual = contents(folder)
    assert (
        len(actual) == 4
        and actual["C.txt"] == "old\n" * 3
        and set(actual.values()) <= {"old\n" * 3, "new\n" * 3}
    )
    write_text_files(
        make_lines_df("new").filter("station != 'A'"),
        str(folder),
        FLAT_FILE_NAMES,
        ["place"],
    )
    assert contents(folder) == dict.fromkeys(["B.txt", "C.txt", "D.txt"], "new\n" * 3)


def test_rename_is_idempotent_on_task_retry(tmp_path):
    (tmp_path / "draft").write_text("whole")
    for _ in range(2):
        TaskFileSystem().rename(
            f"file:{tmp_path}/draft", f"file:{tmp_path}/folder/name"
        )
    assert contents(tmp_path) == {"folder/name": "whole"}
    with pytest.raises(OSError):
        TaskFileSystem().rename(f"file:{tmp_path}/draft", f"file:{tmp_path}/other")


def test_write_shuffles_rows_once_and_rejects_unmanaged_folders(spark, tmp_path):
    df = make_df(spark, LINES_SCHEMA, [("A", 0, "a")])
    plans = executed_plans(
        spark,
        lambda: write_text_files(df, str(tmp_path / "out"), FLAT_FILE_NAMES, ["place"])
        or df,
    )
    shuffled_columns = [
        set(
            re.findall(
                r"\) Exchange\nInput \[\d+\]: \[(.*)\]", re.sub(r"#\d+L?", "", plan)
            )
        )
        for plan in plans
    ]
    assert list(filter(None, shuffled_columns)) == [
        {"station, place, line"},
        {"path, folder"},
    ]
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError, match="left alone"):
        write_text_files(
            df,
            str(tmp_path / "theirs"),
            FLAT_FILE_NAMES,
            ["place"],
            keep_other_files=True,
        )


def test_reads_and_writes_hadoop_only_file_system(spark, tmp_path, mounted):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/1~A_T.dat").write_text("TIMESTAMP,x", encoding="utf-16")
    (tmp_path / "raw/2~B_T.dat").touch()
    headers_df = logger_headers(read_deliveries(spark, f"{mounted}/raw"))
    assert tuples(headers_df, "file_id", "station", "header") == [
        (1, "A", ["TIMESTAMP", "x"]),
        (2, "B", None),
    ]
    for rows in ([("A", 0, "old"), ("B", 0, "old")], [("A", 0, "new")]):
        write_text_files(
            make_df(spark, LINES_SCHEMA, rows),
            f"{mounted}/out",
            FLAT_FILE_NAMES,
            ["place"],
            keep_other_files=True,
        )
    assert contents(tmp_path / "out") == {"A.txt": "new\n", "B.txt": "old\n"}


def test_text_write_skips_driver_commit_and_matches_spark_partition_paths(
    spark, tmp_path
):
    stations = ["", "é 7+", *(f"a{char}b" for char in "\"#%'*/:=?\\{}[]^|<~\t\x7f")]
    df = make_df(spark, LINES_SCHEMA, [(station, 0, station) for station in stations])
    file_names = FileNames(["station"], "x", 1)
    plans = executed_plans(
        spark,
        lambda: write_text_files(df, str(tmp_path / "out"), file_names, ["place"])
        or df,
    )
    assert not any(
        "InsertIntoHadoopFsRelation" in plan and "rangepartitioning" in plan
        for plan in plans
    )
    df.drop("place").write.partitionBy("station").text(str(tmp_path / "plain"))
    expected = {
        f"{os.path.dirname(name)}/x": text
        for name, text in contents(tmp_path / "plain").items()
    }
    assert contents(tmp_path / "out") == expected and len(expected) == len(stations)
