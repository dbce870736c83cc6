"""Tests for the stores under interruptions, replays and redeliveries, using synthetic files and records."""

import random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from stationqc.channels import AIR, HUMIDITY
from stationqc.jobs.archive import CleanedFiles, LoggerArchive
from stationqc.jobs.reading_store import ReadingStore
from stationqc.sources import keyed
from stationqc.sources.deliveries import read_deliveries
from stationqc.sources.filesystem import Folder
from stationqc.sources.keyed import MAX_FOLDERS, KeyedTable, get_covering_periods
from stationqc.sources.logger_files import logger_records
from stationqc.sources.scratch import materialize, get_shared_folder
from stationqc.sources.versioned import (
    DEFAULT_RETAINED_VERSIONS,
    ByTime,
    VersionedTable,
    get_distinct_partitions,
)
from tests.building import (
    column,
    make_df,
    logger_files,
    make_logger_text,
    make_record,
    records,
    slot_time,
    tuples,
)
from tests.inspecting import physical_plan, count_rows_per_file

SERIES_SCHEMA = "station string, ts timestamp_ntz, x double"
NEXT_YEAR_SLOT = 52_560


def text(*slots):
    return make_logger_text(
        "TIMESTAMP,AirTC_10ft_Avg", *(f"{slot_time(slot)},{slot}" for slot in slots)
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_requires_configured_shared_folder():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "first")


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SERIES_SCHEMA, ByTime())
    df = make_df(
        spark,
        SERIES_SCHEMA,
        [("A", slot_time(0), 1.0), ("A", slot_time(NEXT_YEAR_SLOT), 2.0)],
    )
    first_partition, second_partition = get_distinct_partitions(df, table.layout.part())
    assert table.read().count() == 0
    table.replace([first_partition, second_partition], df)
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            [first_partition],
            table.read([first_partition]).withColumn(
                "x", raise_error("stopped").cast("double")
            ),
        )
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace([first_partition], df)
    assert tuples(
        VersionedTable(spark, str(tmp_path), SERIES_SCHEMA, ByTime()).read()
    ) == tuples(df)

    table.replace([first_partition], df.limit(0))
    assert column(table.read(), "x") == [2]
    assert len(table.superseded()) == 3
    with pytest.raises(ValueError, match="laid out"):
        VersionedTable(spark, str(tmp_path), SERIES_SCHEMA, ByTime(days=1))


def test_current_returns_latest_of_many_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SERIES_SCHEMA, ByTime())
    for batch_id in range(1, 12):
        table.replace([], make_df(spark, SERIES_SCHEMA), batch_id=batch_id)
        assert (
            VersionedTable(spark, str(tmp_path), SERIES_SCHEMA, ByTime())
            .current()
            .batch_id
            == batch_id
        )


def test_upsert_keeps_highest_seq_and_ignores_replays(spark, tmp_path):
    def make_batch(*rows):
        return records(
            spark,
            [
                make_record(seq, slot_time(slot), **{AIR: air})
                for seq, slot, air in rows
            ],
        )

    store = ReadingStore(spark, str(tmp_path), [AIR])
    first_batch_df = make_batch((5, 0, 1), (6, 1, 2), (7, NEXT_YEAR_SLOT, 3))
    store.upsert(first_batch_df)
    files_before = set(store.readings().inputFiles())
    version = store.upsert(
        make_batch((4, 0, 9), (8, 1, "NAN"), (1, 2, 4), (2, NEXT_YEAR_SLOT, 9))
    )
    assert store.upsert(first_batch_df) is None
    assert [row[2:] for row in tuples(store.with_actions(version))] == [
        (5, "kept", 1),
        (8, "updated", None),
        (1, "inserted", 4),
        (7, "kept", 3),
    ]
    added_files = set(store.readings().inputFiles()) - files_before
    assert (
        files_before < set(store.readings().inputFiles())
        and spark.read.parquet(*added_files).count() == 2
    )
    assert set(column(store.with_actions(None), "action")) == {"kept"}


def test_keyed_table_matches_dict_across_deletes_and_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_FOLDERS", 2)
    rng = random.Random(3)
    table = KeyedTable(
        spark, str(tmp_path), SERIES_SCHEMA, ["station", "ts"], ByTime(days=1)
    )
    keys = [("A", slot_time(30 * n)) for n in range(8)]
    expected = {key: 0.0 for key in keys} | {
        (str(n), slot_time(0)): rng.random() for n in range(2000)
    }
    table.update(
        make_df(spark, SERIES_SCHEMA, [(*key, x) for key, x in expected.items()])
    )
    for i in range(7):
        upserts, deleted_keys = dict.fromkeys(
            rng.sample(keys, 2), float(i)
        ), rng.sample(keys, 3)
        table.update(
            make_df(spark, SERIES_SCHEMA, [(*key, x) for key, x in upserts.items()]),
            make_df(spark, SERIES_SCHEMA, deleted_keys),
        )
        expected = {
            key: x for key, x in expected.items() if key not in deleted_keys
        } | upserts
        assert tuples(table.read()) == sorted((*key, x) for key, x in expected.items())
    assert table.update(make_df(spark, SERIES_SCHEMA)) is None


def test_covering_periods_are_bounded_and_pushed_down(spark, tmp_path):
    df = make_df(
        spark,
        SERIES_SCHEMA,
        [("A", slot_time(n * n), 0.0) for n in range(60)]
        + [("A", slot_time(NEXT_YEAR_SLOT), 1.0)],
    )
    table = KeyedTable(spark, str(tmp_path), SERIES_SCHEMA, ["station", "ts"], ByTime())
    table.update(df)
    assert len(get_covering_periods(df)) == keyed.MAX_PERIODS
    assert tuples(table.read_during(get_covering_periods(df))) == tuples(df)
    latest_df = table.read_during(get_covering_periods(df.filter("x = 1")))
    assert len(latest_df.inputFiles()) == 1
    assert "GreaterThanOrEqual(ts,2020-01-07T00:00)" in physical_plan(
        latest_df, "formatted"
    )


def test_small_upserts_have_bounded_write_amplification_and_storage(spark, tmp_path):
    def make_batch(*slots):
        return records(
            spark,
            [
                make_record(n, slot_time(n), str(s), **{AIR: n * s})
                for n in slots
                for s in range(20)
            ],
        )

    store = ReadingStore(spark, str(tmp_path), [AIR])
    store.upsert(make_batch(*range(1000)))
    initial_counts = count_rows_per_file(tmp_path)
    written_counts = {}
    for slot in range(1000, 1050):
        store.upsert(make_batch(slot))
        written_counts |= count_rows_per_file(tmp_path)
    assert initial_counts.keys() <= count_rows_per_file(tmp_path).keys()
    assert sum(written_counts.values()) - 20_000 < 5 * 50 * 20
    assert len(count_rows_per_file(tmp_path)) <= MAX_FOLDERS + DEFAULT_RETAINED_VERSIONS
    assert len(list(tmp_path.glob("versions/*.json"))) == DEFAULT_RETAINED_VERSIONS
    assert store.readings().count() == 21_000


def test_writer_never_deletes_files_from_another_writer(spark, tmp_path):
    df = make_df(spark, SERIES_SCHEMA, [("A", slot_time(0), 1.0)])
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path), SERIES_SCHEMA, ByTime()) for _ in range(2)
    )
    partitions = get_distinct_partitions(df, first_writer.layout.part())
    first_writer.replace(partitions, df)
    (file,) = count_rows_per_file(tmp_path)
    for _ in range(DEFAULT_RETAINED_VERSIONS + 2):
        second_writer.replace(partitions, df)
    assert (
        str(file.parent) in second_writer.superseded()
        and len(count_rows_per_file(tmp_path)) == DEFAULT_RETAINED_VERSIONS + 1
    )


def test_merge_files_replaces_whole_rows_and_is_idempotent(spark, tmp_path):
    store = ReadingStore(spark, str(tmp_path), [AIR, HUMIDITY])
    store.upsert(
        records(
            spark,
            [make_record(n, slot_time(n), **{AIR: 9, HUMIDITY: 50}) for n in range(2)],
        )
    )
    files_df = logger_files(
        spark,
        (2, "A_T.dat", text(1, 2)),
        (1, "A_T.dat", text(1).replace(",1\n", ",77\n")),
    )
    version = store.merge_files(files_df)
    assert [row[3:] for row in tuples(store.with_actions(version, "replaced"))] == [
        ("kept", 9, 50),
        ("replaced", 1, None),
        ("inserted", 2, None),
    ]
    merged_rows = tuples(store.readings())
    store.merge_files(files_df)
    assert tuples(store.readings()) == merged_rows


@pytest.mark.parametrize("stop_at", [1, 2])
def test_interrupted_archive_load_resumes_without_loss_or_duplicates(
    spark, tmp_path, stop_at
):
    def interrupt(batch_number, total):
        if batch_number == stop_at:
            raise InterruptedError

    payloads = [text(0), b"", text(0, 1), text(0)]
    files_df = logger_files(
        spark,
        *(
            (file_id, "A_T.dat", payload)
            for file_id, payload in enumerate(payloads, start=1)
        ),
    )
    archive = LoggerArchive(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        archive.load(files_df, "stopped", batches=2, on_written=interrupt)
    assert archive.records().count() == stop_at - 1
    assert archive.load(files_df, "restart") == (4 if stop_at == 1 else 2)
    assert archive.load(files_df, "idle") == 0
    assert tuples(archive.contents(), "file_id", "records") == [
        (1, 1),
        (2, 0),
        (3, 2),
        (4, 1),
    ]


@pytest.mark.parametrize(
    ("kind", "arguments"), [(LoggerArchive, ["run"]), (CleanedFiles, [])]
)
def test_already_loaded_file_is_never_reopened(spark, tmp_path, kind, arguments):
    store = kind(spark, str(tmp_path / "store"))
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "2~A_T.dat").write_text(text(0), encoding="utf-16")
    assert store.load(read_deliveries(spark, str(raw_dir)), *arguments) == 1
    for name, payload in {"1~B_T.dat": text(1), "3~C_T.dat": text(2)}.items():
        (raw_dir / name).write_text(payload, encoding="utf-16")
    (raw_dir / "4~D_T.dat").touch()
    files_df = read_deliveries(spark, str(raw_dir))
    # Truncate the file after listing it so that any further read fails.
    (raw_dir / "2~A_T.dat").write_bytes(b"")
    with pytest.raises(Exception, match="has become shorter"):
        logger_records(files_df).collect()
    assert store.load(files_df, *arguments) == 3
    assert store.records().count() == 3


def test_files_are_bundled_and_only_affected_bundles_are_rewritten(spark, tmp_path):
    store = CleanedFiles(spark, str(tmp_path), bundle_files=25)
    store.load(
        logger_files(spark, *((n, f"S{n}_T.dat", text(0, 1)) for n in range(100)))
    )
    files_before = set(store.records().inputFiles())
    store.load(logger_files(spark, (100, "S7_T.dat", text(5))))
    files_after = set(store.records().inputFiles())
    assert (len(files_before), len(files_before - files_after)) == (4, 1)
    stored_ids = {
        n
        for file in files_after
        for n in pq.read_table(file, partitioning=None)["file_id"].to_pylist()
    }
    assert stored_ids == set(range(101)) - {7}


def test_only_newer_delivery_replaces_output_for_same_file_name(spark, tmp_path):
    store = CleanedFiles(spark, str(tmp_path))
    initial_df = logger_files(
        spark,
        (2, "A_T.dat", text(0, 1)),
        (3, "a_T.dat", text(2)),
        (4, "B/x_T.dat", text(3)),
    )
    assert store.load(initial_df.filter("file_id = 3")) + store.load(initial_df) == 3
    files_before = set(store.records().inputFiles())
    assert (
        store.load(
            logger_files(
                spark,
                (5, "A_T.dat", text(7)),
                (1, "a_T.dat", text(8)),
                (6, "B/x_T.dat", b""),
            )
        )
        == 2
    )
    assert store.load(initial_df) == 0
    assert tuples(store.records(), "file_name", "file_id", AIR) == [
        ("A_T.dat", 5, "7"),
        ("a_T.dat", 3, "2"),
    ]
    assert len(files_before & set(store.records().inputFiles())) == 1


def test_replaced_rows_are_purged_and_unrelated_folders_are_preserved(spark, tmp_path):
    (tmp_path / "data/notes").mkdir(parents=True)
    (tmp_path / "data/notes/mine.txt").write_text("not the store's")
    store = CleanedFiles(spark, str(tmp_path), bundle_files=2)
    store.load(logger_files(spark, *((n, f"S{n}_T.dat", text(0, 1)) for n in range(8))))
    store.load(logger_files(spark, (8, "S1_T.dat", text(5)), (9, "S6_T.dat", b"")))
    ids_on_disk = {
        n
        for file in count_rows_per_file(tmp_path)
        for n in pq.ParquetFile(file).read()["file_id"].to_pylist()
    }
    assert ids_on_disk == set(range(10)) - {1, 6} and store.records().count() == 13
    assert (tmp_path / "data/notes/mine.txt").exists()
