"""Compare chunked reads with whole-file reads. All files are synthetic and deliberately malformed."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import octet_length, spark_partition_id

from stationqc.channels import AIR, HUMIDITY
from stationqc.jobs import ingest
from stationqc.sources import logger_files as raw
from stationqc.sources.boundaries import scan_csv_records, scan_utf16_lines
from stationqc.sources.deliveries import read_deliveries
from stationqc.sources.pieces import SPLIT_BYTES_SETTING, split_into_chunks
from stationqc.sources.station_csv import parse_csv, read_csv_files, find_rejected_files
from tests.building import make_df, logger_files, make_logger_text, slot_time, tuples
from tests.inspecting import executed_plans

QUOTED_FIELD_PATTERN = re.compile(rb'"(?:[^"]|"")*+"(?=,|\r?\n|\Z)')


def session_with_split_bytes(spark, split_bytes):
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_SETTING, split_bytes)
    return session


def reference_record_starts(data):
    """Return the byte offset of each CSV record by scanning the fields sequentially."""
    starts = []
    offset = 3 * data.startswith("\ufeff".encode())
    at_line_start = True
    while offset < len(data):
        if at_line_start and not data.startswith((b"\n", b"\r\n"), offset):
            starts.append(offset)
        quoted_field = QUOTED_FIELD_PATTERN.match(data, offset)
        separator = re.compile(rb"[,\n]|\Z").search(
            data, quoted_field.end() if quoted_field else offset
        )
        offset = separator.end()
        at_line_start = separator[0] == b"\n"
    return starts


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from([*'"",\n\ra\ufeff', '","', '\n"']), max_size=30),
    st.integers(1, 12),
)
def test_csv_range_scans_match_sequential_scan(tokens, split):
    data = "".join(tokens).encode()
    scans = [
        scan_csv_records(pa.BufferReader(data), offset, offset + split, len(data))
        for offset in range(0, len(data), split)
    ]
    starts, in_quotes = [], False
    for next_index, scan in enumerate(scans, start=1):
        quote_closes = next(
            (later.closes for later in scans[next_index:] if later.closes is not None),
            False,
        )
        starts += scan.starts[2 * in_quotes + quote_closes].tolist()
        in_quotes = scan.leaves_open[in_quotes]
    assert starts == reference_record_starts(data)


@given(
    st.text("\n\r\u0a00\u010a😀", max_size=20),
    st.sampled_from(["le", "be"]),
    st.integers(1, 6),
    st.booleans(),
)
def test_utf16_range_scans_match_only_aligned_line_feeds(
    text, byte_order, code_units, is_truncated
):
    data = ("\ufeff" + text).encode(f"utf-16-{byte_order}") + b"\n" * is_truncated
    codec = f"utf-16-{byte_order}"
    offsets = range(0, len(data), 2 * code_units)
    scans = [
        scan_utf16_lines(
            pa.BufferReader(data), offset, offset + 2 * code_units, len(data)
        )
        for offset in offsets
    ]
    line_ends = [
        2 + len(text[: match.end()].encode(codec)) for match in re.finditer("\n", text)
    ]
    assert [start for scan in scans for start in scan.starts[0]] == [
        0,
        *(end for end in line_ends if end < len(data)),
    ]


@pytest.fixture(scope="module")
def raw_files(tmp_path_factory):
    rng = random.Random(4)
    folder = tmp_path_factory.mktemp("raw")
    files = []
    for file_id in range(24):
        lines = [
            rng.choice(
                [f'"{slot_time(n)},{n}😀"', f"{slot_time(n)},\ud83d", "", "x" * 300]
            )
            for n in range(file_id)
        ]
        text = "banner\n" * (file_id % 2) + make_logger_text(
            '"TIMESTAMP,""AirTC_10ft_Avg"""', *lines
        )
        text = "\ufeff" * (file_id % 4 != 3) + text.replace(
            "\n", rng.choice(["\n", "\r\n"])
        )
        data = text.encode(
            "utf-16-be" if file_id % 4 == 0 else "utf-16-le", "surrogatepass"
        )
        files.append((file_id, "A_T.dat", data[: len(data) - rng.randrange(4)]))
    files += [
        (file_id, "B_T.dat", data)
        for file_id, data in enumerate([b"", b"\xff", b"\n\0", b"a\0" * 999], start=90)
    ]
    for file_id, name, data in files:
        (folder / f"{file_id}~{name}").write_bytes(data)
    return str(folder), files


@pytest.mark.parametrize(("split", "skip_lines"), [(13, 4), (150, 1), (700, 9)])
def test_logger_parsing_is_independent_of_split_size(
    spark, raw_files, split, skip_lines
):
    chunked_df = read_deliveries(session_with_split_bytes(spark, split), raw_files[0])
    whole_df = logger_files(spark, *raw_files[1])
    assert tuples(raw.logger_lines(chunked_df)) == tuples(raw.logger_lines(whole_df))
    assert tuples(raw.rejected_lines(chunked_df, skip_lines)) == tuples(
        raw.rejected_lines(whole_df, skip_lines)
    )
    records, headers = raw.materialize_records_and_headers(chunked_df, skip_lines)
    columns = ["file_id", "line_no", "ts", AIR]
    assert (
        tuples(records, *columns)
        == tuples(raw.logger_records(whole_df, skip_lines=skip_lines), *columns)
        != []
    )
    assert tuples(headers, "file_id", "header") == tuples(
        raw.logger_headers(whole_df), "file_id", "header"
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    text = make_logger_text(
        "TIMESTAMP,AirTC_10ft_Avg", *(f"{slot_time(n)},{n}" for n in range(60_000))
    )
    (tmp_path / "A_T.dat").write_text(text, encoding="utf-16")
    files = read_deliveries(session_with_split_bytes(spark, 200_000), str(tmp_path))
    chunks = (
        split_into_chunks(files, scan_utf16_lines, 2)
        .select(spark_partition_id(), octet_length("payload"))
        .collect()
    )
    assert (
        len({partition_id for partition_id, _ in chunks}) > 1
        and max(size for _, size in chunks) < 200_100
    )
    summary_df = raw.logger_records(files).selectExpr(
        "count(*)", f"bool_and(line_no = {AIR} + 5)"
    )
    assert tuples(summary_df) == [(60_000, True)]


def test_ignores_data_appended_after_file_listing(spark, tmp_path):
    (tmp_path / "A_T.dat").write_text("first\n", encoding="utf-16")
    files = read_deliveries(spark, str(tmp_path))
    (tmp_path / "A_T.dat").write_text("first\nsecond\n", encoding="utf-16")
    assert tuples(raw.logger_lines(files), "line") == [("first",)]


@pytest.fixture(scope="module")
def csv_files(tmp_path_factory):
    rng = random.Random(8)
    folder = tmp_path_factory.mktemp("csv")
    files = []
    remarks = [
        "",
        "plain",
        'NAN"',
        '"a,\nb"',
        '"\n\n"',
        '"say ""x""\r\n"',
        '","',
        f'"\n{slot_time(0)},1\n"',
    ]
    for csv_id in range(16):
        index_prefix = "0," * (csv_id % 2)
        lines = [rng.choice(['"re\nmark"', '"remark', "remark"]) + ",TIMESTAMP,RH_10ft"]
        choices = remarks + ['"open'] * (csv_id > 11)
        lines += [
            f"{rng.choice(choices)},{slot_time(n)},{n}" for n in range(4 * csv_id)
        ]
        text = "\n" * (csv_id % 3) + "".join(
            index_prefix + line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines
        )
        files.append(
            (
                csv_id,
                "A_T_legacy.dat" if index_prefix else "A_T_ready.csv",
                text[: len(text) - csv_id % 4],
            )
        )
        (folder / f"{csv_id}~{files[-1][1]}").write_bytes(
            ("\ufeff" * (csv_id % 5 == 0) + files[-1][2]).encode()
        )
    return str(folder), files


@pytest.mark.parametrize("split", [6, 50, 333])
def test_csv_parsing_is_independent_of_split_size(spark, csv_files, split):
    chunked_df = parse_csv(
        read_csv_files(session_with_split_bytes(spark, split), csv_files[0]), [HUMIDITY]
    )
    whole_df = parse_csv(
        make_df(
            spark, "csv_id bigint, file_name string, csv_text string", csv_files[1]
        ),
        [HUMIDITY],
    )
    expected = tuples(whole_df.filter("row_no IS NOT NULL"))
    assert (
        tuples(chunked_df.filter("row_no IS NOT NULL")) == expected
        and sum(row[-1] is not None for row in expected) > 150
    )
    assert tuples(find_rejected_files(chunked_df)) == tuples(
        find_rejected_files(whole_df)
    )


def test_load_reads_and_parses_each_csv_file_once(spark, csv_files, tmp_path):
    plans = executed_plans(
        spark, lambda: ingest.load_csv_folder(spark, csv_files[0], str(tmp_path))
    )
    assert [
        sum(step in plan for plan in plans)
        for step in ("_read_pieces", "regexp_extract_all")
    ] == [1, 1]
