"""Parse raw logger files: UTF-16 text with stray quotes, varying column order and truncated endings.

All readers take a DataFrame of files with ``file_id``, ``file_name`` and ``payload``. Parsing needs no shuffle
or Python UDF, so it works in both batch and streaming jobs. They also accept a folder listing, in which case
the files are read in chunks. Each line carries its file's header, so a single scan can handle any number of
column layouts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    decode,
    element_at,
    encode,
    expr,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    split,
    substring,
    substring_index,
    when,
)

from stationqc.channels import CHANNELS
from stationqc.functions.text import identifier, parse_timestamp, strip_quotes, unquote
from stationqc.sources.boundaries import scan_utf16_lines
from stationqc.sources.deliveries import with_station
from stationqc.sources.headers import TIME_HEADER, channel_positions
from stationqc.sources.pieces import split_into_chunks
from stationqc.sources.scratch import materialize

PREAMBLE_LINES = 4
HEADER_LINES = 2

# Byte-level patterns for one well-formed character: a non-surrogate code unit or a surrogate pair.
_UTF16_CHAR_PATTERNS = {
    "UTF-16LE": r".[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF]",
    "UTF-16BE": r"[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].",
}


def _decode(code_units: Column, charset: str) -> Column:
    """Decode UTF-16 after replacing unpaired surrogates with U+FFFD, as Spark's decoder would fail the job on them."""
    replacement = "\ufffd".encode(charset).decode("latin-1")
    invalid_unit_pattern = rf"(?s)\G((?:{_UTF16_CHAR_PATTERNS[charset]})*+).."
    sanitized = regexp_replace(
        decode(code_units, "ISO-8859-1"), invalid_unit_pattern, "$1" + replacement
    )
    return decode(encode(sanitized, "ISO-8859-1"), charset)


def decode_utf16(payload: Column) -> Column:
    """Decode UTF-16 bytes according to their byte order mark (BOM), defaulting to little-endian.

    A trailing odd byte is ignored, and any other invalid input is replaced with U+FFFD.
    """
    bom = F.hex(substring(payload, 1, 2))
    bom_size = when(bom.isin("FFFE", "FEFF"), 2).otherwise(0)
    size = octet_length(payload)
    code_units = substring(payload, bom_size + 1, size - size % 2 - bom_size)
    return when(bom == "FEFF", _decode(code_units, "UTF-16BE")).otherwise(
        _decode(code_units, "UTF-16LE")
    )


def _first_field(line: Column) -> Column:
    return strip_quotes(substring_index(line, ",", 1))


def _fields(line: Column) -> Column:
    """Split a line on every comma and strip all leading and trailing quotes from each field."""
    return split(strip_quotes(line), '(?:(?<!")"++)?,"*+')


def _parse_header(lines: Column) -> Column:
    candidates = F.filter(
        F.slice(lines, 1, HEADER_LINES), lambda line: _first_field(line) == TIME_HEADER
    )
    return _fields(get(candidates, 0))


def _decode_files(files_df: DataFrame) -> DataFrame:
    """Split files into chunks and decode each into ``lines`` and ``header``. All chunks start with the header lines."""
    chunks_df = with_station(
        split_into_chunks(files_df, scan_utf16_lines, HEADER_LINES)
    )
    prefixed_df = chunks_df.withColumn("payload", concat("head", "payload"))
    decoded_df = prefixed_df.withColumn(
        "lines", split(decode_utf16(col("payload")), r"\r?\n")
    )
    return decoded_df.drop("head", "payload").withColumn(
        "header", _parse_header(col("lines"))
    )


def _explode_numbered_lines(
    decoded_df: DataFrame, skip_lines: int, mark_end: bool = False
) -> DataFrame:
    """Return one row per line after each file's first ``skip_lines``; a trailing newline does not add a line.

    With ``mark_end``, one null sentinel line is added per file.
    """
    offset = col("records_before")
    start_line = greatest(offset, lit(skip_lines))
    n_skipped = (least(offset, lit(HEADER_LINES)) + start_line - offset).cast("int")
    n_lines = F.size("lines") - (element_at("lines", -1) == "").cast("int")
    selected = F.slice("lines", n_skipped + 1, greatest(n_lines - n_skipped, lit(0)))
    if mark_end:
        selected = concat(
            selected, array_repeat(lit(None).cast("string"), (offset == 0).cast("int"))
        )
    exploded_df = decoded_df.select(
        "*", posexplode(selected).alias("line_no", "line")
    ).drop("lines")
    return exploded_df.withColumns(
        {"line_no": col("line_no") + start_line + 1, "line": unquote(col("line"))}
    )


def logger_lines(files_df: DataFrame) -> DataFrame:
    """Return every line of every file, numbered from 1 and with enclosing quotes removed."""
    return _explode_numbered_lines(_decode_files(files_df), 0).select(
        "file_id", "line_no", "file_name", "line"
    )


def logger_headers(files_df: DataFrame) -> DataFrame:
    """Return one row per file with ``station`` and ``header`` (its column names, or null if it has no header).

    The header is the first of lines 1 and 2 that starts with ``TIMESTAMP``.
    """
    return (
        _decode_files(files_df)
        .filter("records_before = 0")
        .drop("lines", "records_before")
    )


def with_layout(headers_df: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Add the ``positions`` of ``channels`` in ``header``, and the indexes and names of other non-timestamp columns.

    Duplicate names are suffixed with a comma and their index. Real names cannot contain commas, so none collide.
    """
    indexes = "filter(transform(header, (name, i) -> i), i -> i > 0 AND NOT array_contains(positions, i))"
    names = "transform(others, i -> if(array_position(header, header[i]) > i, header[i], concat(header[i], ',', i)))"
    positions_df = headers_df.withColumn(
        "positions", channel_positions(col("header"), channels)
    )
    return positions_df.withColumn("others", expr(indexes)).withColumn(
        "other_names", expr(names)
    )


def _field_at(index: str) -> str:
    return f"nullif(get(fields, {index}), '')"


def _with_timestamp_and_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumns(
        {
            "ts": when(
                col("header").isNotNull(), parse_timestamp(_first_field(col("line")))
            ),
            "fields": _fields(col("line")),
        }
    )


def _record_columns(channels: Sequence[str]) -> list[str]:
    return [
        "file_id",
        "line_no",
        "file_name",
        "station",
        "logger_table",
        "ts",
        *(
            f"{_field_at(f'positions[{i}]')} AS {identifier(name)}"
            for i, name in enumerate(channels)
        ),
        f"map_from_arrays(other_names, transform(others, i -> {_field_at('i')})) AS other_columns",
    ]


def logger_records(
    files_df: DataFrame,
    channels: Sequence[str] = CHANNELS,
    skip_lines: int = PREAMBLE_LINES,
) -> DataFrame:
    """Return one row per line after the preamble that starts with a valid timestamp, skipping headerless files.

    Channel values remain strings, even if malformed, and are null where the field is empty or missing. The
    ``other_columns`` map holds the remaining columns in the header, such as record numbers.
    """
    lines_df = _explode_numbered_lines(
        with_layout(_decode_files(files_df), channels), skip_lines
    )
    return drop_invalid_times(_with_timestamp_and_fields(lines_df)).selectExpr(
        *_record_columns(channels)
    )


def parse_logger_lines(
    files_df: DataFrame, skip_lines: int = PREAMBLE_LINES
) -> DataFrame:
    """Parse all lines of listed files into ``path`` and the :func:`logger_records` columns; only records get ``ts``."""
    lines_df = _with_timestamp_and_fields(
        _explode_numbered_lines(with_layout(_decode_files(files_df)), 0)
    )
    parsed_df = lines_df.withColumn("ts", when(col("line_no") > skip_lines, col("ts")))
    return parsed_df.selectExpr("path", *_record_columns(CHANNELS))


def materialize_records_and_headers(
    files_df: DataFrame, skip_lines: int = PREAMBLE_LINES
) -> tuple[DataFrame, DataFrame]:
    """Materialize :func:`logger_records` and :func:`logger_headers` in a single pass over the files."""
    lines_df = _with_timestamp_and_fields(
        _explode_numbered_lines(
            with_layout(_decode_files(files_df)), skip_lines, mark_end=True
        )
    )
    filtered_df = lines_df.filter("ts IS NOT NULL OR line IS NULL")
    parsed_df = materialize(
        filtered_df.selectExpr(
            *_record_columns(CHANNELS), "nvl2(line, NULL, header) AS header"
        ),
        "parsed",
    )
    headers_df = parsed_df.filter("ts IS NULL").select(
        "file_id", "file_name", "station", "header"
    )
    return drop_invalid_times(parsed_df).drop("header"), headers_df


def drop_invalid_times(df: DataFrame) -> DataFrame:
    """Drop rows whose timestamp could not be parsed."""
    return df.filter("ts IS NOT NULL")


def rejected_lines(files_df: DataFrame, skip_lines: int = PREAMBLE_LINES) -> DataFrame:
    """Return the lines that :func:`logger_records` drops or only partially parses, with the first matching reason."""
    line = col("line")
    field_count_diff = F.size(split(line, ",")) - F.size("header")
    reason = (
        when(col("header").isNull(), "no_header")
        .when(line == "", "empty")
        .when(parse_timestamp(_first_field(line)).isNull(), "bad_time")
        .when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
    )
    rejected_df = (
        _explode_numbered_lines(_decode_files(files_df), skip_lines)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )
    is_dropped = col("reason").isin("no_header", "empty", "bad_time")
    return rejected_df.select(
        "file_id", "line_no", "reason", is_dropped.alias("dropped"), "line"
    )
