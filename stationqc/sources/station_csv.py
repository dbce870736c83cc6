"""Read and write cleaned station CSV files. The legacy layout, with a leading index column, can also be read.

Spark's CSV source applies one header to a whole scan and does not number rows. Here every file has
its own column order and row order breaks ties between duplicate timestamps, so the text is parsed with
built-in string functions instead. Files in a folder are read in record-aligned chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    greatest,
    lit,
    map_values,
    max_by,
    min_by,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from stationqc.channels import CHANNELS
from stationqc.functions.text import is_quoted, parse_timestamp, to_numeric, unquote
from stationqc.operators.joins import join_summary
from stationqc.sources.boundaries import scan_csv_records
from stationqc.sources.deliveries import (
    file_stem,
    list_deliveries,
    unescape_path,
    with_unique_file_ids,
)
from stationqc.sources.headers import TIME_HEADER, channel_positions
from stationqc.sources.logger_files import with_layout
from stationqc.sources.named_files import (
    NULL_PARTITION_NAME,
    FileNames,
    write_text_files,
)
from stationqc.sources.pieces import split_into_chunks
from stationqc.sources.scratch import materialize, materialize_with_metrics

LEGACY_SUFFIX = "_legacy.dat"
# Partition folders prevent collisions between deliveries with the same file name.
BY_DELIVERY = FileNames(("station", "file_id", "stem"), "{stem}_ready.csv", folders=2)
BY_STEM = FileNames(("stem",), BY_DELIVERY.template)

# A properly closed quoted field may contain commas and line breaks; any other field ends at the next one.
_FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]|\r(?!\n))*+)'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_DELIVERY_PATH_PATTERN = r"/station=([^/]*)/file_id=(-?\d+)/[^/]*\z"


def _format_csv_line(fields: Column) -> Column:
    def quote_field(field: Column) -> Column:
        escaped = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[",\r\n]'), escaped).otherwise(field)

    needs_quotes = array_join(fields, "").rlike('[",\r\n]')
    return array_join(
        when(needs_quotes, transform(fields, quote_field)).otherwise(fields), ",", ""
    )


def write_delivery_csv(
    clean_df: DataFrame,
    headers: DataFrame,
    folder: str,
    naming: FileNames = BY_DELIVERY,
    keep_other_files: bool = False,
) -> None:
    """Write each delivery's records in time order, with its original header and every field exactly as ingested.

    The default path is ``<folder>/station=<code>/file_id=<id>/<name up to the first dot>_ready.csv``.
    """
    # For each column after the timestamp, its position in the array of channels followed by the other columns.
    positions_expr = "transform(slice(header, 2, size(header)), (_, i) -> array_position(concat(positions, others), i + 1))"
    layouts = with_layout(headers.filter("header IS NOT NULL")).select(
        "file_id",
        file_stem().alias("stem"),
        _format_csv_line(col("header")).alias("header"),
        expr(positions_expr).cast("array<int>").alias("places"),
    )
    layouts, num_files = materialize_with_metrics(layouts, "layouts")
    values = concat(array(*CHANNELS), map_values("other_columns"))
    joined = join_summary(
        clean_df,
        layouts.drop("header"),
        ["file_id"],
        spread_by=["line_no"],
        at_most=num_files,
    )
    # Bind the values in an outer transform so that the array is built once per row instead of once per field.
    ordered_values = transform(
        array(values), lambda arr: transform("places", lambda pos: arr[pos - 1])
    )[0]
    rows = joined.withColumn(
        "fields", array_prepend(ordered_values, col("ts").cast("string"))
    )
    line = _format_csv_line(col("fields"))
    header_lines = layouts.join(
        clean_df.select("station", "file_id").distinct(), "file_id"
    )
    lines = rows.select(*naming.keys, "ts", "line_no", line.alias("line")).unionByName(
        header_lines.selectExpr(*naming.keys, "header AS line"),
        allowMissingColumns=True,
    )
    write_text_files(
        materialize(lines, "lines"), folder, naming, ["ts", "line_no"], keep_other_files
    )


def _strip_bom(text: Column) -> Column:
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def _read_csv_chunks(files: DataFrame) -> DataFrame:
    text = col("payload").cast("string")
    is_first_chunk = col("records_before") == 0
    return split_into_chunks(files, scan_csv_records, head_records=1).select(
        col("file_id").alias("csv_id"),
        "file_name",
        "path",
        when(is_first_chunk, _strip_bom(text)).otherwise(text).alias("csv_text"),
        _strip_bom(col("head").cast("string")).alias("header_text"),
        "records_before",
    )


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``csv_id``, ``file_name``, ``path`` and ``csv_text`` for each chunk of each file under ``folder``.

    Chunks after the first also carry the file's ``header_text`` and a ``records_before`` count, header included.
    Files in the :data:`BY_DELIVERY` layout take their id and a station prefix for their name from the partition path.
    """
    station, file_id = (
        regexp_extract("path", _DELIVERY_PATH_PATTERN, group) for group in (1, 2)
    )
    prefix = concat(unescape_path(replace(station, lit(NULL_PARTITION_NAME))), lit("_"))
    needs_prefix = (file_id != "") & ~col("file_name").startswith(prefix)
    overrides = {
        "file_id": coalesce(file_id.try_cast("bigint"), "file_id"),
        "file_name": when(needs_prefix, concat(prefix, "file_name")).otherwise(
            col("file_name")
        ),
    }
    return _read_csv_chunks(
        with_unique_file_ids(list_deliveries(spark, folder).withColumns(overrides))
    )


def _unquote_field(field: Column) -> Column:
    return when(
        is_quoted(field), replace(unquote(field), lit('""'), lit('"'))
    ).otherwise(field)


def _fields(record: Column) -> Column:
    """Split a record into field values, dropping the index column of the legacy layout.

    Only records that contain a quote are parsed with the field regex; the rest are split on commas.
    """
    matched = transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})")),
        _unquote_field,
    )
    fields = when(record.contains('"'), matched).otherwise(split(record, ","))
    return when(col("legacy"), F.filter(fields, lambda _, index: index > 0)).otherwise(
        fields
    )


def _split_records(text: Column) -> Column:
    """Split text into records, skipping empty lines. Text without quotes is split on every line break."""
    matched = regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    return when(text.contains('"'), matched).otherwise(array_remove(lines, ""))


def _records(files: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Return one row per record with ``ts`` and ``fields``; text without records yields one row with null ``row_no``."""
    if "records_before" not in files.columns:
        files = files.withColumns(
            {"header_text": lit(""), "records_before": lit(0).cast("bigint")}
        )
    is_first_chunk = col("records_before") == 0
    header = when(is_first_chunk, get("records", 0)).otherwise(
        regexp_substr("header_text", lit(_RECORD_PATTERN))
    )
    with_records = files.withColumns(
        {
            "legacy": col("file_name").endswith(LEGACY_SUFFIX),
            "records": _split_records(col("csv_text")),
        }
    ).withColumn("header", _fields(header))
    with_positions = with_records.withColumns(
        {
            "time_position": expr(
                f"int(coalesce(array_position(header, '{TIME_HEADER}'), 0)) - 1"
            ),
            "positions": channel_positions(col("header"), channels),
        }
    )
    data_records = F.slice("records", 1 + is_first_chunk.cast("int"), size("records"))
    row_no = col("row_no") + greatest("records_before", lit(1))
    return (
        with_positions.select(
            "*", posexplode_outer(data_records).alias("row_no", "record")
        )
        .withColumns({"row_no": row_no, "fields": _fields(col("record"))})
        .withColumn("ts", parse_timestamp(get("fields", "time_position")))
    )


def parse_csv(files: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Parse ``files`` once into the columns needed by both :func:`find_rejected_files` and :func:`csv_readings`.

    ``files`` has ``csv_id``, ``file_name`` and ``csv_text``, or is a result of :func:`read_csv_files`.
    """
    fields = {
        name: expr(f"get(fields, positions[{i}])") for i, name in enumerate(channels)
    }
    numeric_df = (
        _records(files, channels)
        .withColumns(fields)
        .withColumns({name: to_numeric(name) for name in channels})
    )
    return numeric_df.select(
        "csv_id", "file_name", "time_position", "row_no", "ts", *channels
    )


def find_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files that have no time column or contain an invalid timestamp."""
    bad_row = when(col("ts").isNull(), col("row_no"))
    file_stats = parsed.groupBy("csv_id", "file_name", "time_position").agg(
        count(bad_row).alias("bad_rows"), F.min(bad_row).alias("first_bad_row")
    )
    reason = when(col("time_position") < 0, "no_time_column").when(
        col("bad_rows") > 0, "bad_time"
    )
    with_reason = file_stats.select(
        "csv_id", "file_name", reason.alias("reason"), "bad_rows", "first_bad_row"
    )
    return with_reason.filter("reason IS NOT NULL")


def csv_readings(parsed: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Return one row of numeric readings per record, numbered from 1 in each file, excluding ``rejected_files``."""
    rows = parsed.filter("row_no IS NOT NULL")
    accepted = join_summary(
        rows,
        rejected_files.select("csv_id"),
        ["csv_id"],
        "left_anti",
        spread_by=["row_no"],
    )
    station = substring_index("file_name", "_", 1).alias("station")
    return accepted.select(
        "csv_id", "row_no", station, *parsed.columns[parsed.columns.index("ts") :]
    )


def describe_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each written file: ``file_name``, ``records``, first and last timestamp, and ``empty_fields``."""
    records = _records(_read_csv_chunks(list_deliveries(spark, folder)), []).filter(
        "row_no IS NOT NULL"
    )
    file_name = unescape_path(substring_index("path", "/", -1)).alias("file_name")
    file_stats = records.groupBy("path").agg(
        count("*").alias("records"),
        min_by("ts", "row_no").alias("first_ts"),
        max_by("ts", "row_no").alias("last_ts"),
        F.sum(size("fields") - size(array_remove("fields", ""))).alias("empty_fields"),
    )
    return file_stats.select(file_name, "*").drop("path")
