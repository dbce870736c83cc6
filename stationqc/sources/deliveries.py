"""Read a folder of delivered files as a table with one row per file.

Stations reuse file names across deliveries. A landing folder avoids collisions by storing each file
as ``<delivery number>~<URL-encoded name>``, where delivery numbers are unique and increase over
time. Files without this prefix are numbered by modification time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    lit,
    pmod,
    regexp_extract,
    replace,
    row_number,
    split,
    substring_index,
    try_url_decode,
    unix_seconds,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from stationqc.sources.filesystem import Folder, list_empty_files
from stationqc.sources.listing import list_files
from stationqc.sources.scratch import materialize

_NUMBERED_NAME = r"^(-?\d{1,19})~(.*)\z"
_TIE_BREAK_RANGE = 2**30


class RepeatedNumberError(ValueError):
    """Raised when two files in a landing folder have the same delivery number."""


def landing_name(file_id: Column, file_name: Column) -> Column:
    """Build the name under which a delivery is stored in a landing folder."""
    return concat_ws("~", file_id.cast("string"), url_encode(file_name))


def unescape_path(text: Column) -> Column:
    """Percent-decode part of a URI, preserving plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _tie_break(number: Column) -> Column:
    return pmod(number, lit(_TIE_BREAK_RANGE))


def _to_deliveries(files: DataFrame) -> DataFrame:
    stored_name = substring_index("path", "/", -1)
    delivery_number = regexp_extract(stored_name, _NUMBERED_NAME, 1).try_cast("bigint")
    original_name = when(
        delivery_number.isNotNull(),
        try_url_decode(regexp_extract(stored_name, _NUMBERED_NAME, 2)),
    )
    generated_id = unix_seconds("modified") * _TIE_BREAK_RANGE + _tie_break(
        xxhash64("path")
    )
    return files.select(
        coalesce(delivery_number, generated_id).alias("file_id"),
        coalesce(original_name, stored_name).alias("file_name"),
        col("modified").cast("timestamp_ntz").alias("received_at"),
        "*",
    ).drop("modified")


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    scan = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    non_empty_files = scan.select(
        "_metadata.file_path", "_metadata.file_modification_time", "content"
    )
    files = (
        list_empty_files(scan).withColumn("payload", lit(b"")).union(non_empty_files)
    )
    return files.select(unescape_path(col("uri")).alias("path"), "modified", "payload")


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_id``, ``file_name``, ``received_at``, ``path`` and ``size`` of every file under ``folder``.

    The listing runs on the executors and includes empty files. The logger and CSV readers open only the files
    that remain after filtering it, and split large files across tasks.

    A folder accessible only through Hadoop is listed on the driver by Spark's built-in file source instead.
    Its rows have a ``payload`` column in place of ``size``, so each file is read in full.
    """
    is_task_accessible = Folder(spark, folder).is_open_to_tasks()
    return _to_deliveries(
        list_files(spark, folder)
        if is_task_accessible
        else _read_binary_files(spark, folder)
    )


def with_unique_file_ids(files: DataFrame) -> DataFrame:
    """Make ``file_id`` unique, since it is the only key linking a record to its source file.

    Generated IDs use a path hash to distinguish files modified in the same second, which can collide among tens of
    thousands of files. Colliding IDs are incremented to the next free value, in path order. Two files with the same
    explicit delivery number raise :class:`RepeatedNumberError`.
    """
    is_generated_id = _tie_break(col("file_id")) == _tie_break(xxhash64("path"))
    flagged = files.withColumn("_drawn", is_generated_id)
    numbered_path = when(~col("_drawn"), col("path"))
    aggregates = (
        count("*").alias("files"),
        F.min(numbered_path).alias("one"),
        F.max(numbered_path).alias("other"),
    )
    id_offset = (
        row_number().over(Window.partitionBy("file_id").orderBy("_drawn", "path")) - 1
    )
    while (
        collision := flagged.groupBy("file_id")
        .agg(*aggregates)
        .filter("files > 1")
        .orderBy(expr("one <=> other"))
        .first()
    ):
        if collision.one != collision.other:
            raise RepeatedNumberError(
                f"{collision.one} and {collision.other} have the same delivery number; change one"
            )
        flagged = materialize(
            flagged.withColumn("file_id", col("file_id") + id_offset), "listing"
        )
    return flagged.drop("_drawn")


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that :func:`list_deliveries` finds under ``folder``, each with a unique ``file_id``."""
    return with_unique_file_ids(list_deliveries(spark, folder))


def file_stem() -> Column:
    """Return ``file_name`` up to its first dot."""
    return substring_index("file_name", ".", 1)


def _file_name_part(position: int) -> Column:
    return get(split(file_stem(), "_"), position)


def with_station(files: DataFrame) -> DataFrame:
    """Add ``station`` and ``logger_table`` from a ``file_name`` like ``<station>_<table>[_<suffix>].dat``."""
    return files.withColumns(
        {"station": _file_name_part(0), "logger_table": _file_name_part(1)}
    )


def filter_by_logger_tables(rows: DataFrame, tables: Sequence[str] | None) -> DataFrame:
    """Keep rows whose ``file_name`` refers to a logger table in ``tables``, or all rows if ``tables`` is ``None``."""
    return (
        rows if tables is None else rows.filter(_file_name_part(1).isin(list(tables)))
    )
