"""Helpers for building small test inputs and collecting results. All test readings and files are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stationqc.functions.times import TEN_MINUTES
from stationqc.operators.grid import regularize
from stationqc.sources.tables import LOGGER_FILES_SCHEMA, RECORDS_SCHEMA, RULES_SCHEMA

MONDAY = datetime(2019, 1, 7)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries, filling missing columns with null."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def slot_time(slot: float, start: datetime = MONDAY) -> datetime:
    return start + slot * TEN_MINUTES


def make_record(seq: int, ts: datetime, station: str = "A", **channels: object) -> dict:
    """Build a raw record whose arrival time equals its event time."""
    raw_values = {
        name: None if value is None else str(value) for name, value in channels.items()
    }
    return {"seq": seq, "station": station, "ts": ts, "received_at": ts, **raw_values}


def make_series_rows(
    station: str = "A", start: datetime = MONDAY, **channels: Sequence
) -> list[dict]:
    """Build one record per slot from a list of values for each channel."""
    slots = enumerate(zip(*channels.values(), strict=True))
    return [
        make_record(i, slot_time(i, start), station, **dict(zip(channels, values)))
        for i, values in slots
    ]


def records(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, RECORDS_SCHEMA, rows)


def make_grid(
    spark: SparkSession, start: datetime = MONDAY, **channels: Sequence
) -> DataFrame:
    """Build a regular time grid for one station from a list of values for each channel."""
    return regularize(
        records(spark, make_series_rows(start=start, **channels)), list(channels)
    )


def rules(spark: SparkSession, *entries: Sequence) -> DataFrame:
    """Build a rules DataFrame from (kind, station, channel, start, end, threshold) tuples, oldest first."""
    return make_df(
        spark,
        RULES_SCHEMA,
        [(rule_id, *entry) for rule_id, entry in enumerate(entries)],
    )


def make_logger_text(header: str, *lines: str) -> str:
    return "\n".join([header, "units", "processing", "program", *lines]) + "\n"


def write_logger_file(folder: Path, name: str, *readings: tuple[float, object]) -> None:
    """Write a logger file from (slot, air temperature) pairs."""
    folder.mkdir(exist_ok=True)
    lines = (
        f'"{slot_time(slot)},{record_number},{air_temp}"'
        for record_number, (slot, air_temp) in enumerate(readings)
    )
    (folder / name).write_text(
        make_logger_text('"TIMESTAMP,""RECORD"",""AirTC_10ft_Avg"""', *lines),
        encoding="utf-16",
    )


def logger_files(
    spark: SparkSession, *files: tuple[int, str, str | bytes]
) -> DataFrame:
    """Build a logger files DataFrame from (id, name, text or bytes) tuples."""
    rows = [
        (
            file_id,
            name,
            MONDAY,
            content.encode("utf-16") if isinstance(content, str) else content,
        )
        for file_id, name, content in files
    ]
    return make_df(spark, LOGGER_FILES_SCHEMA, rows)


def column(rows: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by station and timestamp."""
    return [
        row[name]
        for row in sorted(rows.collect(), key=lambda row: (row.station, row.ts))
    ]


def tuples(rows: DataFrame, *names: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only the named columns."""
    collected = map(tuple, (rows.select(*names) if names else rows).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def to_time_indexed_pandas(rows: DataFrame) -> pd.DataFrame:
    return rows.toArrow().to_pandas().set_index("ts").sort_index()


def make_series_with_gaps(
    seed: int, slots: int = 9000, start: datetime = datetime(2020, 2, 19, 7, 20)
) -> pd.Series:
    """Generate a random walk with gaps of varying length, spanning several blocks and a DST transition."""
    rng = np.random.default_rng(seed)
    values = rng.normal(size=slots).cumsum().round(2)
    for gap_length in [*rng.integers(1, 16, size=slots // 40), 300, slots // 2]:
        gap_start = rng.integers(0, slots - gap_length)
        values[gap_start : gap_start + gap_length] = np.nan
    values[:3] = values[-5:] = np.nan
    return pd.Series(values, pd.date_range(start, periods=slots, freq="10min"))
