"""Stateless, append-only streaming jobs. Spark's file sink writes their output exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, posexplode, when
from pyspark.sql.streaming import DataStreamWriter

from stationqc.channels import MET_CHANNELS
from stationqc.functions.text import string_array_literal
from stationqc.jobs.ingest import CLEAN_SCHEMA
from stationqc.operators.columns import cast_to_numeric
from stationqc.operators.rules import channel_bounds, with_blackout_channels
from stationqc.sources.logger_files import logger_records
from stationqc.sources.tables import read_if_written
from stationqc.streaming.job import StreamJob

ALERTS_SCHEMA = "seq bigint, channel string, station string, ts timestamp_ntz, reading double, side string"


class IngestStream(StreamJob):
    """Appends the records of raw logger files to a clean table as the files arrive."""

    def writer(self, files: DataFrame) -> DataStreamWriter:
        return (
            logger_records(files)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/clean")
        )

    def result(self) -> DataFrame:
        return read_if_written(self.spark, CLEAN_SCHEMA, f"{self.folder}/clean")


def range_alerts(
    records: DataFrame,
    dictionary: DataFrame,
    rules: DataFrame,
    channels: Sequence[str] = MET_CHANNELS,
) -> DataFrame:
    """Return a ``low`` or ``high`` alert per reading at or beyond a plausibility bound, unless a blackout covers it."""
    lower_bounds, upper_bounds = (
        lit(list(bounds)).cast("array<double>")
        for bounds in zip(*channel_bounds(dictionary, channels).values())
    )
    readings = cast_to_numeric(records, channels).select(
        "seq",
        "station",
        "ts",
        posexplode(array(*channels)).alias("position", "reading"),
    )
    reading = col("reading")
    side = when(reading <= get(lower_bounds, "position"), "low").when(
        reading >= get(upper_bounds, "position"), "high"
    )
    alerts = readings.withColumns(
        {"channel": get(string_array_literal(channels), "position"), "side": side}
    )
    with_blackouts = with_blackout_channels(alerts.filter("side IS NOT NULL"), rules)
    unsuppressed = with_blackouts.filter("NOT array_contains(blacked_out, channel)")
    return unsuppressed.select("seq", "channel", "station", "ts", "reading", "side")


class RangeAlertStream(StreamJob):
    """Appends :func:`range_alerts` to a table as records arrive."""

    def __init__(
        self, spark: SparkSession, folder: str, dictionary: DataFrame, rules: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._dictionary = dictionary
        self._rules = rules

    def writer(self, records: DataFrame) -> DataStreamWriter:
        alerts = range_alerts(records, self._dictionary, self._rules)
        return alerts.writeStream.format("parquet").option(
            "path", f"{self.folder}/alerts"
        )

    def result(self) -> DataFrame:
        return read_if_written(self.spark, ALERTS_SCHEMA, f"{self.folder}/alerts")
