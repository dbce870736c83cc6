"""Streaming jobs that monitor station reporting activity."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from stationqc.channels import AIR
from stationqc.functions.times import (
    DAY,
    HOUR,
    TEN_MINUTES,
    interval_literal,
    interval_index,
)
from stationqc.operators.columns import cast_to_numeric
from stationqc.operators.gaps import SHORT_GAP_SLOTS
from stationqc.operators.runs import merge_spans
from stationqc.sources.keyed import KeyedTable, get_covering_periods
from stationqc.sources.versioned import ByTime
from stationqc.streaming.job import StreamJob

# The longest interval between two readings that gap filling can still cover.
SESSION_GAP = (SHORT_GAP_SLOTS + 1) * TEN_MINUTES

_UNBOUNDED_DURATION = datetime.max - datetime.min + DAY


class ReportingSessionsStream(StreamJob):
    """Maintains each station's continuous reporting sessions; late rows extend or merge existing sessions."""

    def __init__(
        self, spark: SparkSession, folder: str, max_pause: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(spark, folder)
        self._max_pause = max_pause
        schema = "station string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_rows bigint"
        # Partition by session end so that the sessions that on-time rows can extend all fall in the latest hours.
        partitioning = ByTime(days=364, column="last_ts")
        self._sessions = KeyedTable(
            spark, f"{folder}/sessions", schema, ["last_ts", "station"], partitioning
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.select("station", "ts").writeStream.foreachBatch(self.process)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the sessions table, skipping already committed batches to avoid double counting."""
        periods = get_covering_periods(batch, margin=self._max_pause)
        if not periods or batch_id <= self._sessions.current().batch_id:
            return
        # Timestamps in the same tumbling window of length max_pause always belong to the same session.
        spans = batch.groupBy(
            "station", interval_index("ts", self._max_pause).alias("interval")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_rows"),
        )
        gap = interval_literal(self._max_pause)
        bounds = batch.groupBy("station").agg(
            (F.min("ts") - gap).alias("since"), (F.max("ts") + gap).alias("until")
        )
        recent = self._sessions.read_during(
            [(periods[0][0], _UNBOUNDED_DURATION // HOUR)]
        )
        candidates = (
            recent.join(bounds, "station")
            .filter("last_ts >= since AND first_ts <= until")
            .select(recent.columns)
        )
        combined = candidates.unionByName(
            spans.drop("interval").withColumn("changed", lit(True)),
            allowMissingColumns=True,
        )
        merged = merge_spans(
            combined, ["station"], self._max_pause, {"n_rows": F.sum, "changed": F.max}
        )
        deletes = candidates.join(merged, ["last_ts", "station"], "left_anti")
        self._sessions.update(
            merged.filter("changed").drop("changed"), deletes, batch_id
        )

    def result(self) -> DataFrame:
        return self._sessions.read()


class StationStatusStream(StreamJob):
    """Maintains a status table with each station's latest report and latest temperature.

    The running aggregates are one row per station, so they are kept in Spark's state store. All of them
    increase monotonically, so a late row cannot revert a station to an older status.
    """

    def __init__(
        self, spark: SparkSession, folder: str, silent_after: timedelta = DAY
    ) -> None:
        super().__init__(spark, folder)
        self._silent_after = silent_after
        schema = (
            "station string, n_rows bigint, last_ts timestamp_ntz, last_received timestamp_ntz, "
            "air_ts timestamp_ntz, air_c double"
        )
        # Use one partition for all time, because a station's row would otherwise change partition as last_ts advances.
        self._board = KeyedTable(
            spark,
            f"{folder}/board",
            schema,
            ["station"],
            ByTime(_UNBOUNDED_DURATION.days, "last_ts"),
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        air_reading = when(col(AIR).isNotNull(), struct("ts", "seq", AIR))
        station_stats = cast_to_numeric(records, [AIR]).groupBy("station")
        station_stats = station_stats.agg(
            count("*").alias("n_rows"),
            F.max("ts").alias("last_ts"),
            F.max("received_at").alias("last_received"),
            F.max(air_reading).alias("air"),
        )
        status = station_stats.selectExpr(
            "*", "air.ts AS air_ts", f"air.{AIR} AS air_c"
        ).drop("air")
        return status.writeStream.outputMode("update").foreachBatch(self.process)

    def process(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the stations updated by a micro-batch into the status table."""
        self._board.update(updates, batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return station statuses; ``silent`` means the last delivery lags the network's by over ``silent_after``."""
        status = self._board.read()
        max_received = status.agg(F.max("last_received")).scalar()
        return status.withColumn(
            "silent",
            col("last_received") < max_received - interval_literal(self._silent_after),
        )
