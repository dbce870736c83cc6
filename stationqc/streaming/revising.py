"""Streaming jobs that update earlier results when late or corrected readings arrive.

Each micro-batch is upserted into a table of current readings. The station hours that the batch can
affect are then recomputed from that table. Both steps are idempotent, so a batch can safely be
replayed after a restart.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from stationqc.channels import (
    CHANNELS,
    SNOW_DISTANCE,
    LINEAR_CHANNELS,
    LONGWAVE_OUT,
    select_channels,
)
from stationqc.functions.times import HOUR, TEN_MINUTES, interval_index
from stationqc.jobs.reading_store import READING_KEYS, ReadingStore
from stationqc.operators.dedup import RECORD_ORDER
from stationqc.operators.joins import asof_join
from stationqc.operators.resample import resample
from stationqc.operators.sifting import KeyBloomFilters, with_key_hash
from stationqc.plans.longwave import LongwaveLimits, flag_longwave_readings
from stationqc.sources.keyed import KeyedTable, get_covering_periods
from stationqc.sources.versioned import ByTime
from stationqc.streaming.job import StreamJob


def _get_station_hours(
    df: DataFrame, time_col: str = "ts", before: int = 0, after: int = 0
) -> DataFrame:
    """Return the distinct (station, hour index) pairs in ``df``, padded by ``before`` and ``after`` hours."""
    station_hours = df.select(
        "station", interval_index(time_col, HOUR).alias("hour")
    ).distinct()
    if not (before or after):
        return station_hours
    return station_hours.withColumn(
        "hour", explode(sequence(col("hour") - before, col("hour") + after))
    ).distinct()


def _filter_to_station_hours(
    df: DataFrame, station_hours: DataFrame, time_col: str = "ts"
) -> DataFrame:
    with_hour = df.withColumn("hour", interval_index(time_col, HOUR))
    # Force a sort-merge join: Spark estimates size from the batch's compressed files and would broadcast millions of rows.
    return with_hour.join(
        station_hours.hint("merge"), ["hour", "station"], "left_semi"
    ).select(df.columns)


def _prefilter_affected_hours(readings: DataFrame, batch: DataFrame) -> DataFrame:
    """Bloom-filter ``readings`` to the station hours in ``batch`` without a shuffle; may keep false positives."""
    keys = ["station", "_hour"]
    hour = interval_index("ts", HOUR)
    bloom_filters = KeyBloomFilters(
        with_key_hash(batch.withColumn("_hour", hour), keys), keys, _touched=lit(True)
    )
    return (
        bloom_filters.mark(readings.withColumn("_hour", hour))
        .filter("_touched")
        .select(readings.columns)
    )


class LatestReadingsStream(StreamJob):
    """Maintains the latest logged numeric row per station and timestamp, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        channels: Sequence[str] = CHANNELS,
        layout: ByTime = ByTime(),
    ) -> None:
        super().__init__(spark, folder)
        self.channels = channels
        self.store = ReadingStore(spark, f"{folder}/readings", channels, layout)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return select_channels(
            records, self.channels, RECORD_ORDER
        ).writeStream.foreachBatch(self.process)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the reading store."""
        self.store.upsert(batch)

    def result(self) -> DataFrame:
        return self.store.readings()


class HourlyMeansStream(LatestReadingsStream):
    """Maintains provisional means of the current readings per station and clock hour."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        channels: Sequence[str] = LINEAR_CHANNELS,
        layout: ByTime = ByTime(),
    ) -> None:
        super().__init__(spark, folder, channels, layout)
        schema = "station string, ts timestamp_ntz, readings bigint" + "".join(
            f", {name} double" for name in channels
        )
        self._hours = KeyedTable(spark, f"{folder}/hours", schema, READING_KEYS, layout)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if periods := get_covering_periods(batch):
            self.store.upsert(batch, periods)
            aggregations = {
                "readings": count("*"),
                **{name: avg(name) for name in self.channels},
            }
            self._hours.update(
                resample(
                    _prefilter_affected_hours(self.store.readings(periods), batch),
                    aggregations,
                    HOUR,
                )
            )

    def result(self) -> DataFrame:
        return self._hours.read()


class LongwaveScreenStream(LatestReadingsStream):
    """Flags longwave readings that fail the range, step or after-peak test; late data may retract a flag."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: LongwaveLimits = LongwaveLimits(),
        layout: ByTime = ByTime(),
    ) -> None:
        super().__init__(spark, folder, [LONGWAVE_OUT], layout)
        self._limits = limits
        schema = "station string, ts timestamp_ntz, raw_value double, reason string"
        self._flags = KeyedTable(spark, f"{folder}/flags", schema, READING_KEYS, layout)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        margin_hours = -(-max(1, self._limits.slots_after_peak) * TEN_MINUTES // HOUR)
        if periods := get_covering_periods(batch, margin=margin_hours * HOUR):
            self.store.upsert(batch, periods)
            nearby_readings = _filter_to_station_hours(
                self.store.readings(periods),
                _get_station_hours(batch, before=margin_hours, after=margin_hours),
            )
            affected_hours = _get_station_hours(batch, after=margin_hours)
            flags = _filter_to_station_hours(
                flag_longwave_readings(nearby_readings, self._limits), affected_hours
            )
            self._flags.update(
                flags,
                outdated=_filter_to_station_hours(
                    self._flags.read_during(periods), affected_hours
                ),
            )

    def result(self) -> DataFrame:
        return self._flags.read()


class ObservationMatchStream(LatestReadingsStream):
    """As-of joins each field observation to its station's latest distance reading within the preceding hour.

    Either side may arrive first: observations are stored and rematched when a first or better reading arrives.
    """

    _OBSERVATION = ("obs_id", "station", "observed_at", "depth_m")

    def __init__(
        self, spark: SparkSession, folder: str, layout: ByTime = ByTime()
    ) -> None:
        super().__init__(spark, folder, [SNOW_DISTANCE], layout)
        schema = (
            "obs_id bigint, station string, observed_at timestamp_ntz, depth_m double, "
            f"seq bigint, ts timestamp_ntz, {SNOW_DISTANCE} double"
        )
        observation_layout = replace(layout, column="observed_at")
        self._matches = KeyedTable(
            spark, f"{folder}/matches", schema, ["obs_id"], observation_layout
        )

    def writer(self, records: DataFrame, observations: DataFrame) -> DataStreamWriter:
        readings = select_channels(records, self.channels, RECORD_ORDER)
        combined = readings.unionByName(
            observations.select(*self._OBSERVATION), allowMissingColumns=True
        )
        return combined.writeStream.foreachBatch(self.process)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if periods := get_covering_periods(
            batch, coalesce("ts", "observed_at"), margin=HOUR
        ):
            records = batch.filter("ts IS NOT NULL")
            self.store.upsert(records, periods)
            affected_matches = _filter_to_station_hours(
                self._matches.read_during(periods),
                _get_station_hours(records, after=1),
                "observed_at",
            )
            new_observations = batch.filter("observed_at IS NOT NULL").select(
                *self._OBSERVATION
            )
            observations = (
                affected_matches.select(*self._OBSERVATION)
                .union(new_observations)
                .distinct()
            )
            readings = _filter_to_station_hours(
                self.store.readings(periods),
                _get_station_hours(observations, "observed_at", before=1),
            )
            self._matches.update(asof_join(observations, readings, "observed_at", HOUR))

    def result(self) -> DataFrame:
        return self._matches.read().filter("seq IS NOT NULL")
