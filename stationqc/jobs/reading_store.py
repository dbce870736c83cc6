"""A table of current numeric readings, upserted as corrections and downloads arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, when

from stationqc.channels import CHANNELS, select_channels
from stationqc.functions.text import identifier
from stationqc.operators.columns import cast_to_numeric
from stationqc.operators.dedup import FILE_ORDER, RECORD_ORDER
from stationqc.operators.sifting import KeyBloomFilters, with_key_hash
from stationqc.plans.readings import latest_readings
from stationqc.sources.keyed import KeyedTable, Periods, get_covering_periods
from stationqc.sources.logger_files import logger_records
from stationqc.sources.scratch import materialize
from stationqc.sources.versioned import ByTime

READING_KEYS = ["ts", "station"]

_NEWER_SEQ_CONDITION = "old.seq IS NULL OR new.seq > old.seq"


def _classify_upsert_keys(records: DataFrame, history: DataFrame) -> KeyBloomFilters:
    """Build Bloom filters of incoming keys: ``_contested`` if duplicated or already stored, ``_newer`` if not stale."""
    new = records.selectExpr(*READING_KEYS, "seq", "true AS is_new")
    old = history.selectExpr(*READING_KEYS, "seq", "false AS is_new")
    key_stats = (
        new.union(old)
        .groupBy(*READING_KEYS)
        .agg(
            count("*").alias("copies"),
            bool_or("is_new").alias("arrived"),
            expr("max(if(is_new, seq, NULL)) <= max(if(is_new, NULL, seq))").alias(
                "stale"
            ),
        )
    )
    incoming_keys = with_key_hash(key_stats.filter("arrived"), READING_KEYS)
    return KeyBloomFilters(
        incoming_keys,
        READING_KEYS,
        _contested=col("copies") > 1,
        _newer=expr("stale IS NOT TRUE"),
    )


class ReadingStore:
    """Stores one row per station and timestamp. Updates read only the affected hours and write only upserted rows.

    Each row records the table versions in which it was inserted and last updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        channels: Sequence[str] = CHANNELS,
        layout: ByTime = ByTime(),
    ) -> None:
        self._channels = channels
        columns = [
            "station string",
            "ts timestamp_ntz",
            "seq bigint",
            "added_in bigint",
            "changed_in bigint",
        ]
        schema = ", ".join(
            [*columns, *(f"{identifier(name)} double" for name in channels)]
        )
        self.table = KeyedTable(spark, folder, schema, READING_KEYS, layout)

    def readings(self, periods: Periods | None = None) -> DataFrame:
        """Return the current readings, optionally restricted to ``periods``."""
        df = self.table.read() if periods is None else self.table.read_during(periods)
        return df.drop("added_in", "changed_in")

    def with_actions(self, version: int | None, changed: str = "updated") -> DataFrame:
        """Return the current readings with the ``action`` applied in ``version``: inserted, ``changed`` or kept."""
        action = (
            when(col("added_in") == version, "inserted")
            .when(col("changed_in") == version, changed)
            .otherwise("kept")
        )
        return self.table.read().select(
            "station", "ts", "seq", action.alias("action"), *self._channels
        )

    def upsert(self, records: DataFrame, periods: Periods | None = None) -> int | None:
        """Upsert each record whose ``seq`` is the highest so far for its station and timestamp.

        Returns the new version, or ``None`` if nothing changed, as after a replay. Pass ``periods`` if
        periods covering all the records are already known.
        """
        periods = get_covering_periods(records) if periods is None else periods
        history = self.table.history_during(periods)
        if not self.table.is_wide:
            incoming = latest_readings(records, self._channels, sift=False)
            return self._store(self._winners(incoming, history, _NEWER_SEQ_CONDITION))
        # Keys are hashed, so their types must match the table schema.
        key_casts = {
            "station": col("station").cast("string"),
            "ts": col("ts").cast("timestamp_ntz"),
        }
        records = select_channels(records, self._channels, RECORD_ORDER).withColumns(
            key_casts
        )
        bloom_filters = _classify_upsert_keys(records, history)
        new, old = (
            bloom_filters.mark(df).filter("_newer") for df in (records, history)
        )
        conflicting = latest_readings(
            new.filter("_contested"), self._channels, sift=False
        )
        resolved = self._winners(
            conflicting, old.filter("_contested"), _NEWER_SEQ_CONDITION
        )
        non_conflicting = cast_to_numeric(
            new.filter("NOT _contested").select(records.columns), self._channels
        )
        return self._store(
            resolved.unionByName(non_conflicting, allowMissingColumns=True)
        )

    def merge_files(self, files: DataFrame) -> int | None:
        """Upsert the records of raw logger files, fully replacing stored rows with the same station and timestamp.

        Duplicates are resolved by newest file, then latest line. Returns the new version, if any.
        """
        records = logger_records(files, self._channels)
        incoming = materialize(
            latest_readings(records, self._channels, order=FILE_ORDER, sift=False),
            "downloads",
        )
        history = self.table.history_during(get_covering_periods(incoming))
        return self._store(
            self._winners(
                incoming.withColumn("seq", lit(None).cast("bigint")), history, "true"
            )
        )

    def _winners(
        self, incoming: DataFrame, history: DataFrame, upsert_condition: str
    ) -> DataFrame:
        # Across the stored versions of a key, `seq` never decreases and `added_in` is constant.
        stored = history.groupBy(*READING_KEYS).agg(
            F.max("seq").alias("seq"), F.min("added_in").alias("added_in")
        )
        joined = incoming.alias("new").join(
            stored.hint("merge").alias("old"), READING_KEYS, "left"
        )
        return joined.filter(upsert_condition).selectExpr(
            *READING_KEYS,
            "greatest(new.seq, old.seq) AS seq",
            "old.added_in",
            *(f"new.{identifier(name)}" for name in self._channels),
        )

    def _store(self, upserts: DataFrame) -> int | None:
        version = lit(self.table.current().number + 1).cast("bigint")
        version_columns = {
            "added_in": coalesce("added_in", version),
            "changed_in": version,
        }
        return self.table.update(upserts.withColumns(version_columns))
