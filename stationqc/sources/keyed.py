"""A versioned merge-on-read table with one row per key, where update cost scales with the rows changed.

An update appends its rows, plus tombstones for deleted keys; readers take the latest row per key. When a
partition accumulates too many folders, the newest and smallest are compacted, so a row is rewritten only
about once each time its partition doubles in size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from stationqc.functions.times import DAY, HOUR, interval_index, interval_start
from stationqc.operators.sifting import (
    build_duplicate_filter,
    split_duplicate_candidates,
)
from stationqc.sources.versioned import ByTime, VersionedTable, get_distinct_partitions

MAX_FOLDERS = 8
MAX_PERIODS = 16
# Up to this many columns, shuffling full rows costs little more than shuffling only their keys.
NARROW_COLUMNS = 10

# Each period is a half-open range [start, end) of hour indexes.
Periods = Sequence[tuple[int, int]]


def get_covering_periods(
    rows: DataFrame, time_col: Column | str = "ts", margin: timedelta = timedelta(0)
) -> Periods:
    """Return up to ``MAX_PERIODS`` periods covering ``rows``, split at the largest gaps and padded by ``margin``."""
    hours = get_distinct_partitions(rows, interval_index(time_col, HOUR))
    margin_hours = -(-margin // HOUR)
    gaps = sorted(pairwise(hours), key=lambda gap: gap[0] - gap[1])[: MAX_PERIODS - 1]
    bounds = sorted([*hours[:1], *(hour for gap in gaps for hour in gap), *hours[-1:]])
    return [
        (first - margin_hours, last + 1 + margin_hours)
        for first, last in zip(bounds[::2], bounds[1::2])
    ]


class KeyedTable(VersionedTable):
    """A keyed table stored in ``folder``. A row's ``keys`` must determine its partition."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        layout: ByTime,
    ) -> None:
        super().__init__(
            spark, folder, f"{schema}, _update bigint, _removed boolean", layout
        )
        self._keys = list(keys)
        self.is_wide = len(self._columns) > NARROW_COLUMNS

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        return self._newest(
            self.current().folders if partitions is None else map(str, partitions),
            lit(True),
        )

    def read_during(self, periods: Periods) -> DataFrame:
        """Read the current rows in ``periods``, using partition pruning and row group skipping."""
        return self._newest(*self._during(periods))

    def history_during(self, periods: Periods) -> DataFrame:
        """Read the stored rows in ``periods``, including superseded versions, without a shuffle."""
        partitions, predicate = self._during(periods)
        history_df = self._rows_in(
            self.current().folders_of(map(int, partitions))
        ).filter(predicate)
        return history_df.filter("NOT _removed").drop("_update", "_removed")

    def _during(self, periods: Periods) -> tuple[list[str], Column]:
        partition_hours = self.layout.days * DAY // HOUR
        ts = col(self.layout.column)
        spans = [
            range(start // partition_hours, (end - 1) // partition_hours + 1)
            for start, end in periods
        ]
        partitions = [
            part
            for part in self.current().folders
            if any(int(part) in span for span in spans)
        ]
        bounds = (
            (interval_start(lit(hour), HOUR) for hour in period)
            for period in periods
            if partitions
        )
        return partitions, reduce(
            or_, ((ts >= start) & (ts < end) for start, end in bounds), lit(False)
        )

    def update(
        self,
        rows: DataFrame,
        outdated: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> int | None:
        """Upsert ``rows`` and delete the keys in ``outdated`` that are not in ``rows``.

        Returns the new version number, or ``None`` if there was nothing to write.
        """
        changes_df = rows.withColumn("_removed", lit(False))
        if outdated is not None:
            deletes_df = outdated.select(*{*self._keys, self.layout.column}).join(
                rows.hint("merge"), self._keys, "left_anti"
            )
            changes_df = changes_df.unionByName(
                deletes_df.withColumn("_removed", lit(True)), allowMissingColumns=True
            )
        snapshot = self.current()
        written = self._write(
            changes_df.withColumn("_update", lit(snapshot.number + 1).cast("bigint"))
        )
        if not written:
            return None
        version = self._commit(
            {
                part: snapshot.folders.get(part, []) + new
                for part, new in written.items()
            },
            batch_id,
        )
        self._compact()
        return version

    def _winners(self, rows: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("_update"))
        )
        return rows.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")

    def _newest(self, partitions: Iterable[str], wanted: Column) -> DataFrame:
        """Return the latest row per key, excluding deleted keys.

        Only multi-folder partitions need a shuffle, and in a wide table only their duplicate candidates do.
        """
        partition_folders = self.current().folders
        folder_lists = [partition_folders.get(part, []) for part in partitions]
        latest_df = self._rows_in(
            folders[0] for folders in folder_lists if len(folders) == 1
        ).filter(wanted)
        if unmerged_folders := [
            folder for folders in folder_lists if len(folders) > 1 for folder in folders
        ]:
            candidates_df = self._rows_in(unmerged_folders).filter(wanted)
            if self.is_wide:
                unique_df, candidates_df = split_duplicate_candidates(
                    candidates_df, build_duplicate_filter(candidates_df, self._keys)
                )
                latest_df = latest_df.union(unique_df)
            latest_df = latest_df.union(self._winners(candidates_df))
        return latest_df.filter("NOT _removed").drop("_update", "_removed")

    def _settled(self, folders: list[str]) -> list[str]:
        """Return the older folders that compaction skips.

        Compaction takes the newest two and extends back until a folder is larger than all newer ones combined.
        """
        sizes = [self._data.size_of(folder) for folder in folders]
        n_retained = len(folders) - 2
        while n_retained and sizes[n_retained - 1] <= sum(sizes[n_retained:]):
            n_retained -= 1
        return folders[:n_retained]

    def _compact(self) -> None:
        to_compact = {
            part: folders
            for part, folders in self.current().folders.items()
            if len(folders) > MAX_FOLDERS
        }
        if not to_compact:
            return
        retained = {
            part: self._settled(folders) for part, folders in to_compact.items()
        }
        merged_df = self._rows_in(
            folder
            for part, folders in to_compact.items()
            for folder in folders[len(retained[part]) :]
        )
        needs_tombstones = self.layout.part().isin(
            [int(part) for part, older in retained.items() if older]
        )
        written = self._write(
            self._winners(merged_df).filter(~col("_removed") | needs_tombstones)
        )
        self._commit(
            {part: older + written.get(part, []) for part, older in retained.items()}
        )
