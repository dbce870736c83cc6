"""A partitioned Parquet table with atomic updates.

Overwriting a partition in place loses its rows if the job fails mid-write, which is unacceptable when
the new rows are computed from the old ones. Instead, Spark writes new rows to a fresh folder, and the commit
adds a small numbered manifest that lists the folders of every partition. A table supports only one writer.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StructType

from stationqc.functions.times import DAY, interval_index
from stationqc.sources.filesystem import Folder
from stationqc.sources.tables import read_folders

# Readers must finish within this many subsequent commits, after which their snapshot may expire.
DEFAULT_RETAINED_VERSIONS = 8


@dataclass(frozen=True)
class ByTime:
    """Partitioning of ``column`` into consecutively numbered intervals of ``days`` days."""

    days: int = 28
    column: str = "ts"

    def part(self) -> Column:
        """Return the expression for a row's partition number."""
        return interval_index(self.column, self.days * DAY)


@dataclass(frozen=True)
class ColumnPartitioning:
    """Partitioning by the value of ``column``."""

    column: str

    def part(self) -> Column:
        """Return the expression for a row's partition number."""
        return col(self.column)


@dataclass(frozen=True)
class Version:
    """A table snapshot: each partition's folders, oldest first, and the id of the last committed micro-batch."""

    layout: str
    number: int = 0
    batch_id: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)

    @property
    def file(self) -> str:
        return f"{self.number:012d}.json"

    def folders_of(self, partitions: Iterable[int] | None = None) -> list[str]:
        """Return the folders of the given partitions, or of all partitions by default."""
        selected = (
            self.folders
            if partitions is None
            else self.folders.keys() & map(str, partitions)
        )
        return [
            folder
            for partition in sorted(selected)
            for folder in self.folders[partition]
        ]


def get_distinct_partitions(rows: DataFrame, *partition_exprs: Column) -> list[int]:
    """Collect the distinct values of ``partition_exprs`` in ``rows``; the result is small regardless of row count."""
    partitions = (
        rows.select(explode(array(*partition_exprs)).alias("part"))
        .filter("part IS NOT NULL")
        .distinct()
    )
    return sorted(row.part for row in partitions.collect())


def list_superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List data folders unreferenced by the latest version of the table in ``folder``; empty if it has no version."""
    data_dir = Folder(spark, f"{folder}/data")
    versions_dir = Folder(spark, f"{folder}/versions")
    if not (latest_manifest := max(versions_dir.names(), default=None)):
        return []
    referenced = map(
        data_dir.child,
        Version(**json.loads(versions_dir.read_text(latest_manifest))).folders_of(),
    )
    write_dirs = (Folder(spark, data_dir.child(name)) for name in data_dir.names())
    return sorted(
        {
            write_dir.child(name)
            for write_dir in write_dirs
            for name in write_dir.names()
        }
        - set(referenced)
    )


class VersionedTable:
    """A versioned table stored in ``folder``, which is empty until its first commit.

    A writer deletes only data that it wrote itself, once none of its last ``kept_versions`` versions references it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        layout: ByTime | ColumnPartitioning,
        kept_versions: int = DEFAULT_RETAINED_VERSIONS,
    ) -> None:
        if kept_versions < 1:
            raise ValueError("The current version must be kept")
        self.layout = layout
        self._kept_versions = kept_versions
        self._spark, self._folder = spark, folder
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._data = Folder(spark, f"{folder}/data")
        self._versions = Folder(spark, f"{folder}/versions")
        self._known = Version(repr(layout))
        self._own_versions: deque[Version] = deque()
        self._own_folders: dict[str, set[str]] = {}
        if self.current().layout != repr(layout):
            raise ValueError(
                f"{folder} is laid out {self.current().layout}, not {layout}"
            )

    def current(self) -> Version:
        """Return the latest committed version."""
        latest_manifest = max(self._versions.names(), default=self._known.file)
        if latest_manifest != self._known.file:
            self._known = Version(
                **json.loads(self._versions.read_text(latest_manifest))
            )
        return self._known

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions (default: all). Later commits do not change the result."""
        return self._rows_in(self.current().folders_of(partitions))

    def replace(
        self, partitions: Iterable[int], rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``; a partition that receives no rows becomes empty."""
        truncated = {str(partition): [] for partition in partitions}
        written = self._write(rows)
        if unexpected_partitions := sorted(written.keys() - truncated.keys()):
            raise ValueError(
                f"Rows belong to partitions that are not being replaced: {unexpected_partitions}"
            )
        self._commit(truncated | written, batch_id)

    def superseded(self) -> list[str]:
        """List folders unreferenced by the current version. This writer never deletes those from earlier runs."""
        return list_superseded_folders(self._spark, self._folder)

    def _rows_in(self, folders: Iterable[str]) -> DataFrame:
        return read_folders(
            self._spark, self._schema, [self._data.child(folder) for folder in folders]
        )

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        """Write ``rows``, sorted to enable data skipping, and return the new folder of each partition."""
        write_id = uuid.uuid4().hex
        target = Folder(self._spark, self._data.child(write_id))
        partitioned = rows.select(
            *self._columns, self.layout.part().alias("part")
        ).hint("rebalance", "part")
        partitioned.sortWithinPartitions("part", self.layout.column).write.partitionBy(
            "part"
        ).parquet(target.path)
        written = {
            entry.removeprefix("part="): [f"{write_id}/{entry}"]
            for entry in target.names()
        }
        self._own_folders[write_id] = {folder for (folder,) in written.values()}
        return written

    def _commit(
        self, changes: Mapping[str, list[str]], batch_id: int | None = None
    ) -> int:
        previous = self.current()
        folders = {
            partition: paths
            for partition, paths in {**previous.folders, **changes}.items()
            if paths
        }
        last_batch_id = previous.batch_id if batch_id is None else batch_id
        version = Version(previous.layout, previous.number + 1, last_batch_id, folders)
        self._versions.create_text(version.file, json.dumps(asdict(version)))
        self._own_versions.append(version)
        self._expire()
        return version.number

    def _expire(self) -> None:
        if len(self._own_versions) <= self._kept_versions:
            return
        self._versions.remove(self._own_versions.popleft().file)
        referenced = {
            folder for version in self._own_versions for folder in version.folders_of()
        }
        for write_id, folders in self._own_folders.items():
            for expired in folders - referenced if folders & referenced else [write_id]:
                self._data.remove(expired)
        self._own_folders = {
            write_id: folders & referenced
            for write_id, folders in self._own_folders.items()
            if folders & referenced
        }
