"""File system utilities that work with whichever file system the cluster is configured for."""

from __future__ import annotations

import io
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, timestamp_millis

_SCHEME_AND_HOST = re.compile(r"([^:/]+):(?://([^/]*))?")
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_COPY_BYTES = 4 << 20


class TaskFileSystem:
    """Arrow-based access to fully qualified Hadoop paths for Python tasks, which cannot call the Hadoop API."""

    def __init__(self) -> None:
        self._systems: dict[str, tuple[FileSystem, str]] = {}

    def _locate(self, path: str) -> tuple[FileSystem, str]:
        prefix = _SCHEME_AND_HOST.match(path)
        uri = f"{_ARROW_SCHEMES.get(prefix[1], prefix[1])}://{prefix[2] or ''}/"
        if uri not in self._systems:
            self._systems[uri] = FileSystem.from_uri(uri)
        fs, root = self._systems[uri]
        return fs, root.rstrip("/") + path[prefix.end() :]

    def look_up(self, path: str) -> FileInfo:
        """Return the type, size and modification time of ``path``."""
        fs, fs_path = self._locate(path)
        return fs.get_file_info(fs_path)

    def kind(self, path: str) -> FileType:
        """Return the type of ``path``: file, directory or not found."""
        return self.look_up(path).type

    def entries(self, folder: str) -> Iterator[FileInfo]:
        """Yield the direct children of ``folder`` with whatever metadata the listing provides.

        Remote listings include sizes and modification times. A locally mounted folder would need one stat call per
        file, so only names are streamed, and all entries except subfolders have an unknown type until looked up.
        """
        fs, fs_path = self._locate(folder)
        if not isinstance(fs, LocalFileSystem):
            yield from fs.get_file_info(FileSelector(fs_path))
            return
        with os.scandir(fs_path) as dir_entries:
            for entry in dir_entries:
                yield FileInfo(
                    entry.path,
                    FileType.Directory if entry.is_dir() else FileType.Unknown,
                )

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, fs_path = self._locate(path)
        return fs.open_input_file(fs_path)

    def create(self, path: str) -> pa.NativeFile:
        """Open a new file for writing, creating parent folders as needed."""
        fs, fs_path = self._locate(path)
        fs.create_dir(posixpath.dirname(fs_path))
        return fs.open_output_stream(fs_path, compression=None)

    def rename(self, path: str, new_path: str) -> None:
        """Move a file to ``new_path``, overwriting it. Do nothing if another task attempt already moved the file."""
        (fs, source), (_, target) = self._locate(path), self._locate(new_path)
        fs.create_dir(posixpath.dirname(target))
        try:
            fs.move(source, target)
        except OSError:
            if (self.kind(path), self.kind(new_path)) != (
                FileType.NotFound,
                FileType.File,
            ):
                raise

    def join(self, parts: Sequence[str], path: str, header_lines: int = 0) -> None:
        """Concatenate ``parts`` into ``path``, overwriting it and keeping only the first part's header.

        The output is staged next to the first part and renamed once complete. The parts are kept, so retries are safe.
        """
        temp_path = f"{posixpath.dirname(parts[0])}/_joined-{uuid.uuid4().hex}"
        fs, fs_path = self._locate(temp_path)
        with fs.open_output_stream(fs_path, compression=None) as output:
            for index, part in enumerate(parts):
                with io.BufferedReader(self.open(part)) as reader:
                    for _ in range(header_lines if index else 0):
                        reader.readline()
                    shutil.copyfileobj(reader, output, _COPY_BYTES)
        self.rename(temp_path, path)


def list_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return ``uri`` and ``modified`` for the zero-byte files that a ``binaryFile`` scan lists but skips.

    Spark's file index stays in the JVM and is compared with the scanned rows on the executors.
    No file is opened, and only the empty files need individual status lookups.
    """
    spark = scan_df.sparkSession
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    uris = jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toSeq()
    listed_jdf = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    counts_df = (
        DataFrame(listed_jdf, spark)
        .union(scan_df.select(input_file_name()))
        .groupBy("value")
        .count()
    )
    paths = [
        jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        for uri, _ in counts_df.filter("count = 1").collect()
    ]
    mtimes = [
        path.getFileSystem(hadoop_conf).getFileStatus(path).getModificationTime()
        for path in paths
    ]
    encoded_uris = pa.array(
        [quote(path.toString(), safe=":/") for path in paths], pa.string()
    )
    empty_files_df = spark.createDataFrame(
        pa.table({"uri": encoded_uris, "millis": pa.array(mtimes, pa.int64())})
    )
    return empty_files_df.select("uri", timestamp_millis("millis").alias("modified"))


class Folder:
    """A folder on any file system Spark can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._context = spark.sparkContext
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, which resolves the same way on every node."""
        return self._fs.makeQualified(self._location).toString()

    def is_open_to_tasks(self) -> bool:
        """Return whether :class:`TaskFileSystem` can access the folder; false for globs or schemes Arrow lacks."""
        try:
            return TaskFileSystem().kind(self.qualified) == FileType.Directory
        except (OSError, pa.ArrowException):
            return False

    def child(self, name: str) -> str:
        """Return the path of the child entry ``name``."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._fs.exists(self._location)

    def has(self, name: str) -> bool:
        """Return whether the folder exists and contains ``name``."""
        return self._fs.exists(self._hadoop_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size_of(self, name: str) -> int:
        """Return the recursive size of an entry in bytes."""
        return self._fs.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries that the caller created in this run."""
        self._fs.delete(self._hadoop_path(self.child(name)), True)

    def rename_files(self, target_of: Callable[[str], str]) -> None:
        """Sequentially move each file under the folder to ``target_of(path)``, overwriting existing files."""
        hadoop = self._context._jvm.org.apache.hadoop.fs
        source_paths = []
        files = self._fs.listFiles(self._location, True)
        while files.hasNext():
            source_paths.append(files.next().getPath())
        rename_options = self._context._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        for path in source_paths:
            target = self._hadoop_path(target_of(path.toString()))
            self._fs.mkdirs(target.getParent())
            file_context.rename(path, target, rename_options)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self.child(f"_draft-{uuid.uuid4().hex}"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._hadoop_path(self.child(name))
        ):
            raise FileExistsError(self.child(name))

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        location = self._hadoop_path(path)
        self._fs.mkdirs(location)
        self._fs.deleteOnExit(location)
        return path
