"""Source, checkpoint and trigger handling shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def read_landing(
    spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from the landing ``folder`` with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint and tables in ``folder`` and resume from it on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that processes the job's input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``, e.g. ``"10 minutes"``; if unset, process available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input in as many micro-batches as needed, blocking until done."""
        self.start(*streams).awaitTermination()
