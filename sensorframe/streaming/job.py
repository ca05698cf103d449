"""Base class for streaming jobs: table management, startup and checkpoint recovery."""

import abc
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorframe.sources.files import Location
from sensorframe.sources.scratch import new_scratch_path, scratch_scope
from sensorframe.sources.tables import stream_table
from sensorframe.sources.versioned import BatchId, VersionedTable

# A partition with more than this many micro-batch folders is compacted into a single folder.
MAX_FOLDERS = 64


class StreamJob(abc.ABC):
    """A streaming job that stores its tables and checkpoint under one root. Restarting on that root resumes it.

    Spark replays an unfinished micro-batch from the checkpoint with the same batch ID, and each table skips IDs it has
    already committed. A job must write last to the table that its other writes are derived from, so that a failure
    between any two writes neither loses nor duplicates data.
    """

    #: Input table names, in the order their streams are passed to `prepare`.
    inputs: Sequence[str]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables: list[VersionedTable] = []

    @abc.abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abc.abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output from the data committed so far."""

    def table(
        self,
        name: str,
        partition_date: Column | None = None,
        summary: Column | None = None,
    ) -> VersionedTable:
        """Register and return a versioned table under the job's root."""
        self.tables.append(
            VersionedTable(
                self.spark,
                posixpath.join(self.root, name),
                partition_date,
                summary=summary,
            )
        )
        return self.tables[-1]

    def compact(self, max_folders: int) -> None:
        """Compact the files appended by micro-batches."""
        for table in self.tables:
            table.compact(max_folders)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running at trigger interval `every`, e.g. ``"5 minutes"``."""
        checkpoint = Location(self.spark, self.root, "_checkpoint")
        if not checkpoint.exists() and any(table.exists() for table in self.tables):
            raise FileNotFoundError(
                f"Without {checkpoint.path} there is no telling which input the tables hold"
            )
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def follow(
        self, data_dir: str, every: str | None = None, **source_options
    ) -> StreamingQuery:
        """Start the job on file streams over the input tables in `data_dir`."""
        streams = [
            stream_table(self.spark, data_dir, name, **source_options)
            for name in self.inputs
        ]
        return self.start(*streams, every=every)

    @classmethod
    def catch_up(
        cls, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> DataFrame:
        """Process new files for the job at `root` and return its result. Start from scratch if `root` is omitted."""
        job = cls(spark, root or new_scratch_path(spark, "stream"))
        job.follow(data_dir).awaitTermination()
        return job.result()

    def _process(self, batch_df: DataFrame, batch_number: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, BatchId("stream", batch_number))
        self.compact(MAX_FOLDERS)
