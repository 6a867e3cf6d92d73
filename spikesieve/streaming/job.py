"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spikesieve.sources.versions import LoadTransaction, VersionedFolder

# A snapshot of a table written by a stream stays readable for this many subsequent batches.
STREAM_RETAINED_VERSIONS = 100


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one folder.

    On restart, Spark replays the unfinished batch to ``write_batch`` with the same rows and batch
    ID, so every job's writes must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream before its batches are passed to ``write_batch``."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def finish(self) -> None:
        """Flush any buffered rows once the input has ended. Does nothing by default."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result of all batches so far from the output tables."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job.

        With a ``trigger_interval`` such as ``"5 seconds"``, it runs until stopped. Without one, it
        processes all available data and then stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .start()
        )


class StatefulStreamJob(StreamJob):
    """A job that counts arbitrarily late rows, so no watermark can bound its state.

    Its state (``memory``) is stored in time-partitioned, compacted tables instead of Spark's state
    store. Each batch reads only the affected partitions and is committed exactly once, atomically
    with its batch ID.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.memory = VersionedFolder(
            spark, f"{folder}/memory", STREAM_RETAINED_VERSIONS
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self.memory.load() as txn:
            if batch_id > txn.notes.get("batch", -1):
                self.take_in(batch, batch_id, txn)
                txn.notes["batch"] = batch_id

    @abstractmethod
    def take_in(self, batch: DataFrame, batch_id: int, txn: LoadTransaction) -> None:
        """Update the job's state with a new batch."""
