"""Base classes for streaming jobs: output directory, checkpointing and query startup."""

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from baudbook.session import temporary_settings
from baudbook.sources.tables import read_tables
from baudbook.storage.folders import Folder

# Defaults that the session config can override.
_STREAM_SETTINGS = {
    # Keep state on executor disks so that it can exceed available memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job's output waits on a watermark, so no-data micro-batches have nothing to emit.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """A job over one or more streams. Restarting on the same path resumes from its checkpoint."""

    # Streaming inputs passed to `start`, and static inputs passed to the constructor.
    streamed_tables: ClassVar[tuple[str, ...]]
    static_tables: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    @classmethod
    def on_collection(cls, spark: SparkSession, data_dir: str, path: str) -> Self:
        """Create the job at `path`, reading its static tables from `data_dir`."""
        return cls(spark, path, *read_tables(spark, data_dir, *cls.static_tables))

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '1 minute', or `availableNow` if unset.

        `partitions` overrides the session's shuffle partition count, which is fixed on first start.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(*streams).trigger(**trigger)
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STREAM_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        # A query copies the session config when it starts.
        with temporary_settings(self.spark, settings):
            return writer.start(checkpointLocation=(self.folder / "checkpoint").path)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that connects the input streams to the job's sink."""


class BatchWritingJob(StreamJob):
    """A job that writes each micro-batch through `foreachBatch`.

    Spark replays an interrupted micro-batch with the same batch ID, so `_store` must be
    idempotent.
    """

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to `_store`."""
        return stream

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._prepare(stream).writeStream.foreachBatch(self._run_batch)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store(batch_df, batch_id)


class StatefulJob(BatchWritingJob):
    """A `foreachBatch` job with stateful transformations, such as deduplication by ID."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state as the batch is consumed, so it must be evaluated once and in full,
        # whether `_store` reads it twice or, for a replayed batch, not at all.
        batch_df.persist().write.format("noop").mode("append").save()
        try:
            self._store(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def batch_name(batch_id: int) -> str:
    """Return the name under which a batch's output is stored."""
    return f"batch-{batch_id:09d}"
