"""Base classes for streaming jobs, which run on a processing-time or available-now trigger.

Each job stores its checkpoint and output in one folder. No job sets a watermark, because reports
arrive weeks late and out of order and must not be dropped. Most jobs cover one quarter, which
bounds their state; the next quarter uses a new folder. The two jobs that cover all periods keep one
row per hour and one row per revised leg, respectively.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from legwork.period import DEFAULT_QUARTER, Quarter
from legwork.sources.storage import discarding_checkpoints, join_path, session_settings
from legwork.sources.tables import stream_raw
from legwork.sources.versioned import BucketedTable

# Use RocksDB to keep per-itinerary and per-leg state on disk instead of on the executor heap.
# Values set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that consumes one stream of raw rows for each table in `sources`.

    When restarted with the same folder, it resumes from its checkpoint.
    """

    sources: tuple[str, ...] = ("flights",)

    def __init__(
        self, spark: SparkSession, folder: str, quarter: Quarter = DEFAULT_QUARTER
    ):
        self.spark = spark
        self.folder = folder
        self.quarter = quarter

    def streams(self, data_dir: str) -> list[DataFrame]:
        """Return a file stream for each of the job's source tables in `data_dir`."""
        return [stream_raw(self.spark, data_dir, name) for name in self.sources]

    def start(self, *streams: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Process micro-batches at the given interval until the returned query is stopped."""
        return self._start(streams, processingTime=every)

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return the output table."""
        query = self._start(streams, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed batch."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformation and sink."""

    def _start(self, streams: tuple[DataFrame, ...], **trigger) -> StreamingQuery:
        writer = self._writer(*streams).option(
            "checkpointLocation", self._path("progress")
        )
        state_conf = {
            name: self.spark.conf.get(name, value)
            for name, value in _STATE_SETTINGS.items()
        }
        # A query copies the session config when it starts.
        with session_settings(self.spark, state_conf):
            return writer.trigger(**trigger).start()

    def _path(self, name: str) -> str:
        return join_path(self.folder, name)


class AggregateJob(StreamJob):
    """A job that upserts a streaming aggregate into a table with one row per value of `keys`.

    Spark keeps the running values in its state store and partially aggregates before the shuffle,
    so hot keys do not cause skew. Each batch rewrites only the buckets with changed keys and uses
    its batch ID as the table version, which makes replays after a restart idempotent.
    """

    keys: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, folder: str, quarter: Quarter = DEFAULT_QUARTER
    ):
        super().__init__(spark, folder, quarter)
        self._aggregates = BucketedTable(
            spark, self._path("aggregates"), self._bucket()
        )

    def read(self) -> DataFrame:
        return self._aggregates.read()

    @abstractmethod
    def _aggregate(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming aggregate, grouped by `keys`."""

    @abstractmethod
    def _bucket(self) -> Column:
        """Return the bucket expression. Keys updated around the same time should share a bucket."""

    def _refresh(self, batch_id: int) -> None:
        """Update any table derived from the aggregates. May be called again for the same batch."""

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._aggregates.holds(batch_id):
            # Spark commits the batch's state only if all of its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._aggregates.upsert(batch_df, self.keys, batch_id)
        with discarding_checkpoints(self.spark):
            self._refresh(batch_id)
