"""Base class and helpers for streaming jobs with exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pledgemill.errors import MissingInputError, PledgemillError
from pledgemill.sources import storage
from pledgemill.sources.batch_table import BatchTable, KeyedTable
from pledgemill.sources.scratch import short_lived_scratch

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Incrementally updates `table` from a stream.

    The job's folder holds its tables and streaming checkpoint. When restarted with the same
    folder, the job resumes from the checkpoint, and replayed batches are not written twice.
    """

    table: BatchTable

    # Set by jobs whose state grows with the row count, to store it in RocksDB instead of the heap.
    has_large_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._refusal: PledgemillError | None = None

    @property
    def tables(self) -> list[BatchTable]:
        """All the tables that the job writes."""
        return [self.table]

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    def rows_to_store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to append for one micro-batch of the prepared stream."""
        return batch_df

    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""
        return self.table.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. "1 minute"), or else `availableNow`."""
        checkpoint_location = storage.join_path(self.folder, "progress")
        for table in self.tables:
            table.refresh()
            if table.last_batch >= 0 and not storage.exists(
                self.spark, checkpoint_location
            ):
                raise MissingInputError(
                    f"{checkpoint_location} is gone, so new batches would be taken for stored ones. "
                    "Start the job in a new folder."
                )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_location)
            .foreachBatch(self._store)
            .trigger(**trigger)
        )
        with self._state_store():
            return writer.start()

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate and return the job's result."""
        self._refusal = None
        query = self.start(stream, interval)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if self._refusal:
                raise self._refusal from None
            raise
        finally:
            query.stop()
        return self.result()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.last_batch:
            # The batch is already written, but Spark commits its state only if it is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        try:
            with short_lived_scratch():
                self.table.append(batch_id, self.rows_to_store(batch_df, batch_id))
        except PledgemillError as error:
            self._refusal = error
            raise
        if isinstance(self.table, KeyedTable):
            self.table.compact_if_due()

    @contextmanager
    def _state_store(self) -> Iterator[None]:
        """Temporarily enable RocksDB for large state, unless the user has configured a provider.

        A query copies the session config at startup, so the setting can be unset afterwards.
        """
        use_rocksdb = (
            self.has_large_state
            and self.spark.conf.get(_STATE_STORE_SETTING, None) is None
        )
        if use_rocksdb:
            self.spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            if use_rocksdb:
                self.spark.conf.unset(_STATE_STORE_SETTING)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears, with no lateness limit.

    `dropDuplicates` would send all copies of a row to one task; an aggregate merges them before
    the shuffle. `current_timestamp` is constant within a batch, even on replay, so a row is new
    if and only if its first and latest arrival times are equal. Requires the update output mode.
    """
    return (
        stream.withColumn("_arrival", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_arrival") == F.max("_arrival")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
