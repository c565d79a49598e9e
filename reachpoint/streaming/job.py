"""Base class for streaming jobs with checkpointing and idempotent writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reachpoint.scale.lineage import cached
from reachpoint.session import overridden

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# All-time distinct counts keep one state row per pair, which outgrows the default on-heap store.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Reporting the `numRowsTotal` progress metric costs an extra RocksDB lookup for every key written.
_TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables under `output`.

    On restart, Spark replays the last unfinished micro-batch with the same batch ID. The stored
    tables skip IDs they have already committed, so every row is counted exactly once.
    """

    # Whether `prepare` ends in an aggregation, in which case only updated rows are written.
    aggregates = False

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from the stored tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute".

        Without an interval, process all available input and then stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update" if self.aggregates else "append")
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(self._handle)
            .trigger(**trigger)
        )
        is_provider_set = self.spark.conf.get(_STATE_STORE_SETTING, None) is not None
        tracking_conf = {
            _TRACK_STATE_ROWS_SETTING: self.spark.conf.get(
                _TRACK_STATE_ROWS_SETTING, "false"
            )
        }
        with overridden(
            self.spark, tracking_conf | ({} if is_provider_set else _ROCKSDB_SETTINGS)
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        if not self.aggregates:
            self.store(batch, batch_id)
            return
        # Materialize so state updates exactly once, even if writes are skipped or several run.
        with cached(batch):
            batch.count()
            self.store(batch, batch_id)
