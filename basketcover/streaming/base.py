"""Base class for streaming jobs, with checkpointing and one table version per micro-batch."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketcover.runtime import (
    SHUFFLE_SETTING,
    session_settings,
    get_shuffle_partitions,
)
from basketcover.sinks.tables import VersionedTable

# Use RocksDB to keep unbounded state on disk. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A streaming job that writes micro-batch n as version n of ``table``.

    Spark may replay the last batch after a restart. The write is skipped if that version already
    exists, which gives exactly-once semantics. No job sets a watermark, so late rows still count.
    """

    output_mode = "append"

    def __init__(self, folder: str, table: VersionedTable):
        self.folder = folder
        self.table = table

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to write for one micro-batch of the prepared stream."""
        return batch

    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""
        return self.table.read()

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query or resume from its checkpoint, passing ``trigger`` to the writer."""
        spark = stream.sparkSession
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store)
        )
        state_conf = {
            name: spark.conf.get(name, value) for name, value in STATE_SETTINGS.items()
        }
        with session_settings(
            spark, {**state_conf, SHUFFLE_SETTING: get_shuffle_partitions(spark)}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id >= self.table.next_version():
            self.table.write(batch_id, self.changes(batch, batch_id))
        else:
            # Force evaluation: Spark only updates its state store when the batch is computed.
            batch.write.format("noop").mode("append").save()
