"""Configure and start streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.session import SHUFFLE_PARTITIONS_KEY, task_count, temporary_defaults

# Keys are never evicted from state, so use RocksDB to avoid being limited by the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval of a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available input and
    stops. Restarting with the same ``checkpoint`` directory resumes from the saved progress.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start the query, passing each batch's new and updated rows and ID to ``process_batch``.

        The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        # The query copies the session config on start, so the settings can be restored afterwards.
        spark = stream_df.sparkSession
        with temporary_defaults(
            spark, {**_ROCKSDB_STATE_CONF, SHUFFLE_PARTITIONS_KEY: task_count(spark)}
        ):
            return writer.start(checkpointLocation=self.checkpoint)
