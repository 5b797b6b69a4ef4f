"""Write a stream to a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.checkpoints import ScratchSpace
from tallyhouse.session import settings
from tallyhouse.sources.stored import Batch, StoredTable

# State grows with the number of keys, so keep it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTableWriter:
    """Applies a stream of new or updated rows to a table, one micro-batch at a time.

    Spark replays interrupted batches from the checkpoint in the table's directory. For idempotency,
    ``apply`` must pass the ``Batch`` to every write so tables can skip batches they have already
    committed. Set ``writes_through`` if ``apply`` only writes the rows, to avoid materializing them
    first.
    """

    changes: DataFrame
    table: StoredTable
    apply: Callable[[DataFrame, Batch], None]
    writes_through: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``.

        Without an interval, the query processes all available input and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(self._apply_batch)
            .option("checkpointLocation", f"{self.table.path}/checkpoint")
            .trigger(**trigger)
        )
        with settings(self.changes.sparkSession, _STATE_DEFAULTS, only_unset=True):
            return writer.start()

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate and return the table's rows."""
        self.start(interval).awaitTermination()
        return self.table.read()

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch("stream", batch_id)
        if self.writes_through and not self.table.has_batch(batch):
            self.apply(batch_df, batch)
            return
        # Reading the batch updates streaming state, so it must be consumed fully and exactly once.
        # Materializing ensures this and lets merges use AQE, which streaming plans do not.
        with ScratchSpace(self.table.spark) as scratch:
            self.apply(scratch.save(batch_df), batch)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch it first arrives, for a ``StreamingTableWriter``.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. Batches are identified by their timestamps, which Spark logs
    and reuses on replay.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )
