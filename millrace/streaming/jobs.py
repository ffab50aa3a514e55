"""Shared streaming job runner that applies each micro-batch to a job's tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.sources.exports import Export
from millrace.sources.scratch import scratch_scope
from millrace.sources.store import TableStore

MAX_BATCH_BYTES = 256 * 1024**3


def count_applied_batches(store: TableStore) -> int:
    return store.notes.get("last_batch", -1) + 1


@dataclass(frozen=True)
class StreamJob:
    """A job that reads `inputs` as streams, transforms them with `prepare`, and passes each micro-batch to `apply`.

    If `needs_whole_deliveries` is set, all available files are processed in one batch regardless of size,
    because a size limit could split a delivery across batches.
    """

    inputs: tuple[Export, ...]
    prepare: Callable[..., DataFrame]
    apply: Callable[[TableStore, DataFrame], object]
    needs_whole_deliveries: bool = False

    def start(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        every: str | None = None,
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start a query that streams files from `<inbox>/<export name>.parquet/` into the tables under `root`.

        `every` is the trigger interval, such as '5 minutes'. If omitted, the job processes the available files and stops.
        The batch ID is committed atomically with the batch's changes, so an already committed batch that Spark
        retries after a crash is skipped.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            store = TableStore(batch.sparkSession, root)
            if batch_id >= count_applied_batches(store):
                with scratch_scope():
                    self.apply(store, batch)
                store.commit(last_batch=batch_id)

        max_bytes = None if self.needs_whole_deliveries else batch_bytes
        streams = (export.stream(spark, inbox, max_bytes) for export in self.inputs)
        writer = self.prepare(*streams).writeStream.option(
            "checkpointLocation", f"{root}/_progress"
        )
        writer = (
            writer.trigger(availableNow=True)
            if every is None
            else writer.trigger(processingTime=every)
        )
        return writer.foreachBatch(process_batch).start()
