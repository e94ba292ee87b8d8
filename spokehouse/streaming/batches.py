"""Helpers for writing streaming micro-batches to stored tables with `foreachBatch`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse.scratch import Scratch


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval` such as "5 minutes", the query processes all available input and stops.
    In both modes it resumes from the checkpoint, which must be on shared storage.
    """

    checkpoint: str
    interval: str | None = None


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `handler(batch_df, batch_name)` for each micro-batch.

    Batch names are unique across streams and stable when a batch is replayed after a restart, so
    handlers can use them as idempotency keys for exactly-once writes. A batch's scratch
    directories are deleted when the batch ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with Scratch(batch_df.sparkSession):
            handler(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", options.checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
