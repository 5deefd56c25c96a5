"""Run streaming queries with exactly-once writes to the warehouse.

These streams use no watermarks: rows arrive out of order, up to ten days late, and must be kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from pledgebook.errors import ConcurrentWriteError
from pledgebook.sources.book import Book
from pledgebook.sources.scratch import materialize, scratch_scope
from pledgebook.sources.table import Table

Writes = Mapping[Table, DataFrame]

# Maximum number of times a batch is recomputed after a write conflict with another job.
MAX_RETRIES = 3


def run_stream(
    book: Book,
    name: str,
    stream_df: DataFrame,
    build_writes: Callable[[DataFrame], Writes],
    output_mode: str = "append",
) -> None:
    """Commit each micro-batch's writes, either until the input is exhausted or indefinitely.

    Each commit is labelled with its batch ID, and the checkpoint is stored in the same warehouse.
    If Spark replays an already committed batch after a restart, the batch is skipped.

    Args:
        build_writes: Returns the table writes for one micro-batch.
        output_mode: Use ``update`` for stateful streams.
    """
    warehouse = book.warehouse

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Losing the checkpoint resets batch IDs but also changes the query ID, so labels stay unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"{name}-{query_id}-{batch_id}"
        with scratch_scope(book.spark):
            if output_mode == "update":
                # Evaluating the batch updates state, so do it exactly once, even on a replay.
                batch_df = materialize(batch_df, book.spark)
            for retries_left in range(MAX_RETRIES, -1, -1):
                try:
                    if not warehouse.has_label(label):
                        warehouse.commit(build_writes(batch_df), label)
                    return
                except ConcurrentWriteError:
                    if not retries_left:
                        raise

    interval = book.settings.stream_interval
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
