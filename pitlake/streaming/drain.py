"""Helpers for running streaming queries with the availableNow trigger."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pitlake.sources.tables import CommitMarker

# Spark retains progress for only the last 100 batches, so poll while the query is running.
_POLL_SECONDS = 10


@dataclass(frozen=True)
class BatchProgress:
    """The batch ID, input row count and observed metrics of a completed micro-batch."""

    number: int
    rows_read: int
    observed: dict[str, int]


@contextmanager
def _managed_query(
    writer: DataStreamWriter, checkpoint: str
) -> Iterator[StreamingQuery]:
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        yield query
    finally:
        query.stop()


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> list[BatchProgress]:
    """Process all new input since the checkpoint, then stop and return the progress of each micro-batch."""
    batches: dict[int, BatchProgress] = {}
    finished = False
    with _managed_query(writer, checkpoint) as query:
        while not finished:
            finished = query.awaitTermination(_POLL_SECONDS)
            for progress in query.recentProgress:
                if "addBatch" in progress.durationMs:
                    metrics = {
                        k: v
                        for row in progress.observedMetrics.values()
                        for k, v in row.asDict().items()
                    }
                    batches[progress.batchId] = BatchProgress(
                        progress.batchId, progress.numInputRows, metrics
                    )
    return list(batches.values())


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, CommitMarker], object],
) -> None:
    """Call ``batch_fn`` on each available micro-batch. Writes using its commit marker are idempotent on replay."""
    sc = stream_df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_fn(
            batch_df,
            CommitMarker(
                sc.getLocalProperty("sql.streaming.queryId") or checkpoint, batch_id
            ),
        )

    with _managed_query(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint
    ) as query:
        query.awaitTermination()
