"""Helpers to start and await streaming queries that write to warehouse tables."""

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dewline.settings import Trigger
from dewline.sources.files import Folder
from dewline.sources.table import Batch

# Discarded row counts that ``await_all`` has yet to report, keyed by query id.
_discarded_counts: Counter[str] = Counter()


def start_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], object],
    checkpoint: str,
    trigger: Trigger,
    in_order: bool = False,
) -> StreamingQuery:
    """Call ``process_batch`` on each batch. A restart can replay the last batch with the same id.

    A batch's source is the query id, which is stable for the lifetime of the checkpoint, so a
    stream started from a fresh checkpoint is never mistaken for a replay of the old one.

    With ``in_order``, a batch that is out of order by ``received_at`` fails the stream before it
    is processed.
    """
    progress = Folder(df.sparkSession, checkpoint)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if in_order:
            _require_order(batch_df, batch_id, progress)
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, Batch(query_id, batch_id))

    writer = df.writeStream.foreachBatch(on_batch)
    if trigger.until_caught_up:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.flush_seconds:.3f} seconds")
    return writer.option("checkpointLocation", checkpoint).start()


def _require_order(batch_df: DataFrame, batch_id: int, progress: Folder) -> None:
    """Check arrival order, then save the high-water mark with the checkpoint for the next batch."""
    prev_max = int(progress.read_text_if_there(f"arrivals/{batch_id - 1}") or -(2**63))
    bounds = (
        f"coalesce({agg}(unix_micros(received_at)), {prev_max})"
        for agg in ("min", "max")
    )
    batch_min, batch_max = batch_df.selectExpr(*bounds).first()
    if batch_min < prev_max:
        raise ValueError(
            f"batch {batch_id} is {(prev_max - batch_min) / 1e6} seconds out of order"
        )
    progress.publish_text(f"arrivals/{batch_id}", str(batch_max))


def report_discarded(batch: Batch, row_count: int) -> None:
    """Record the count of dropped late rows for ``await_all``, without stopping the stream."""
    _discarded_counts[batch.source] += row_count


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate, then raise the first failure, if any.

    Rows dropped by a watermark or a job also count as a failure: their file arrived out of order.
    """
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as failure:
            failures.append(failure)
        state_operators = (
            op for batch in query.recentProgress for op in batch.stateOperators
        )
        dropped_by_watermark = sum(
            op.numRowsDroppedByWatermark for op in state_operators
        )
        if dropped := dropped_by_watermark + _discarded_counts.pop(query.id, 0):
            failures.append(
                ValueError(f"{dropped} rows were too far out of order to be used")
            )
    if failures:
        raise failures[0]
