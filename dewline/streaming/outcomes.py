"""Streaming message counts by ingestion outcome."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.times import floor_time
from dewline.operators.payloads import classify_messages
from dewline.settings import IngestSettings, Trigger
from dewline.sources.table import Batch, Table
from dewline.sources.warehouse import Warehouse
from dewline.streaming.runner import start_stream

COUNTS = {
    "minute_start": "timestamp",
    "outcome": "string",
    "messages": "bigint",
    "payload_bytes": "bigint",
}


def counts_table(warehouse: Warehouse) -> Table:
    """Return the table of per-batch counts by arrival minute and outcome; sum with ``added_up``."""
    return warehouse.table("outcome_counts", COUNTS, "minute_start")


def stream_outcome_counts(
    messages: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = Trigger(),
    settings: IngestSettings = IngestSettings(),
) -> StreamingQuery:
    """Append each batch's counts to ``counts_table`` exactly once, even if the batch is replayed.

    The stream is stateless, so a message is counted no matter how late its file arrives.
    """
    table = counts_table(warehouse)
    outcomes_df = classify_messages(messages, settings).select(
        floor_time("received_at", timedelta(minutes=1)).alias("minute_start"),
        "outcome",
        lit(1).alias("messages"),
        octet_length("payload").alias("payload_bytes"),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(added_up(batch_df), batch)

    return start_stream(
        outcomes_df, process_batch, warehouse.checkpoint("outcome_counts"), trigger
    )


def added_up(counts: DataFrame) -> DataFrame:
    """Sum partial counts into one row per minute and outcome."""
    return counts.groupBy("minute_start", "outcome").agg(
        expr("sum(messages) AS messages"), expr("sum(payload_bytes) AS payload_bytes")
    )


def with_running_totals(counts: DataFrame) -> DataFrame:
    """Aggregate with ``added_up`` and add a running ``messages_total`` per outcome.

    Aggregating first limits each window partition to one row per minute.
    """
    running_window = Window.partitionBy("outcome").orderBy("minute_start")
    return added_up(counts).withColumn(
        "messages_total", F.sum("messages").over(running_window)
    )
