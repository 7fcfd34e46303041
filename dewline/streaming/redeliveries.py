"""Deduplication of messages that the broker delivered more than once."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.times import to_micros
from dewline.operators.ordered import Ordering
from dewline.schemas import MESSAGES
from dewline.settings import Trigger
from dewline.sources.table import Batch, Table
from dewline.sources.warehouse import Warehouse
from dewline.streaming.runner import start_stream

# State schema: when each topic and payload hash was last seen, in epoch microseconds.
_SIGHTINGS = {"topic": "string", "digest": "string", "at": "bigint"}


def deduplicated_table(warehouse: Warehouse) -> Table:
    """Return the table of messages with redeliveries removed."""
    return warehouse.table(
        "first_deliveries", MESSAGES, "received_at", ("received_at",)
    )


def stream_drop_redeliveries(
    messages: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = Trigger(),
    within: timedelta = timedelta(seconds=60),
) -> StreamingQuery:
    """Deduplicate messages by topic and payload and append them to ``deduplicated_table``.

    Every duplicate restarts the ``within`` window, which Spark's built-in deduplication cannot
    express, so recent last-seen times are kept in a state table between batches. A batch that is
    out of order by ``received_at`` raises an error.
    """
    output = deduplicated_table(warehouse)
    state = warehouse.table("recent_deliveries", _SIGHTINGS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = batch_df.selectExpr(
            "*", "sha2(payload, 256) AS digest", "unix_micros(received_at) AS at"
        )
        max_arrival = batch_df.agg(F.max("at")).first()[0]
        if max_arrival is None or state.has_applied(batch):
            return
        parts = state.parts()
        deliveries_df = batch_df.unionByName(
            state.read(parts), allowMissingColumns=True
        )
        # State rows have a null message_id, so they sort before batch rows with the same timestamp.
        ordering = Ordering.fit(batch_df, ["topic", "digest"], "at", "message_id")
        deduplicated_df = ordering.previous(deliveries_df, "at").filter(
            f"message_id IS NOT NULL AND (previous IS NULL OR at - previous.at > {to_micros(within)})"
        )
        # Commit the output before updating the state, so a retry computes the same output.
        output.append(deduplicated_df, batch)
        recent_df = deliveries_df.filter(col("at") >= max_arrival - to_micros(within))
        state.replace(
            parts,
            recent_df.groupBy("topic", "digest").agg(expr("max(at) AS at")),
            batch,
        )

    checkpoint = warehouse.checkpoint("first_deliveries")
    return start_stream(messages, process_batch, checkpoint, trigger, in_order=True)
