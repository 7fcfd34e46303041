"""Hourly statistics from the stream of measurements."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.times import EPOCH, HOUR, current_hour, to_micros, ts_hour
from dewline.operators.rollup import closed_rows, hourly_rollup
from dewline.schemas import HOURLY, MEASUREMENTS
from dewline.settings import Trigger
from dewline.sources.files import Folder
from dewline.sources.table import Batch, Table, no_rows
from dewline.sources.warehouse import Warehouse
from dewline.streaming.runner import report_discarded, start_stream

_NOT_ROLLED_UP = "id", "tx_power", "measurement_sequence_number", "data_format"
_PENDING_SCHEMA = {
    name: dtype for name, dtype in MEASUREMENTS.items() if name not in _NOT_ROLLED_UP
}


def final_hours_table(warehouse: Warehouse) -> Table:
    """Return the output table of ``stream_hourly``, separate from the maintenance rollup table."""
    return warehouse.table("final_hours", HOURLY, "ts_hour", ("device_fk", "ts_hour"))


def _before_deadline(lateness: timedelta) -> Column:
    return unix_micros("received_at") - unix_micros(ts_hour()) < to_micros(
        HOUR + lateness
    )


def final_hours(
    measurements: DataFrame, max_arrival: datetime, lateness: timedelta = 6 * HOUR
) -> DataFrame:
    """Aggregate the device-hours that are final as of the arrival time ``max_arrival``.

    An hour's deadline is ``lateness`` after its end, and only rows that arrived before it count.
    The result is range-partitioned by time.
    """
    df = closed_rows(
        measurements.filter(_before_deadline(lateness)), max_arrival - lateness
    )
    count = df.count()
    return (
        hourly_rollup(df, max_arrival, count)
        if count
        else no_rows(df.sparkSession, HOURLY)
    )


def stream_hourly(
    measurements: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = Trigger(),
    lateness: timedelta = 6 * HOUR,
) -> StreamingQuery:
    """Append each finalized hour to ``final_hours_table`` exactly once.

    Progress is tracked by arrival time, because with event time one gateway with a fast clock would
    make all other rows late. Rows for open hours are buffered in a table. Spark's state store would
    hold all of a batch's hours in a fixed number of partitions, regardless of backlog size.
    """
    output = final_hours_table(warehouse)
    pending = warehouse.table("open_hours", _PENDING_SCHEMA)
    checkpoint = warehouse.checkpoint("final_hours")
    progress = Folder(warehouse.spark, checkpoint)

    def first_open_hour(max_arrival: datetime | None) -> datetime | None:
        return max_arrival and current_hour(max_arrival - lateness)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if pending.has_applied(batch):
            return
        saved_arrival = (
            progress.read_text(f"reached/{batch.number - 1}") if batch.number else ""
        )
        prev_arrival = datetime.fromisoformat(saved_arrival) if saved_arrival else None
        is_on_time = _before_deadline(lateness)
        is_open = (
            col("ts") >= first_open_hour(prev_arrival) if prev_arrival else lit(True)
        )
        max_micros, discarded_count = batch_df.agg(
            unix_micros(greatest(F.max("received_at"), lit(prev_arrival))),
            count_if(is_on_time & ~is_open),
        ).first()
        max_arrival = (
            None if max_micros is None else EPOCH + timedelta(microseconds=max_micros)
        )
        progress.publish_text(
            f"reached/{batch.number}", max_arrival.isoformat() if max_arrival else ""
        )
        report_discarded(batch, discarded_count)

        accepted_df = batch_df.filter(is_on_time & is_open).select(*_PENDING_SCHEMA)
        if first_open_hour(max_arrival) == first_open_hour(prev_arrival):
            pending.append(accepted_df, batch)
            return
        parts = pending.parts()
        accepted_df = pending.read(parts).union(accepted_df)
        # Commit the output before updating the state, so a retry computes the same output.
        if not output.has_applied(batch):
            hourly_df = final_hours(accepted_df, max_arrival, lateness)
            output.commit(output.stage(hourly_df, in_time_ranges=True), batch=batch)
        pending.replace(
            parts, accepted_df.filter(col("ts") >= first_open_hour(max_arrival)), batch
        )

    return start_stream(measurements, process_batch, checkpoint, trigger)
