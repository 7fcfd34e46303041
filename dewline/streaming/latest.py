"""Each device's current reading, for live gauges."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dewline.operators.views import newest_per_device
from dewline.schemas import MEASUREMENTS
from dewline.settings import Trigger
from dewline.sources.table import Batch, Table
from dewline.sources.warehouse import Warehouse
from dewline.streaming.runner import start_stream


def current_table(warehouse: Warehouse) -> Table:
    """Return the table of each batch's latest measurement per device, compacted by maintenance."""
    return warehouse.table("current_readings", MEASUREMENTS)


def current_measurements(warehouse: Warehouse) -> DataFrame:
    """One measurement per device. ``measurements_calculated`` adds today's labels on reading."""
    return newest_per_device(current_table(warehouse).read())


def stream_latest(
    measurements: DataFrame, warehouse: Warehouse, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Keep ``current_measurements`` up to date by appending one row per device in each batch.

    Selecting the latest row is unaffected by ordering and duplicates, so late data is safe.
    """
    table = current_table(warehouse)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(newest_per_device(batch_df), batch)

    return start_stream(
        measurements, process_batch, warehouse.checkpoint("current_readings"), trigger
    )
