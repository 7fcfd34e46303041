"""Continuous ingestion of the message stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dewline.operators.ingest import ingest_batch
from dewline.operators.points import to_lines
from dewline.operators.readings import ingest_messages, project_readings
from dewline.operators.registry import register_devices
from dewline.settings import SINKS, IngestSettings, Trigger
from dewline.sources.names import NameMaps
from dewline.sources.scratch import cached
from dewline.sources.table import Batch
from dewline.sources.warehouse import Warehouse
from dewline.streaming.runner import start_stream


def stream_ingest(
    messages: DataFrame,
    names: NameMaps,
    warehouse: Warehouse,
    trigger: Trigger = Trigger(),
    settings: IngestSettings = IngestSettings(),
) -> StreamingQuery:
    """Ingest messages, however late or early, into the registry, measurements and quarantine."""
    process_batch = partial(
        ingest_batch, names=names, warehouse=warehouse, settings=settings, streamed=True
    )
    return start_stream(messages, process_batch, warehouse.checkpoint("table"), trigger)


def stream_points(
    messages: DataFrame,
    names: NameMaps,
    warehouse: Warehouse,
    trigger: Trigger = Trigger(),
    settings: IngestSettings = IngestSettings(),
) -> StreamingQuery:
    """Continuously export readings as line protocol. A batch without points writes nothing."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(to_lines(project_readings(batch_df, names, settings))) as lines_df:
            if lines_df.count():
                warehouse.points.write(lines_df, batch)

    return start_stream(
        messages, process_batch, warehouse.checkpoint("points"), trigger
    )


def stream_fan_out(
    messages: DataFrame,
    names: NameMaps,
    warehouse: Warehouse,
    trigger: Trigger = Trigger(),
    settings: IngestSettings = IngestSettings(),
    sink: str = "both",
) -> list[StreamingQuery]:
    """Start the ``table`` sink, the ``points`` sink or ``both``.

    Each sink is a separate query with its own checkpoint, so one can lag, fail or be enabled later
    without affecting the other.
    """
    if sink not in SINKS:
        raise ValueError(f"sink must be one of {', '.join(SINKS)}")
    sink_jobs = {"table": stream_ingest, "points": stream_points}
    return [
        sink_jobs[name](messages, names, warehouse, trigger, settings)
        for name in SINKS[sink]
    ]


def stream_devices(
    messages: DataFrame,
    names: NameMaps,
    warehouse: Warehouse,
    trigger: Trigger = Trigger(),
    settings: IngestSettings = IngestSettings(),
) -> StreamingQuery:
    """Update only the device registry, for a warehouse that ``stream_ingest`` does not populate."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        valid_df = ingest_messages(batch_df, names, settings).filter("reason IS NULL")
        register_devices(warehouse, valid_df, batch)

    return start_stream(
        messages, process_batch, warehouse.checkpoint("devices"), trigger
    )
