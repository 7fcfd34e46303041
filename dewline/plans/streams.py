"""Jobs that replay historical data through a streaming query and return its output table.

The data is replayed in several batches, and the stream is stopped and resumed between them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, timestamp_millis, upper

from dewline.operators.points import parse_lines, series_id
from dewline.operators.views import measurements_calculated
from dewline.plans.ingestion import stored_measurements, stored_registry
from dewline.service import compact_warehouse
from dewline.settings import IngestSettings
from dewline.sources.dataset import Dataset
from dewline.sources.warehouse import Warehouse
from dewline.streaming import (
    alerts,
    hourly,
    ingest,
    latest,
    outcomes,
    presence,
    redeliveries,
)
from dewline.streaming.replay import replay


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: IngestSettings = IngestSettings(),
) -> DataFrame:
    """Ingest the log as a stream and return the stored measurements."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output).import_tables(devices=data.devices)
    replay(
        data.log, ingest.stream_ingest, warehouse, names=data.names, settings=settings
    )
    compact_warehouse(warehouse)
    return stored_measurements(warehouse)


def stream_fan_out(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: IngestSettings = IngestSettings(),
    sink: str = "both",
) -> DataFrame:
    """Fan the stream out to the table and time-series sinks, and summarize each by device."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output)
    options = {"names": data.names, "settings": settings, "sink": sink}
    replay(data.messages, ingest.stream_fan_out, warehouse, **options)
    compact_warehouse(warehouse)
    table_rows = stored_measurements(warehouse).selectExpr(
        "'table' AS sink", "device_id", "gateway_id", "ts"
    )
    point_rows = parse_lines(warehouse.points.read()).select(
        lit("points"),
        upper(series_id("device")),
        upper(series_id("gateway")),
        timestamp_millis("ts_ms"),
    )
    return (
        table_rows.union(point_rows)
        .groupBy("sink", "device_id", "gateway_id")
        .agg(
            expr("count(*) AS readings"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        )
    )


def stream_devices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: IngestSettings = IngestSettings(),
) -> DataFrame:
    """Update the device registry from the message stream and return it."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output).import_tables(devices=data.devices)
    replay(
        data.messages,
        ingest.stream_devices,
        warehouse,
        names=data.names,
        settings=settings,
    )
    compact_warehouse(warehouse)
    return stored_registry(warehouse, data.devices)


def stream_outcome_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: IngestSettings = IngestSettings(),
) -> DataFrame:
    """Count messages and bytes per minute and outcome, with running totals."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output)
    replay(data.messages, outcomes.stream_outcome_counts, warehouse, settings=settings)
    return outcomes.with_running_totals(outcomes.counts_table(warehouse).read())


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the message stream by dropping broker redeliveries."""
    warehouse = Warehouse(spark, output)
    replay(
        Dataset(spark, data_dir).messages,
        redeliveries.stream_drop_redeliveries,
        warehouse,
    )
    deduplicated = redeliveries.deduplicated_table(warehouse).read()
    return deduplicated.selectExpr(
        "message_id", "received_at", "topic", "octet_length(payload) AS payload_bytes"
    )


def stream_hourly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly statistics per device, emitted once after allowing six hours for late data."""
    warehouse = Warehouse(spark, output)
    replay(Dataset(spark, data_dir).measurements, hourly.stream_hourly, warehouse)
    return hourly.final_hours_table(warehouse).read().drop("day")


def stream_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest calculated reading for each device."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output)
    replay(data.measurements, latest.stream_latest, warehouse)
    compact_warehouse(warehouse)
    return measurements_calculated(latest.current_measurements(warehouse), data.devices)


def stream_excursion_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise alerts after three consecutive out-of-range temperatures and clear them on recovery."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output)
    history = data.measurements.select(
        "id", "ts", "device_fk", "temperature", "received_at"
    )
    replay(
        history,
        alerts.stream_excursion_alerts,
        warehouse,
        devices=data.devices,
        placements=data.placements,
    )
    return alerts.events_table(warehouse).read().drop("day")


def stream_tag_presence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each device's readings into visits, including those still open."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output)
    history = data.measurements.select("ts", "device_fk", "received_at")
    replay(history, presence.stream_tag_presence, warehouse)
    return presence.visits_table(warehouse).read().drop("day")
