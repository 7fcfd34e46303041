"""Jobs that load the broker log into a warehouse. Each reads back and returns what it wrote."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline import service
from dewline.functions.times import HOUR, utc_or_now
from dewline.operators import catalog, points, registry
from dewline.operators.ingest import ingest_batch
from dewline.operators.line_import import import_lines
from dewline.operators.readings import ingest_messages, project_readings
from dewline.parallel import repartition_if_small
from dewline.schemas import METRICS
from dewline.settings import IngestSettings, LifecyclePolicy, ServiceSettings, Trigger
from dewline.sources.dataset import Dataset
from dewline.sources.table import Batch
from dewline.sources.warehouse import Warehouse

_ROLL_UP_AND_EXPIRE = LifecyclePolicy(downsample=True, retention=True)


def stored_measurements(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's measurements by message ID, joined to their device and gateway IDs."""
    device_pairs = registry.device_pairs(warehouse.devices.read())
    return (
        warehouse.measurements.read()
        .join(device_pairs, "device_fk")
        .selectExpr(
            "id AS message_id", "ts", "device_id", "gateway_id", *METRICS, "received_at"
        )
    )


def stored_registry(warehouse: Warehouse, initial_devices: DataFrame) -> DataFrame:
    """Read the registry with uppercased IDs; ``known_id`` is null for new device-gateway pairs."""
    resolved = registry.resolve_device_keys(warehouse.devices.read(), initial_devices)
    return resolved.selectExpr(
        "upper(device_id) AS device_id",
        "upper(gateway_id) AS gateway_id",
        "id",
        "device_fk AS known_id",
        "device_name",
        "gateway_name",
        "first_seen",
        "last_seen",
    )


def ingest_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: IngestSettings = IngestSettings(),
) -> DataFrame:
    """Ingest the log into the registry, measurements and quarantine tables.

    Logs are identified by content, so each distinct log is written to ``output`` exactly once.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output).import_tables(devices=data.devices)
    ingest_batch(data.log, Batch.of(data.log, "log"), data.names, warehouse, settings)
    return stored_measurements(warehouse)


def upsert_devices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: IngestSettings = IngestSettings(),
) -> DataFrame:
    """Upsert the log's device-gateway pairs into the device registry."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output).import_tables(devices=data.devices)
    valid_readings = ingest_messages(data.messages, data.names, settings).filter(
        "reason IS NULL"
    )
    registry.upsert_devices(
        warehouse.devices, valid_readings, Batch.of(data.log, "log")
    )
    return stored_registry(warehouse, data.devices)


def export_line_protocol(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: IngestSettings = IngestSettings(),
) -> DataFrame:
    """Export the log's readings as line-protocol files for a time-series store."""
    data = Dataset(spark, data_dir)
    points_sink = Warehouse(spark, output).points
    lines = points.to_lines(project_readings(data.messages, data.names, settings))
    points_sink.write(lines, Batch.of(data.log, "log"))
    return points.parse_lines(points_sink.read())


def import_line_protocol(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a directory of line-protocol files into the registry, measurements and quarantine."""
    warehouse = Warehouse(spark, output)
    lines = spark.read.text(data_dir, recursiveFileLookup=True)
    import_lines(repartition_if_small(lines, "value"), warehouse)
    metrics = [metric for metric in METRICS if metric in points.FIELDS.values()]
    stored = stored_measurements(warehouse).selectExpr(
        "'stored' AS status", "ts", "device_id", "gateway_id", *metrics
    )
    rejected = warehouse.quarantine.read().selectExpr("reason AS status")
    return stored.unionByName(rejected, allowMissingColumns=True)


def run_scheduled_service(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime | None = None,
    ticks: int = 1,
    interval: timedelta = 6 * HOUR,
    settings: IngestSettings = IngestSettings(),
    policy: LifecyclePolicy = _ROLL_UP_AND_EXPIRE,
) -> DataFrame:
    """Process the log in scheduled ticks of ingestion and maintenance, and report on each tick.

    The last tick runs at ``as_of`` and processes all remaining messages; earlier ticks process the
    pending messages received before them. The warehouse is reopened for every tick.
    """
    if ticks < 1 or interval <= timedelta():
        raise ValueError(
            "invalid settings: a schedule needs a tick and a positive interval"
        )
    data = Dataset(spark, data_dir)
    end_time = utc_or_now(as_of)
    initial_warehouse = Warehouse(spark, output).import_tables(
        devices=data.devices, measurements=data.measurements, hourly=data.hourly
    )
    pending, reports = data.log, []
    for tick_time in (
        end_time - ticks_left * interval for ticks_left in reversed(range(ticks))
    ):
        batch = (
            pending
            if tick_time == end_time
            else pending.filter(col("received_at") < tick_time)
        )
        pending = data.log.filter(col("received_at") >= tick_time)
        warehouse = Warehouse(spark, initial_warehouse.path)
        reports.append(
            service.run_tick(warehouse, batch, data.names, settings, policy, tick_time)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist([report._asdict() for report in reports])
    )


def run_service(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime | None = None,
    settings: IngestSettings = IngestSettings(),
    policy: LifecyclePolicy = _ROLL_UP_AND_EXPIRE,
) -> DataFrame:
    """Run the service end to end on an empty warehouse and return the hourly cold-chain view."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output)
    service_settings = ServiceSettings(
        messages=data.path("gateway_messages"),
        warehouse=warehouse.path,
        database=catalog.default_database(warehouse),
        tag_names=data.path("tag_names"),
        gateway_names=data.path("gateway_names"),
        sink="table",
        ingest=settings,
        policy=policy,
        trigger=Trigger(until_caught_up=True),
    )
    service.run_service(spark, service_settings, as_of)
    return spark.table(
        f"{service_settings.database}.measurements_hourly_calculated"
    ).selectExpr(
        *(
            "device_id",
            "gateway_id",
            "ts_hour",
            "device_name",
            "gateway_name",
            "sample_count",
        ),
        *(
            metric + suffix
            for metric in ("temperature", "humidity", "dew_point")
            for suffix in ("", "_min", "_max")
        ),
    )
