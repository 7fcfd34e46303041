"""Jobs that read the broker log: individual ingestion stages and ingestion counters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.frames import COMPANY_CODE
from dewline.operators import (
    counters,
    frames,
    names,
    payloads,
    points,
    readings,
    registry,
)
from dewline.schemas import LABELS, METRICS
from dewline.settings import IngestSettings
from dewline.sources.dataset import Dataset
from dewline.sources.messages import match_subscriptions

_ENVELOPE = (
    "message_id",
    "received_at",
    "topic",
    "octet_length(payload) AS payload_bytes",
)


def scan_messages(
    spark: SparkSession,
    data_dir: str,
    topic_filters: Sequence[str] = ("sensor/#", "sensor/+/gw_status", "+/+/+"),
) -> DataFrame:
    """Return the messages that each broker subscription would have received."""
    matches = match_subscriptions(Dataset(spark, data_dir).log, topic_filters)
    return matches.selectExpr("topic_filter", *_ENVELOPE)


def gate_messages(
    spark: SparkSession, data_dir: str, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Return the messages that pass flood protection and reach the parser."""
    return payloads.prefilter_messages(
        Dataset(spark, data_dir).log, settings
    ).selectExpr(*_ENVELOPE)


def classify_messages(
    spark: SparkSession, data_dir: str, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Return each message's outcome: accepted, or the reason it is dropped."""
    classified = payloads.classify_messages(Dataset(spark, data_dir).messages, settings)
    return classified.select("message_id", "outcome")


def validate_payloads(
    spark: SparkSession, data_dir: str, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Return every schema violation in the log, by message and field."""
    return payloads.validate_payloads(Dataset(spark, data_dir).messages, settings)


def parse_payloads(
    spark: SparkSession, data_dir: str, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Parse each valid payload into its nineteen typed fields."""
    return payloads.parse_payloads(
        Dataset(spark, data_dir).messages, settings
    ).selectExpr(
        *("message_id", "gw_mac", "id", "data", "coords", "aoa", "ts", "gwts", "rssi"),
        *(
            "temperature",
            "humidity",
            "pressure",
            "accel_x",
            "accel_y",
            "accel_z",
            "voltage",
        ),
        *("tx_power", "movement_counter", "measurement_sequence_number", "data_format"),
    )


def _accepted_messages(
    data: Dataset, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    return payloads.classify_messages(data.messages, settings).filter(
        "outcome = 'accepted'"
    )


def extract_topic_ids(
    spark: SparkSession, data_dir: str, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Extract the gateway and tag IDs from each accepted message's topic."""
    with_ids = readings.extract_topic_ids(
        _accepted_messages(Dataset(spark, data_dir), settings)
    )
    return with_ids.select("message_id", "gateway_id", "device_id")


def attach_names(
    spark: SparkSession, data_dir: str, normalize: bool = True
) -> DataFrame:
    """Look up each accepted message's labels, matching on normalized MACs by default."""
    data = Dataset(spark, data_dir)
    with_ids = readings.extract_topic_ids(_accepted_messages(data))
    return names.attach_names(with_ids, data.names, normalize).select(
        "message_id", *LABELS
    )


def resolve_event_time(
    spark: SparkSession, data_dir: str, offset_seconds: int = 7200
) -> DataFrame:
    """Resolve each accepted message's event time, corrected by a clock offset."""
    with_event_time = readings.resolve_event_time(
        _accepted_messages(Dataset(spark, data_dir)), offset_seconds
    )
    return with_event_time.select("message_id", "time_source", "ts")


def project_readings(
    spark: SparkSession, data_dir: str, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Return the log's readings with their labels."""
    data = Dataset(spark, data_dir)
    return readings.project_readings(data.messages, data.names, settings)


def conform_measurements(
    spark: SparkSession, data_dir: str, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Cast each reading's metrics to their storage types, flagging readings that do not fit."""
    conformed = readings.conform_measurements(
        project_readings(spark, data_dir, settings)
    )
    return conformed.selectExpr("message_id", "ts", "status", *METRICS)


def ingest_messages(
    spark: SparkSession, data_dir: str, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Dry-run ingestion and return each message's outcome and quarantine reason."""
    data = Dataset(spark, data_dir)
    outcomes = readings.ingest_messages(data.messages, data.names, settings)
    return outcomes.select("message_id", "outcome", "reason")


def resolve_device_keys(
    spark: SparkSession, data_dir: str, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Look up each reading's registry key, flagging readings from unregistered pairs as orphans."""
    data = Dataset(spark, data_dir)
    unlabelled_readings = readings.project_readings(data.messages, None, settings)
    with_keys = registry.resolve_device_keys(unlabelled_readings, data.devices)
    return with_keys.selectExpr(
        "message_id",
        "device_id",
        "gateway_id",
        "device_fk",
        "device_fk IS NULL AS orphan",
    )


def to_points(
    spark: SparkSession, data_dir: str, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Convert the readings to time-series points, one row per field."""
    return points.to_points(project_readings(spark, data_dir, settings))


def merge_points(
    spark: SparkSession, data_dir: str, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Return the merged points that a time-series store would contain after loading the log."""
    return points.merge_points(project_readings(spark, data_dir, settings))


def frame_payload_mismatches(
    spark: SparkSession,
    data_dir: str,
    settings: IngestSettings = IngestSettings(),
    company_code: int = COMPANY_CODE,
) -> DataFrame:
    """Find gateway-decoded metrics that differ from the raw frame in the same payload."""
    unlabelled_readings = readings.project_readings(
        Dataset(spark, data_dir).messages, None, settings
    )
    return frames.frame_payload_mismatches(
        unlabelled_readings, company_code=company_code
    )


def ingest_counters(
    spark: SparkSession, data_dir: str, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Count the log's processed and invalid messages, and those that neither counter includes."""
    classified = payloads.classify_messages(Dataset(spark, data_dir).messages, settings)
    return counters.ingest_counters(classified)


def ingest_rates(
    spark: SparkSession, data_dir: str, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Compute message and error rates over a one-minute window that slides every 15 seconds."""
    classified = payloads.classify_messages(Dataset(spark, data_dir).messages, settings)
    return counters.ingest_rates(classified)
