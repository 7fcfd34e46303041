"""Convert parsed messages to readings and conform them to the storage schema."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from dewline.functions.times import EPOCH, to_micros
from dewline.functions.topics import extract_topic_id
from dewline.operators.names import attach_names
from dewline.operators.payloads import classify_messages
from dewline.operators.relational import with_computed_once
from dewline.schemas import LABELS, METRICS
from dewline.settings import IngestSettings
from dewline.sources.names import NameMaps

READING_COLUMNS = (
    "message_id",
    "received_at",
    "ts",
    *LABELS,
    "coordinates",
    "provider_id",
    "raw_data",
    *METRICS,
)

# Inclusive ranges of the integer metrics. Decimal metrics are bounded by their types.
INTEGER_RANGES = {
    "rssi": (-32_768, 32_767),
    "pressure": (0, 4_294_967_295),
    "tx_power": (-128, 127),
    "movement_counter": (0, 65_535),
    "measurement_sequence_number": (0, 16_777_215),
    "data_format": (0, 255),
}

MAX_LENGTHS = {
    "device_id": 17,
    "device_name": 100,
    "gateway_id": 17,
    "gateway_name": 100,
}

# Event times must lie in the years 1000 to 9999.
_MIN_EPOCH_MS = to_micros(datetime(1000, 1, 1, tzinfo=UTC) - EPOCH) // 1000
_MAX_EPOCH_MS = to_micros(datetime.max.replace(tzinfo=UTC) - EPOCH) // 1000

_COLUMN_RENAMES = {
    "accel_x": "acceleration_x",
    "accel_y": "acceleration_y",
    "accel_z": "acceleration_z",
    "voltage": "battery_voltage",
}


def extract_topic_ids(messages: DataFrame) -> DataFrame:
    """Add ``gateway_id`` and ``device_id`` from the topic, ignoring the ids in the payload."""
    return messages.withColumns(
        {"gateway_id": extract_topic_id(1), "device_id": extract_topic_id(2)}
    )


def resolve_event_time(parsed: DataFrame, offset_seconds: float = 0) -> DataFrame:
    """Replace ``ts`` with the event time at millisecond precision, and add ``time_source``.

    The gateway's receive time (``ts``) takes precedence over its relay time (``gwts``).
    ``ts`` is null if both are missing or the time is outside the supported range.
    """
    millis = f"(coalesce(ts, gwts) + {float(offset_seconds)!r}D) * 1000"
    return parsed.selectExpr("*", f"{millis} AS _millis").selectExpr(
        "* EXCEPT (ts, gwts, _millis)",
        "CASE WHEN ts IS NOT NULL THEN 'ts' WHEN gwts IS NOT NULL THEN 'gwts' ELSE 'none' END"
        " AS time_source",
        f"{storable_time('_millis')} AS ts",
    )


def storable_time(millis: str) -> str:
    """Build SQL that converts epoch milliseconds to a timestamp, or null if out of range."""
    in_range = f"{millis} > {_MIN_EPOCH_MS - 1} AND {millis} < {_MAX_EPOCH_MS + 1}"
    return f"IF({in_range}, timestamp_millis(bigint({millis})), NULL)"


def _parse_candidate_readings(
    messages: DataFrame, settings: IngestSettings
) -> DataFrame:
    """Parse each message's ids, event time and metrics, and add a rejection ``reason`` if any."""
    timestamped = resolve_event_time(
        classify_messages(messages, settings), settings.offset_seconds
    )
    reason = "CASE WHEN outcome != 'accepted' THEN outcome WHEN ts IS NULL THEN 'bad_timestamp' END"
    classified = with_computed_once(timestamped, "reason", expr(reason))
    return extract_topic_ids(classified).withColumnsRenamed(_COLUMN_RENAMES)


def project_readings(
    messages: DataFrame,
    names: NameMaps | None = None,
    settings: IngestSettings = IngestSettings(),
) -> DataFrame:
    """Return one reading per accepted message with a valid event time. Names default to the ids."""
    readings = _parse_candidate_readings(messages, settings).filter("reason IS NULL")
    metadata_columns = {
        "coordinates": expr("coalesce(coords, '')"),
        "provider_id": lit(settings.provider_id),
        "raw_data": expr("coalesce(data, '')"),
    }
    if names:
        readings = attach_names(readings, names, settings.normalize_macs)
    else:
        metadata_columns |= {
            "device_name": col("device_id"),
            "gateway_name": col("gateway_id"),
        }
    return readings.withColumns(metadata_columns).selectExpr(*READING_COLUMNS)


def _cast_to_storage_type(metric: str) -> str:
    """Build SQL that casts a metric, rounding half away from zero; null if out of range."""
    if metric not in INTEGER_RANGES:
        return f"try_cast({metric} AS {METRICS[metric]})"
    low, high = INTEGER_RANGES[metric]
    rounded = f"IF({metric} = rint({metric}), {metric}, round({metric}))"
    in_range = f"{metric} > {low - 0.5}D AND {metric} < {high + 0.5}D"
    return f"IF({in_range}, CAST({rounded} AS {METRICS[metric]}), NULL)"


def conform_measurements(readings: DataFrame) -> DataFrame:
    """Cast the metrics to their storage types, and add ``status``.

    The status is ``ok`` if all metrics, ids and names are within limits. Otherwise it is
    ``out_of_range`` and all the row's metrics are null, so one bad reading cannot fail the batch.
    """
    converted = readings.selectExpr(
        "*", *(f"{_cast_to_storage_type(m)} AS _{m}" for m in METRICS)
    )
    checks = [f"({metric} IS NULL OR _{metric} IS NOT NULL)" for metric in METRICS]
    checks += [f"length({label}) <= {limit}" for label, limit in MAX_LENGTHS.items()]
    status = expr(f"IF({' AND '.join(checks)}, 'ok', 'out_of_range')")
    excluded_columns = ", ".join(f"{metric}, _{metric}" for metric in METRICS)
    return with_computed_once(converted, "status", status).selectExpr(
        f"* EXCEPT ({excluded_columns})",
        *(f"IF(status = 'ok', _{metric}, NULL) AS {metric}" for metric in METRICS),
    )


def ingest_messages(
    messages: DataFrame, names: NameMaps, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Accept or reject every message in a single pass.

    Accepted rows have a null ``reason``, their labels, and metrics cast to storage types. Rejected
    rows keep their ``topic`` and ``payload``, with ``reason`` set to their outcome,
    ``bad_timestamp`` or ``out_of_range``.
    """
    labelled = attach_names(
        _parse_candidate_readings(messages, settings), names, settings.normalize_macs
    )
    return (
        conform_measurements(labelled)
        .withColumn("reason", expr("coalesce(reason, nullif(status, 'ok'))"))
        .selectExpr(
            "message_id",
            "received_at",
            "outcome",
            "reason",
            "IF(reason IS NULL, NULL, topic) AS topic",
            "IF(reason IS NULL, NULL, payload) AS payload",
            "ts",
            *LABELS,
            *METRICS,
        )
    )
