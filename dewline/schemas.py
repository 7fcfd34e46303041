"""Declared schemas of every table, as mappings from column name to SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

MESSAGES = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "topic": "string",
    "payload": "binary",
}

QUARANTINE = {**MESSAGES, "reason": "string"}

NAME_MAP = {"entry_no": "bigint", "mac": "string", "name": "string"}

LABELS = {
    "device_id": "string",
    "device_name": "string",
    "gateway_id": "string",
    "gateway_name": "string",
}

DEVICES = {
    "id": "bigint",
    **LABELS,
    "first_seen": "timestamp",
    "last_seen": "timestamp",
}

# Latest message and earliest arrival time per (device, gateway) pair in a batch, staged until
# they are merged into the device registry.
SIGHTINGS = {
    **LABELS,
    "received_at": "timestamp",
    "message_id": "bigint",
    "earliest": "timestamp",
}

# Message counts by outcome, for one batch or summed across batches.
COUNTERS = dict.fromkeys(
    ("processed", "invalid", "uncounted", "messages", "quarantined"), "bigint"
)

# Metrics that a tag transmits in its radio frame.
FRAME_METRICS = {
    "temperature": "decimal(7,4)",
    "humidity": "decimal(7,4)",
    "pressure": "bigint",
    "acceleration_x": "decimal(7,4)",
    "acceleration_y": "decimal(7,4)",
    "acceleration_z": "decimal(7,4)",
    "battery_voltage": "decimal(5,3)",
    "tx_power": "tinyint",
    "movement_counter": "int",
    "measurement_sequence_number": "int",
    "data_format": "smallint",
}

# The gateway adds the received signal strength (RSSI).
METRICS = {"rssi": "smallint", **FRAME_METRICS}

MEASUREMENTS = {
    "id": "bigint",
    "ts": "timestamp",
    "device_fk": "bigint",
    **METRICS,
    "received_at": "timestamp",
}

# Metrics stored with an hourly mean (the unsuffixed column), minimum and maximum.
HOURLY_RANGES = {
    "rssi": "decimal(6,2)",
    "temperature": "decimal(7,4)",
    "humidity": "decimal(7,4)",
    "pressure": "decimal(10,4)",
    "acceleration_x": "decimal(7,4)",
    "acceleration_y": "decimal(7,4)",
    "acceleration_z": "decimal(7,4)",
    "acceleration_total": "decimal(7,4)",
    "absolute_humidity": "decimal(8,4)",
    "dew_point": "decimal(7,4)",
    "frost_point": "decimal(7,4)",
    "vapor_pressure_deficit": "decimal(8,5)",
}


def _range_columns(*metrics: str) -> Schema:
    return {
        metric + suffix: HOURLY_RANGES[metric]
        for metric in metrics
        for suffix in ("", "_min", "_max")
    }


HOURLY = {
    "ts_hour": "timestamp",
    "device_fk": "bigint",
    "sample_count": "bigint",
    **_range_columns("rssi", "temperature", "humidity", "pressure"),
    **_range_columns(
        "acceleration_x", "acceleration_y", "acceleration_z", "acceleration_total"
    ),
    "battery_voltage": "decimal(5,3)",
    "movement_counter_delta": "int",
    **_range_columns(
        "absolute_humidity", "dew_point", "frost_point", "vapor_pressure_deficit"
    ),
    "battery_percentage": "decimal(5,2)",
    "rolled_up_at": "timestamp",
}

ADVERTISEMENTS = {
    "device_id": "string",
    "gateway_id": "string",
    "ts": "timestamp",
    "rssi": "smallint",
    "raw_data": "string",
}

PLACEMENTS = {
    "device_id": "string",
    "placement": "string",
    "temperature_low": "decimal(7,4)",
    "temperature_high": "decimal(7,4)",
}

COOLING_UNITS = {**PLACEMENTS, "serviced": "boolean"}

COOLING_READINGS = {
    "id": "bigint",
    "ts": "timestamp",
    "device_id": "string",
    "temperature": "decimal(7,4)",
}

COOLING_REPAIRS = {
    "repair_id": "bigint",
    "device_id": "string",
    "started": "timestamp",
    "ended": "timestamp",
}

CONFIGS = {"name": "string", "raw": "string"}

CONFIG_RULES = {
    "path": "string",
    "json_type": "string",
    "required": "boolean",
    "default_json": "string",
    "allowed": "array<string>",
}

CONFIG_REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "client_ip": "string",
    "header_mac": "string",
    "url_segment": "string",
}


def ddl(schema: Schema) -> str:
    """Return the schema as a Spark DDL string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
