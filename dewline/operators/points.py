"""Readings as time-series points: long rows, merged rows and line-protocol text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, regexp_extract

MEASUREMENT_NAME = "sensor"

# A point's tags and fields, each with the column of the reading that fills it.
TAGS = {
    "device": "device_id",
    "device_name": "device_name",
    "gateway": "gateway_id",
    "gateway_name": "gateway_name",
}
FIELDS = {
    "rssi": "rssi",
    "temperature": "temperature",
    "humidity": "humidity",
    "pressure": "pressure",
    "accX": "acceleration_x",
    "accY": "acceleration_y",
    "accZ": "acceleration_z",
    "batteryVoltage": "battery_voltage",
    "txPower": "tx_power",
    "movementCounter": "movement_counter",
    "measurementSequenceNumber": "measurement_sequence_number",
}

# How line protocol spells special characters in a tag value, as SQL string literals.
_ESCAPES = {
    ",": r"\\,",
    " ": r"\\ ",
    "=": r"\\=",
    r"\n": r"\\n",
    r"\r": r"\\r",
    r"\t": r"\\t",
}


def _tag_columns() -> list[str]:
    return [f"{column} AS {tag}" for tag, column in TAGS.items()]


def to_points(readings: DataFrame) -> DataFrame:
    """One row per reading and field that has a value."""
    pairs = ", ".join(f"'{field}', {column}" for field, column in FIELDS.items())
    return (
        readings.selectExpr(
            "message_id",
            *_tag_columns(),
            "ts",
            f"stack({len(FIELDS)}, {pairs}) AS (field, value)",
        )
        .filter("value IS NOT NULL")
        .select("message_id", "field", *TAGS, "ts", "value")
    )


def merge_points(readings: DataFrame) -> DataFrame:
    """What a time-series store holds after loading the readings in order of arrival.

    Points with equal tags and time merge, and each field keeps its last value. They are merged
    while still one row per reading, which shuffles an eleventh as many rows as the long form.
    """
    # One number that orders like (received_at, message_id) keeps the aggregate hash-based.
    arrival = f"CAST(unix_micros(received_at) AS DECIMAL(18,0)) * {2**64} + message_id"
    fields = ", ".join(
        f"'{field}', max_by({column}, IF({column} IS NULL, NULL, arrival)), count({column})"
        for field, column in FIELDS.items()
    )
    return (
        readings.selectExpr(
            *_tag_columns(), "ts", f"{arrival} AS arrival", *FIELDS.values()
        )
        .groupBy(*TAGS, "ts")
        .agg(expr(f"stack({len(FIELDS)}, {fields}) AS (field, value, writes)"))
        .filter("writes > 0")
    )


def _escape_tag(column: str) -> str:
    for character, spelling in _ESCAPES.items():
        column = f"replace({column}, '{character}', '{spelling}')"
    return column


def _number(column: str) -> str:
    """Line protocol has no word for infinity, so it is written as a number that overflows."""
    return f"replace(string({column}), 'Infinity', '1e999')"


def to_lines(readings: DataFrame, measurement: str = MEASUREMENT_NAME) -> DataFrame:
    """One line of line protocol, in ``value``, per reading that has any field.

    Empty tags and missing fields are left out, and times are in milliseconds.
    """
    tags = [
        expr(f"IF({column} = '', NULL, '{tag}=' || {_escape_tag(column)})")
        for tag, column in TAGS.items()
    ]
    fields = ", ".join(
        f"'{field}=' || {_number(FIELDS[field])}" for field in sorted(FIELDS)
    )
    name = measurement.replace(",", r"\,").replace(" ", r"\ ")
    parts = readings.select(
        concat_ws(",", lit(name), *tags).alias("series"),
        expr(f"explode(array(concat_ws(',', {fields}))) AS field_set"),
        "ts",
    )
    return parts.filter("field_set != ''").selectExpr(
        "concat_ws(' ', series, field_set, string(unix_millis(ts))) AS value"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split the lines of ``to_lines`` into ``series``, ``field_set``, its names, and ``ts_ms``.

    Lines are split from the right, since only the series can hold spaces.
    """
    return (
        lines.selectExpr("value", "substring_index(value, ' ', -2) AS tail")
        .selectExpr("*", "substring_index(tail, ' ', 1) AS field_set")
        .selectExpr(
            "left(value, length(value) - length(tail) - 1) AS series",
            "field_set",
            "regexp_replace(field_set, '=[^,]*', '') AS field_names",
            "bigint(substring_index(tail, ' ', -1)) AS ts_ms",
        )
    )


def series_id(tag: str) -> Column:
    """The ``device`` or ``gateway`` tag of ``series``; empty where it was left out."""
    return regexp_extract("series", f",{tag}=([0-9A-Fa-f:]+)", 1)
