"""Filter, parse and validate gateway messages. Row-wise, so it supports batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, octet_length, when

from dewline.functions.sql_text import without_whole_stage_codegen
from dewline.functions.strict_json import (
    BY_PATTERN,
    PLAIN_NUMBER,
    PLAIN_STRING,
    to_json_text,
    extract_json_fields,
)
from dewline.functions.topics import STATUS_SUFFIX
from dewline.operators.relational import with_computed_once
from dewline.settings import IngestSettings

# Payload fields, all optional, in the order that gateways send them: key -> (column, field type).
FIELDS = {
    "gw_mac": ("gw_mac", "mac"),
    "rssi": ("rssi", "number"),
    "aoa": ("aoa", "array"),
    "gwts": ("gwts", "time"),
    "ts": ("ts", "time"),
    "data": ("data", "string"),
    "dataFormat": ("data_format", "number"),
    "temperature": ("temperature", "number"),
    "humidity": ("humidity", "number"),
    "pressure": ("pressure", "number"),
    "accelX": ("accel_x", "number"),
    "accelY": ("accel_y", "number"),
    "accelZ": ("accel_z", "number"),
    "movementCounter": ("movement_counter", "number"),
    "voltage": ("voltage", "number"),
    "txPower": ("tx_power", "number"),
    "measurementSequenceNumber": ("measurement_sequence_number", "number"),
    "id": ("id", "string"),
    "coords": ("coords", "string"),
}

PAYLOAD_TEXT = "make_valid_utf8(string(payload))"

_MAC = r"\p{XDigit}{2}(?:[:-]\p{XDigit}{2}){5}"
_SPACE = r"[\p{IsWhite_Space}\x{FEFF}]"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIME_STRING = rf"\A{_SPACE}*+(?:{_DECIMAL})?{_SPACE}*+\z"

# Typical gateway format per field type. These match only valid values, so a payload that matches
# them throughout can skip validation.
_FAST_PATH_PATTERNS = {
    "number": PLAIN_NUMBER,
    "string": PLAIN_STRING,
    "mac": f'"{_MAC}"',
    "time": rf'{PLAIN_NUMBER}|"\d+"',
    "array": r"\[\]",
}


def _is_number(text: str) -> str:
    return f"ascii({text}) BETWEEN ascii('-') AND ascii('9')"


def _is_string(text: str) -> str:
    return f"""startswith({text}, '"')"""


def _unquote(text: str) -> str:
    return rf"""IF(contains({text}, '\\'), string(parse_json({text})), btrim({text}, '"'))"""


def _typed_value_sql(text: str, field_type: str) -> str:
    """Build SQL that casts a field's JSON text to its type. A missing field has empty text."""
    if field_type == "number":
        return f"IF({_is_number(text)}, try_cast({text} AS DOUBLE), NULL)"
    if field_type == "array":
        elements = f"try_cast(parse_json({text}) AS ARRAY<VARIANT>)"
        element_texts = f"transform({elements}, element -> coalesce({to_json_text('element')}, 'null'))"
        return f"IF({text} IN ('', '[]'), array(), {element_texts})"
    if field_type == "time":
        digits = f"regexp_replace({_unquote(text)}, r'{_SPACE}', '')"
        return f"""CASE WHEN {_is_number(text)} THEN try_cast({text} AS DOUBLE)
            WHEN {_is_string(text)} THEN coalesce(try_cast({digits} AS DOUBLE), 0)
            WHEN {text} = 'true' THEN 1 WHEN {text} IN ('false', 'null') THEN 0 END"""
    return f"IF({_is_string(text)}, {_unquote(text)}, NULL)"


def _field_error_sql(text: str, field_type: str) -> str:
    """Build SQL that returns the error code for a field's JSON text, or null if it is valid."""
    if field_type == "time":
        return f"""CASE WHEN {_is_string(text)}
            THEN IF({_unquote(text)} RLIKE r'{_TIME_STRING}', NULL, 'time')
            WHEN startswith({text}, '[') OR startswith({text}, '{{') THEN 'time' END"""
    if field_type == "mac":
        return rf"""CASE WHEN {_is_string(text)}
            THEN IF({_unquote(text)} RLIKE r'\A{_MAC}\z', NULL, 'pattern')
            WHEN {text} != '' THEN 'type' END"""
    type_checks = {
        "number": _is_number(text),
        "string": _is_string(text),
        "array": f"startswith({text}, '[')",
    }
    return f"IF({type_checks[field_type]} OR {text} = '', NULL, 'type')"


def _violations_sql(field_texts: str) -> str:
    errors = ", ".join(
        f"'{key}:' || {_field_error_sql(f'{field_texts}[{position}]', field_type)}"
        for position, (key, (_, field_type)) in enumerate(FIELDS.items(), start=1)
    )
    return f"""CASE WHEN get({field_texts}, 0) = '{BY_PATTERN}' THEN ''
        WHEN array_size({field_texts}) = 0 THEN '$:type'
        WHEN {field_texts} IS NOT NULL THEN {without_whole_stage_codegen(f"concat_ws(',', {errors})")} END"""


def _prefilter_outcome(settings: IngestSettings) -> Column:
    topic = col("topic")
    return (
        when(octet_length("payload") > settings.max_payload_bytes, "oversize")
        .when(~topic.startswith(settings.topic_prefix), "foreign_topic")
        .when(topic.endswith(STATUS_SUFFIX), "status_topic")
    )


def prefilter_messages(
    messages: DataFrame, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Filter out oversized payloads, topics outside the prefix and gateway status messages."""
    return messages.filter(_prefilter_outcome(settings).isNull())


def classify_messages(
    messages: DataFrame, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Parse every message once, and add the payload columns, ``violations`` and ``outcome``.

    The outcome is the first of ``oversize``, ``foreign_topic``, ``status_topic``,
    ``malformed_json``, ``schema_invalid``, ``short_topic`` and ``accepted`` that applies. The
    payload columns are meaningful only for the last two. ``violations`` is a comma-separated list
    of ``key:error`` entries for the invalid fields, and is null if no JSON was parsed.
    """
    fast_path_patterns = {
        key: _FAST_PATH_PATTERNS[field_type] for key, (_, field_type) in FIELDS.items()
    }
    field_texts = extract_json_fields(
        f"IF(_gate IS NULL, {PAYLOAD_TEXT}, NULL)", fast_path_patterns
    )
    outcome = """CASE WHEN _gate IS NOT NULL THEN _gate
        WHEN violations IS NULL THEN 'malformed_json'
        WHEN violations != '' THEN 'schema_invalid'
        WHEN substring_index(topic, '/', 2) = topic THEN 'short_topic'
        ELSE 'accepted' END"""
    value_exprs = (
        f"{_typed_value_sql(f'get(_texts, {position})', field_type)} AS {column}"
        for position, (column, field_type) in enumerate(FIELDS.values(), start=1)
    )
    flagged = messages.withColumn("_gate", _prefilter_outcome(settings))
    parsed = with_computed_once(flagged, "_texts", field_texts).selectExpr(
        "*", *value_exprs, f"{_violations_sql('_texts')} AS violations"
    )
    return with_computed_once(parsed, "outcome", expr(outcome)).drop("_gate", "_texts")


def parse_payloads(
    messages: DataFrame, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Return messages with a valid payload, parsed into nineteen typed columns."""
    return classify_messages(messages, settings).filter(
        "outcome IN ('accepted', 'short_topic')"
    )


def validate_payloads(
    messages: DataFrame, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Return one ``(message_id, field, error)`` row per schema violation; ``$`` is the root."""
    return (
        classify_messages(messages, settings)
        .filter("outcome = 'schema_invalid'")
        .selectExpr("message_id", "explode(str_to_map(violations)) AS (field, error)")
    )
