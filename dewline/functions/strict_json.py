"""Strict JSON parsing with the variant type, as helpers that take and return SQL strings.

``from_json`` cannot validate types: it coerces ``5`` to a string and reads both ``null`` and
``"21.5"`` as a missing number. Variants preserve each value's JSON type.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from dewline.functions.sql_text import let

# Patterns for the most common forms of JSON values: no escapes and no exponents.
PLAIN_STRING = r'"[^"\\\x00-\x1f]*"'
PLAIN_NUMBER = r"-?(?!0\d)\d+(?:\.\d+)?"

# First element of the ``extract_json_fields`` result, indicating which parsing path was used.
BY_PATTERN = "{"
BY_PARSER = "parsed"

# Spark's parser rejects 1000 levels of nesting and 1000-digit numbers, and its writer quotes
# numbers that overflow a double. Such values are parsed as a *placeholder*: a single-string array
# in which unique markers encode the value's boundaries, quotes and backslashes.
_PLACEHOLDER_MARKER = "stand-in-3b1f6c0e9a7d4e52"
_OPEN = f'["{_PLACEHOLDER_MARKER}('
_CLOSE = f'{_PLACEHOLDER_MARKER})"]'
_QUOTE = f"{_PLACEHOLDER_MARKER}q"
_BACKSLASH = f"{_PLACEHOLDER_MARKER}b"
_LAYER_DEPTH = 100
_LONG_NUMBER = r"\d{200}"
_HUGE_NUMBER = r'(?<![\w"])\d[\d.]*+[eE]\+?+\d{3}'
_TOKEN = (
    r'(?s)"(?:[^"\\]++|\\.)*+"|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|\s++|.'
)


def parse_strict(text: str, keep_overflows: bool = False) -> str:
    """Parse text into a variant, returning null unless it is exactly one standard JSON value.

    Numbers that overflow a double become infinity. With ``keep_overflows`` they become
    placeholders instead, which ``to_json_text`` serializes back to numbers. The placeholder pass
    runs only on input that may need it.
    """
    number_pattern = (
        f"{_LONG_NUMBER}|{_HUGE_NUMBER}" if keep_overflows else _LONG_NUMBER
    )
    is_too_deep = rf"""length({text}) > 1000 AND regexp_count({text}, r'[\[{{]') > 900
        AND try_parse_json('[' || {text} || ']') IS NULL"""
    rewritten = _insert_placeholders(text, keep_overflows)
    source = (
        f"IF({text} RLIKE r'{number_pattern}' OR {is_too_deep}, {rewritten}, {text})"
    )
    return let("source", source, _parse_single_value("source"))


def to_json_text(value: str) -> str:
    """Serialize a ``parse_strict`` result to compact JSON, restoring placeholder values."""
    unwrapped = _unwrap_placeholders(f"to_json({value})")
    return rf"""replace(replace({unwrapped}, '{_QUOTE}', '"'), '{_BACKSLASH}', '\\')"""


def _parse_single_value(text: str) -> str:
    """Parse a single JSON value, returning null if there is trailing content.

    Spark's parser ignores anything after the first value, so the input is parsed as
    ``[text, checksum]``. The checksum is the second element only if there is no trailing content.
    """
    wrapped = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    checksum_matches = f"try_variant_get(wrapped, '$[1]', 'bigint') = xxhash64({text})"
    return let(
        "wrapped",
        wrapped,
        f"IF({checksum_matches}, variant_get(wrapped, '$[0]'), NULL)",
    )


def _unwrap_placeholders(text: str) -> str:
    return f"replace(replace({text}, '{_OPEN}'), '{_CLOSE}')"


def _insert_placeholders(text: str, keep_overflows: bool) -> str:
    """Rewrite JSON to fit within the parser's limits. Invalid JSON stays invalid.

    Long numbers are rounded to the nearest double. Every ``_LAYER_DEPTH`` nesting levels, a new
    text layer is pushed onto a stack (innermost first) and parsed separately when it closes.
    """
    nearest_double = "replace(string(try_cast(token AS DOUBLE)), 'Infinity', '1e999')"
    overflow = (
        f"'{_OPEN}' || {nearest_double} || '{_CLOSE}'"
        if keep_overflows
        else nearest_double
    )
    normalized_token = rf"""CASE WHEN NOT token RLIKE r'\A-?\d' THEN token
        WHEN abs(try_cast(token AS DOUBLE)) = double('inf') THEN {overflow}
        WHEN length(token) >= 200 THEN {nearest_double} ELSE token END"""
    layer = _unwrap_placeholders("to_json(try_parse_json(read.layers[0] || token))")
    escaped = rf"""replace(replace({layer}, '\\', '{_BACKSLASH}'), '"', '{_QUOTE}')"""
    merged_layer = f"get(read.layers, 1) || '{_OPEN}' || {escaped} || '{_CLOSE}'"
    is_opening = "token IN ('[', '{')"
    is_closing = "token IN (']', '}')"
    layers = f"""CASE
        WHEN {is_opening} AND (read.depth + 1) % {_LAYER_DEPTH} = 0 THEN array(token) || read.layers
        WHEN {is_closing} AND read.depth % {_LAYER_DEPTH} = 0
            THEN array({merged_layer}) || slice(read.layers, 3, size(read.layers))
        ELSE array(read.layers[0] || {normalized_token}) || slice(read.layers, 2, size(read.layers)) END"""
    return f"""aggregate(regexp_extract_all({text}, r'{_TOKEN}', 0),
        (0 AS depth, array('') AS layers),
        (read, token) -> (read.depth + int({is_opening}) - int({is_closing}) AS depth, {layers} AS layers),
        read -> IF(read.depth = 0, read.layers[0], NULL))"""


def json_type(value: str) -> str:
    """Return a variant's JSON type name: object, array, string, number, boolean or ``'null'``."""
    overflows = ", ".join(f"'{_OPEN}{sign}1e999{_CLOSE}'" for sign in ("", "-"))
    return let(
        "sql_type",
        f"schema_of_variant({value})",
        f"""CASE WHEN sql_type = 'STRING' THEN 'string'
                WHEN sql_type = 'BOOLEAN' THEN 'boolean'
                WHEN sql_type = 'VOID' THEN 'null'
                WHEN sql_type LIKE 'OBJECT%' THEN 'object'
                WHEN sql_type LIKE 'ARRAY%' AND to_json({value}) NOT IN ({overflows}) THEN 'array'
                WHEN sql_type IS NOT NULL THEN 'number' END""",
    )


def members(value: str) -> str:
    """Cast a variant object to a map of key to variant. Non-objects return null."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"


def extract_json_fields(text: str, field_patterns: Mapping[str, str]) -> Column:
    """Extract selected fields from the JSON object ``text`` as an array of JSON-encoded values.

    ``field_patterns`` maps each key to a regex for its typical value. Compact objects containing
    only matching fields, in that order, take a single-regex fast path at a third of the cost of
    parsing. All other input falls back to the full parser.

    Element 0 is ``BY_PATTERN`` or ``BY_PARSER``, followed by one value per key (``''`` if missing).
    The result is empty for non-object JSON and null for invalid JSON. Array and object values may
    contain placeholders.
    """
    fields_regex = "".join(
        rf'(?:"{re.escape(key)}":({value})(?:,(?=")|(?=\}})))?+'
        for key, value in field_patterns.items()
    )
    pattern = rf"(?s)\A(?:(\{{){fields_regex}\}}\z|.*)"
    groups = r"\t".join(f"${index}" for index in range(1, len(field_patterns) + 2))
    fast_path = rf"split(regexp_replace(json, r'{pattern}', '{groups}'), '\t')"

    # A top-level field can only be a placeholder itself if it is a number.
    placeholder_regex = rf"\A\Q{_OPEN}\E(.*)\Q{_CLOSE}\E\z"
    value_text = f"coalesce(regexp_replace(to_json(found[key]), r'{placeholder_regex}', '$1'), '')"
    keys = ", ".join(f"'{key}'" for key in field_patterns)
    field_values = f"transform(array({keys}), key -> {value_text})"
    parsed_fields = (
        f"IF(found IS NULL, array(), concat(array('{BY_PARSER}'), {field_values}))"
    )
    fallback = f"IF(root IS NULL, NULL, {let('found', members('root'), parsed_fields)})"
    root = parse_strict("json", keep_overflows=True)
    result = f"IF(cut[0] = '{BY_PATTERN}', cut, {let('root', root, fallback)})"
    return expr(let("json", text, let("cut", fast_path, result)))
