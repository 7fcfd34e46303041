"""Validate gateway configuration documents against their schema and extract their settings.

The schema is a table of rules, one per key. It does not grow with the fleet, so it is embedded in
the query plan as a literal and each document is validated without a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from dewline.functions.sql_text import collection_literal, let
from dewline.functions.strict_json import to_json_text, json_type, members, parse_strict
from dewline.operators.relational import with_computed_once

FALLBACK_NAME = "gw_cfg"

MAX_RULES = 10_000

_RULE_TYPE = (
    "struct<path:string,parent:string,key:string,json_type:string,required:boolean,"
    "default_text:string,allowed:array<string>>"
)

# An unparsable root or a falsy scalar (null, false, "" or zero) is treated as invalid JSON.
_IS_EMPTY = """root_type IN ('unparsable', 'null')
    OR to_json(root) IN ('false', '""', '0', '0.0', '-0.0')"""

_MISMATCH = """CASE
    WHEN actual = 'number' AND rule.json_type = 'integer'
        THEN IF(try_cast(own AS DOUBLE) % 1 = 0, NULL, 'type')
    WHEN actual != rule.json_type THEN 'type'
    WHEN actual = 'string' AND NOT exists(rule.allowed, word -> word <=> string(own)) THEN 'enum'
    END"""
_ERROR = f"""CASE WHEN own IS NOT NULL THEN {let("actual", json_type("own"), _MISMATCH)}
    WHEN rule.required AND scope IS NOT NULL THEN 'required' END"""


def _map_rules(schema: str, body: str) -> str:
    """Build SQL that evaluates ``body`` for each rule and returns an array.

    ``body`` can reference ``rule``, ``scope`` (the parent object) and ``own`` (the key's value).
    """
    scope = f"IF(rule.parent IS NULL, document, {members('document[rule.parent]')})"
    element_expr = let("scope", scope, let("own", "scope[rule.key]", body))
    return f"transform({schema}, rule -> {element_expr})"


def _as_text(value: str, rule_type: str) -> str:
    """Build SQL that formats a variant as a setting string, according to its rule type."""
    integer_text = f"""coalesce(string(try_cast({value} AS DECIMAL(38,0))),
        format_string('%.0f', try_cast({value} AS DOUBLE)))"""
    return f"""CASE WHEN {value} IS NULL OR {rule_type} = 'object' THEN NULL
        WHEN {rule_type} = 'integer' THEN {integer_text}
        WHEN {rule_type} IN ('array', 'number') THEN {to_json_text(value)} ELSE string({value}) END"""


def _rules_literal(rules: DataFrame) -> str:
    """Collect the rules into a single SQL array literal."""
    rows = rules.selectExpr(
        "path",
        "IF(contains(path, '.'), substring_index(path, '.', 1), NULL) AS parent",
        "substring_index(path, '.', -1) AS key",
        "json_type",
        "required",
        f"{_as_text('try_parse_json(default_json)', 'json_type')} AS default_text",
        "allowed",
    ).take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(f"a document schema may have at most {MAX_RULES} rules")
    return collection_literal([row.asDict() for row in rows], f"array<{_RULE_TYPE}>")


def parse_documents(configs: DataFrame) -> DataFrame:
    """Add ``root`` (a variant), ``root_type``, and ``document``, the members of an object root."""
    parsed = with_computed_once(
        configs, "root", expr(parse_strict("raw", keep_overflows=True))
    )
    return with_computed_once(parsed, "document", expr(members("root"))).selectExpr(
        "*",
        f"IF(document IS NULL, coalesce({json_type('root')}, 'unparsable'), 'object') AS root_type",
    )


def check_documents(configs: DataFrame, rules: DataFrame) -> DataFrame:
    """Validate the output of ``parse_documents``, adding ``errors``, ``status`` and ``settings``.

    ``errors`` is an array of ``(path, error)``. ``status`` is ``invalid_json``, ``invalid_schema``
    or ``ok``. For a valid document, ``settings`` has one ``(path, value, is_default)`` per rule.
    Unknown keys are always allowed.
    """
    schema = _rules_literal(rules)
    errors_expr = f"""IF(document IS NULL,
        array(('$' AS path, IF({_IS_EMPTY}, 'invalid_json', 'type') AS error)),
        filter({_map_rules(schema, f"(rule.path AS path, {_ERROR} AS error)")},
            entry -> entry.error IS NOT NULL))"""
    setting_expr = f"""(rule.path AS path,
        CASE WHEN own IS NOT NULL THEN {_as_text("own", "rule.json_type")}
            WHEN scope IS NOT NULL THEN rule.default_text END AS value,
        own IS NULL AS is_default)"""
    return with_computed_once(
        parse_documents(configs), "errors", expr(errors_expr)
    ).selectExpr(
        "*",
        """CASE WHEN size(errors) = 0 THEN 'ok'
            WHEN errors[0].error = 'invalid_json' THEN 'invalid_json'
            ELSE 'invalid_schema' END AS status""",
        f"{_map_rules(schema, setting_expr)} AS settings",
    )


def valid_documents(configs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``check_documents`` rows that pass validation."""
    return check_documents(configs, rules).filter("status = 'ok'")


def audit_gateway_configs(configs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one ``(name, path, error)`` per violation: invalid_json, type, enum or required."""
    return check_documents(configs, rules).selectExpr("name", "inline(errors)")


def apply_config_defaults(configs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each valid document's effective settings.

    Nested defaults apply only when the parent object is present.
    """
    settings = valid_documents(configs, rules).selectExpr(
        "name", "inline_outer(settings)"
    )
    return settings.filter("value IS NOT NULL")


def config_drift(
    configs: DataFrame, rules: DataFrame, baseline: str = FALLBACK_NAME
) -> DataFrame:
    """Return the effective settings of valid documents that differ from the baseline document."""
    settings = valid_documents(configs, rules).selectExpr(
        "name", "inline_outer(settings)"
    )
    base = settings.filter(col("name") == baseline).selectExpr(
        "path", "value AS baseline_value"
    )
    # The baseline has one row per rule, so at most MAX_RULES rows are broadcast.
    return (
        settings.join(broadcast(base), "path")
        .filter("value IS DISTINCT FROM baseline_value")
        .select("name", "path", "value", "baseline_value")
    )
