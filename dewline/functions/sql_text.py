"""Helpers for building Spark SQL expression strings."""

import json


def string_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def collection_literal(value: object, sql_type: str) -> str:
    """Encode a list or mapping as a single literal that is constant-folded once per plan."""
    return f"from_json({string_literal(json.dumps(value))}, '{sql_type}')"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body`` so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def without_whole_stage_codegen(value: str) -> str:
    """Wrap an expression in a no-op that excludes its operator from whole-stage codegen.

    Spark then compiles the operator into many small methods. With dozens of columns, the single
    whole-stage method is too large for the JVM to JIT-compile and runs several times slower.
    """
    return let("same", value, "same")


def distinct_set_fingerprint(element: str) -> str:
    """Aggregate a group's distinct elements into a 128-bit fingerprint without collecting them."""
    hashes = (f"bit_xor(xxhash64({seed}, {element}))" for seed in (1, 2))
    return f"concat_ws(':', {', '.join(hashes)})"


def unscaled_value(column: str, scale: int = 4) -> str:
    """Convert a decimal of up to 15 digits to its unscaled integer value for faster arithmetic."""
    return f"bigint(rint(double({column}) * {10**scale}))"
