"""Import of line protocol dumps from a time-series database into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from dewline.operators.points import FIELDS, TAGS
from dewline.operators.readings import conform_measurements, storable_time
from dewline.operators.registry import resolve_device_keys, upsert_devices
from dewline.operators.relational import with_computed_once
from dewline.schemas import METRICS
from dewline.sources.scratch import materialize
from dewline.sources.table import Batch
from dewline.sources.warehouse import Warehouse

_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_INTEGER = r"\A[+-]?[0-9]+\z"


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse ``value`` and add ``status``, ``ts``, the labels and the metrics in storage types.

    A line is ``malformed`` unless it has a series, fields and an integer millisecond timestamp,
    with one ``=`` in each tag and field and a numeric value in each field. A well-formed line is
    ``out_of_range`` if it does not fit the storage types, and ``stored`` otherwise. Missing tags
    are empty and missing fields are null. Unknown keys are ignored, and duplicate keys use the
    last value.
    """
    parsed_df = with_computed_once(
        lines, "parts", F.expr(_split_unescaped("value", " "))
    )
    parse_pair = f"item -> transform({_split_unescaped('item', '=')}, half -> {_unescape('half')})"
    series, field_set = (
        _split_unescaped(f"get(parts, {index})", ",") for index in (0, 1)
    )
    parsed_df = with_computed_once(
        parsed_df,
        "line",
        F.expr(
            f"""(transform(filter({series}, (item, place) -> place > 0), {parse_pair}) AS tags,
                transform({field_set}, {parse_pair}) AS fields)"""
        ),
    )
    is_well_formed = f"""size(parts) = 3 AND get(parts, 2) RLIKE r'{_INTEGER}'
        AND forall(line.tags, tag -> size(tag) = 2)
        AND forall(line.fields, field -> size(field) = 2 AND get(field, 1) RLIKE r'{_NUMBER}')"""
    metric_exprs = {
        column: f"try_cast({_get_last_value('fields', key)} AS DOUBLE)"
        for key, column in FIELDS.items()
    }
    readings = parsed_df.selectExpr(
        *lines.columns,
        f"{is_well_formed} AS sound",
        f"{storable_time('try_cast(get(parts, 2) AS BIGINT)')} AS ts",
        *(
            f"coalesce({_get_last_value('tags', key)}, '') AS {column}"
            for key, column in TAGS.items()
        ),
        *(
            f"double({metric_exprs.get(metric, 'NULL')}) AS {metric}"
            for metric in METRICS
        ),
    )
    status = """CASE WHEN NOT sound THEN 'malformed'
        WHEN ts IS NULL OR status != 'ok' THEN 'out_of_range' ELSE 'stored' END"""
    return (
        conform_measurements(readings)
        .withColumn("status", F.expr(status))
        .drop("sound")
    )


def import_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Write each line to the measurements or quarantine table. Re-importing a dump is a no-op.

    Each device-gateway pair takes its names from its latest line. Rows get negative ids to avoid
    collisions with message ids. ``received_at`` is set to the current time so that compaction does
    not treat them as already rolled up.
    """
    batch = Batch.of(lines, "lines")
    id_hash = xxhash64(lit(batch.source), monotonically_increasing_id())
    classified_df = materialize(
        decode_lines(lines)
        .withColumn("id", bitwise_not(shiftrightunsigned(id_hash, 1)))
        .selectExpr(
            "* EXCEPT (value)",
            "current_timestamp() AS received_at",
            "IF(status = 'stored', NULL, binary(value)) AS payload",
        )
    )
    valid_df = classified_df.filter("status = 'stored'")
    device_updates = valid_df.withColumns(
        {"received_at": col("ts"), "message_id": lit(0)}
    )
    upsert_devices(warehouse.devices, device_updates, batch)
    warehouse.measurements.append(
        resolve_device_keys(valid_df, warehouse.devices.read()), batch
    )
    rejected_df = classified_df.filter("status != 'stored'").selectExpr(
        "id AS message_id",
        "received_at",
        "NULL AS topic",
        "payload",
        "status AS reason",
    )
    warehouse.quarantine.append(rejected_df, batch)


def _split_unescaped(expr: str, separator: str) -> str:
    return rf"split({expr}, r'(?<!\\){separator}')"


def _unescape(expr: str) -> str:
    return rf"regexp_replace({expr}, r'\\(?=[, =])', '')"


def _get_last_value(section: str, key: str) -> str:
    return (
        f"get(try_element_at(filter(line.{section}, pair -> pair[0] = '{key}'), -1), 1)"
    )
