"""Helpers to build and collect small test tables. All IDs, names and payloads are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline import schemas
from dewline.sources.names import NameMaps

START = datetime(2025, 3, 5, tzinfo=UTC)
GATEWAY = "AA:00:00:00:00:01"
TAG = "CC:00:00:00:00:01"
TOPIC = f"sensor/{GATEWAY}/{TAG}"

INPUT_TABLES = {
    "gateway_messages": schemas.MESSAGES,
    "devices": schemas.DEVICES,
    "measurements": schemas.MEASUREMENTS,
    "measurements_hourly": schemas.HOURLY,
    "advertisements": schemas.ADVERTISEMENTS,
    "tag_names": schemas.NAME_MAP,
    "gateway_names": schemas.NAME_MAP,
    "tag_placements": schemas.PLACEMENTS,
    "cooling_units": schemas.COOLING_UNITS,
    "cooling_readings": schemas.COOLING_READINGS,
    "cooling_repairs": schemas.COOLING_REPAIRS,
    "gateway_configs": schemas.CONFIGS,
    "config_rules": schemas.CONFIG_RULES,
    "config_requests": schemas.CONFIG_REQUESTS,
}


def at(**offset: float) -> datetime:
    """Return START plus the given offset, e.g. ``at(hours=2, minutes=30)``."""
    return START + timedelta(**offset)


def _to_arrow_table(schema: schemas.Schema, rows) -> pa.Table:
    def coerce_value(name, value):
        is_decimal = schema[name].startswith("decimal") and value is not None
        return Decimal(str(value)) if is_decimal else value

    records = (row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows)
    return pa.Table.from_pylist(
        [
            {name: coerce_value(name, value) for name, value in row.items()}
            for row in records
        ],
        to_arrow_schema(StructType.fromDDL(schemas.ddl(schema))),
    )


def make_df(schema: schemas.Schema, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples, filling omitted columns with null."""
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, rows))


def write_dataset(data_dir: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_message(
    message_id: int, payload, topic: str = TOPIC, received_at: datetime | None = None
) -> dict:
    """Build a message log row, serializing payloads other than bytes or str as compact JSON."""
    if not isinstance(payload, bytes | str):
        payload = json.dumps(payload, separators=(",", ":"))
    return {
        "message_id": message_id,
        "received_at": received_at or at(seconds=message_id),
        "topic": topic,
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def log(*payloads) -> DataFrame:
    """Build a message log from payloads or ``(payload, topic, ...)`` tuples. IDs start at 0."""
    message_args = (item if isinstance(item, tuple) else (item,) for item in payloads)
    return make_df(
        schemas.MESSAGES,
        [make_message(n, *item) for n, item in enumerate(message_args)],
    )


def measurements(*rows: dict) -> DataFrame:
    """Build measurements with IDs from 0. ``device_fk`` defaults to 1, ``received_at`` to ``ts``."""
    return make_df(
        schemas.MEASUREMENTS,
        [
            {
                "id": n,
                "device_fk": 1,
                "ts": START,
                "received_at": row.get("ts", START),
                **row,
            }
            for n, row in enumerate(rows)
        ],
    )


def make_device(key: int, tag: str, gateway: str) -> tuple:
    return (
        key,
        tag,
        f"tag {tag}",
        gateway,
        f"gateway {gateway}",
        at(days=-9),
        at(days=-1),
    )


def devices(*pairs: tuple[str, str]) -> DataFrame:
    """Build a device registry from (tag, gateway) pairs. IDs start at 1."""
    return make_df(
        schemas.DEVICES,
        [make_device(n, *pair) for n, pair in enumerate(pairs, start=1)],
    )


def make_name_maps(tags=(), gateways=()) -> NameMaps:
    """Build tag and gateway name maps from (mac, name) pairs, numbered in input order."""
    return NameMaps(
        *(
            make_df(schemas.NAME_MAP, [(n, *entry) for n, entry in enumerate(entries)])
            for entries in (tags, gateways)
        )
    )


def collect_records(df: DataFrame, *order: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted by the given columns."""
    records = df.toArrow().to_pylist()
    return sorted(records, key=lambda row: [row[name] for name in order])


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect one column as scalars or several as tuples, sorted by ``by`` or the first column."""
    rows = [
        tuple(row[name] for name in columns)
        for row in collect_records(df, by or columns[0])
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows
