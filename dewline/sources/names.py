"""Manually maintained lookup tables that map tag and gateway MAC addresses to labels."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.strict_json import json_type, members, parse_strict
from dewline.schemas import NAME_MAP, ddl
from dewline.sources.table import no_rows


class NameMaps(NamedTuple):
    """``(entry_no, mac, name)`` lookup tables for tags and gateways.

    For duplicate MACs, the row with the highest ``entry_no`` takes precedence.
    """

    tags: DataFrame
    gateways: DataFrame


def read_name_map(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a name map from a Parquet table or a ``.json`` file containing ``{mac: label}``.

    If ``path`` is None or the JSON is not an object, the map is empty and names fall back to MACs.
    """
    if path is None:
        return no_rows(spark, NAME_MAP)
    if not path.endswith(".json"):
        return spark.read.schema(ddl(NAME_MAP)).parquet(path)
    return (
        spark.read.text(path, wholetext=True)
        .selectExpr(
            "json_object_keys(value) AS macs",
            f"{members(parse_strict('value'))} AS map",
        )
        .selectExpr(
            "posexplode(transform(macs, mac -> (mac AS mac, map[mac] AS label)))"
        )
        .filter(f"{json_type('col.label')} = 'string'")
        .selectExpr("bigint(pos) AS entry_no", "col.mac", "string(col.label) AS name")
    )
