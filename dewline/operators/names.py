"""Labelling tags and gateways from the name maps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from dewline.functions.macs import normalize_mac
from dewline.operators.relational import lookup_join
from dewline.sources.names import NameMaps


def _get_latest_entries(name_map: DataFrame) -> DataFrame:
    return name_map.groupBy("mac").agg(
        expr("max_by(name, entry_no) AS name"), expr("count(*) AS entries")
    )


def normalize_macs(name_map: DataFrame) -> DataFrame:
    """Return one ``(mac, name, entries)`` row per normalised MAC, using its last entry's name."""
    return _get_latest_entries(
        name_map.withColumn("mac", normalize_mac("mac")).filter("mac IS NOT NULL")
    )


def attach_names(df: DataFrame, names: NameMaps, normalize: bool = False) -> DataFrame:
    """Look up ``device_name`` and ``gateway_name`` by id, falling back to the id if unmatched.

    MACs must match the name map exactly unless ``normalize`` is set.
    """
    for prefix, name_map in (("device", names.tags), ("gateway", names.gateways)):
        entries = (
            normalize_macs(name_map) if normalize else _get_latest_entries(name_map)
        )
        mac = normalize_mac(f"{prefix}_id") if normalize else col(f"{prefix}_id")
        lookup_df = entries.selectExpr("mac AS _mac", "name AS _label")
        df = (
            lookup_join(df.withColumn("_mac", mac), lookup_df, "_mac")
            .withColumn(f"{prefix}_name", coalesce("_label", f"{prefix}_id"))
            .drop("_mac", "_label")
        )
    return df


def relabel_devices(devices: DataFrame, names: NameMaps) -> DataFrame:
    """Return each device's names from the current maps, and whether the stored names differ."""
    existing_df = devices.selectExpr(
        "*", "array(device_name, gateway_name) AS stored_names"
    )
    return attach_names(existing_df, names, normalize=True).selectExpr(
        "id",
        "device_name",
        "gateway_name",
        "array(device_name, gateway_name) != stored_names AS changed",
    )
