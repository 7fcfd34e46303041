"""Infer physical sites as connected components of the tag-gateway graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from dewline.operators.components import connected_components
from dewline.operators.registry import device_pairs
from dewline.operators.relational import lookup_join


def gateway_sites(devices: DataFrame) -> DataFrame:
    """Return each device's ``site`` (its smallest gateway id) with gateway and tag counts."""
    device_components = with_components(device_pairs(devices))
    sites = device_components.groupBy("component").agg(
        expr("min(gateway_id) AS site"),
        expr("count(DISTINCT gateway_id) AS site_gateways"),
        expr("count(DISTINCT device_id) AS site_tags"),
    )
    return lookup_join(device_components, sites, "component", "inner").selectExpr(
        "device_fk AS id", "site", "site_gateways", "site_tags"
    )


def with_components(links: DataFrame) -> DataFrame:
    """Label each ``(device_id, gateway_id)`` row with its connected ``component``."""
    # Linking each of a tag's gateways to the smallest one gives the same components as all pairs.
    hubs = links.groupBy("device_id").agg(expr("min(gateway_id) AS hub"))
    edges = lookup_join(links, hubs, "device_id", "inner").selectExpr(
        "hub AS a", "gateway_id AS b"
    )
    labels = connected_components(edges).withColumnRenamed("node", "gateway_id")
    return links.join(labels, "gateway_id", "left").withColumn(
        "component", coalesce("component", "gateway_id")
    )
