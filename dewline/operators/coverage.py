"""Tag coverage by gateway: failure impact and redundancy."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dewline.operators.overlaps import OverlapSearch
from dewline.operators.registry import device_pairs
from dewline.operators.relational import lookup_join
from dewline.sources.scratch import materialize

# Tags seen by more gateways than this count as roaming and are excluded from the pairwise self-join.
ROAMER_GATEWAYS = 8


def _with_gateway_count(links: DataFrame) -> DataFrame:
    gateway_counts = links.groupBy("device_id").agg(expr("count(*) AS hearers"))
    return lookup_join(links, gateway_counts, "device_id", "inner")


def _observed_links(measurements: DataFrame, devices: DataFrame) -> DataFrame:
    """Return (tag, gateway) pairs with measurements, and the tag's gateway count as ``hearers``."""
    links = (
        measurements.select("device_fk")
        .distinct()
        .join(device_pairs(devices), "device_fk")
    )
    return materialize(_with_gateway_count(links.drop("device_fk")))


def _tags_per_gateway(links: DataFrame) -> DataFrame:
    return links.groupBy("gateway_id").agg(
        expr("count(*) AS tags"), expr("count_if(hearers = 1) AS sole_tags")
    )


def gateway_coverage(
    measurements: DataFrame,
    devices: DataFrame,
    roaming_threshold: int = ROAMER_GATEWAYS,
) -> DataFrame:
    """Return each gateway's total and exclusive tag counts, and the backup sharing the most tags.

    The result is exact; ``roaming_threshold`` only selects the overlap counting strategy per tag.
    """
    links = _observed_links(measurements, devices)
    local_links = links.filter(f"hearers BETWEEN 2 AND {roaming_threshold}")
    overlaps = (
        local_links.join(
            local_links.selectExpr("device_id", "gateway_id AS other"), "device_id"
        )
        .filter("gateway_id != other")
        .groupBy("gateway_id", "other")
        .agg(expr("count(*) AS shared"))
    )
    roaming_links = links.filter(f"hearers > {max(roaming_threshold, 1)}")
    if not roaming_links.isEmpty():
        overlaps = _add_roaming_tag_counts(overlaps, roaming_links)
    backups = overlaps.groupBy("gateway_id").agg(
        expr("min_by(other, struct(-shared, other)) AS backup_gateway"),
        expr("max(shared) AS backup_tags"),
    )
    return (
        _tags_per_gateway(links)
        .join(backups, "gateway_id", "left")
        .fillna(0, ["backup_tags"])
    )


def _add_roaming_tag_counts(overlaps: DataFrame, roaming_links: DataFrame) -> DataFrame:
    """Add roaming tags to the local overlap counts and append each gateway's top roaming match."""
    search = OverlapSearch(
        roaming_links.selectExpr("gateway_id AS owner", "device_id AS member")
    )
    local_pairs = search.with_overlap(overlaps.withColumnRenamed("gateway_id", "owner"))
    totals = local_pairs.selectExpr(
        "owner AS gateway_id", "other", "shared + overlap AS shared"
    )
    return totals.union(search.best_partners())


def minimal_gateway_cover(measurements: DataFrame, devices: DataFrame) -> DataFrame:
    """Flag a minimal set cover with ``keep``: all tags are covered with no redundant gateway.

    Two steps alternate, each over all tags at once. First, any gateway that is a tag's only
    remaining candidate is selected, covering all its tags. Then each uncovered tag picks its
    top-ranked candidate, and gateways that no tag picks are pruned. Every selected gateway thus
    covers at least one tag exclusively. Candidates are ranked by tag count in the first iteration
    and by a reseeded hash afterwards, so long chains converge in few iterations.
    """
    links = _observed_links(measurements, devices)
    gateways = _tags_per_gateway(links)
    candidates = links.join(gateways.select("gateway_id", "tags"), "gateway_id")
    selected = None
    for iteration in itertools.count():
        required = candidates.filter("hearers = 1").select("gateway_id").distinct()
        selected = required if selected is None else selected.union(required)
        covered = lookup_join(candidates, required, "gateway_id", "left_semi").select(
            "device_id"
        )
        uncovered = materialize(
            lookup_join(candidates, covered.distinct(), "device_id", "left_anti")
        )
        if uncovered.isEmpty():
            break
        rank = f"struct({'tags' if iteration == 0 else 0}, xxhash64(gateway_id, {iteration}), gateway_id)"
        best = uncovered.groupBy("device_id").agg(
            expr(f"max({rank}).gateway_id AS gateway_id")
        )
        remaining = lookup_join(
            uncovered, best.select("gateway_id").distinct(), "gateway_id", "left_semi"
        )
        candidates = materialize(_with_gateway_count(remaining.drop("hearers")))
    return gateways.join(
        selected.selectExpr("*", "true AS kept"), "gateway_id", "left"
    ).selectExpr(
        "gateway_id", "tags", "sole_tags > 0 AS essential", "kept IS NOT NULL AS keep"
    )
