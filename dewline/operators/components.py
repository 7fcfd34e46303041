"""Distributed connected components using randomised graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dewline.operators.relational import lookup_join
from dewline.sources.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame, max_passes: int = 200) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another by an ``(a, b)`` edge.

    Each pass maps every node to the node with the lowest hash among itself and its neighbours.
    This contracts any graph, even a long chain, by an expected constant fraction (Bögeholz, Brand
    and Todor, 2020) until no edges remain. A high-degree node costs one partial minimum per task,
    and its skewed join partition is split. ``component`` is a representative node of the component.
    """
    labels = edges.selectExpr("a AS node", "a AS component").limit(0)
    contractions = []
    for seed in range(max_passes + 1):
        edges, edge_count = materialize_with_count(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if not edge_count:
            break
        leaders = materialize(
            edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, other)")
            .groupBy("node")
            .agg(expr(f"min_by(other, xxhash64(other, {seed})) AS leader"))
        )
        contractions.append(leaders)
        edges = (
            edges.join(leaders.toDF("a", "leader_a"), "a")
            .join(leaders.toDF("b", "leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
        )
    else:
        raise RuntimeError(
            f"{edge_count} edges are left after {max_passes} contraction passes"
        )
    for leaders in reversed(contractions):
        labels = lookup_join(
            leaders, labels.toDF("leader", "component"), "leader"
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return materialize(labels)
