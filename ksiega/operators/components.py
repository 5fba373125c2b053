"""Connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ksiega.session import ensure_checkpoint_dir


def components_of_links(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of one ordered type; each row connects its two
    nodes. Returns (node, component) for all nodes that occur in a link to
    another node. Each round hooks a node's larger neighbours, then its smaller
    ones, onto the smallest node in sight, so the number of rounds grows with
    the logarithm of the longest chain. Rounds are checkpointed to the
    session's checkpoint folder: a lost executor costs one round only.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges
        state = now
        edges = _hook_smaller(_hook_larger(edges)).checkpoint()


def _hook_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("component", "node")).toDF("via", "other")
    lowest = both.groupBy("via").agg(F.min("other").alias("low"))
    return (both.where("other > via").join(lowest, "via")
            .select(F.col("other").alias("node"), F.least("low", "via").alias("component"))
            .distinct())


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("component").alias("low"))
    moved = (edges.join(lowest, "node").where("component > low")
             .select(F.col("component").alias("node"), F.col("low").alias("component")))
    return lowest.toDF("node", "component").union(moved).distinct()


def connected_components(nodes: DataFrame, links: DataFrame, node_col: str,
                         via_col: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` holds one row per node; ``links`` pairs nodes with connectors
    (``via_col``), and nodes sharing a connector are connected: each is linked
    to the connector's smallest node.
    """
    links = links.select(node_col, via_col)
    firsts = links.groupBy(via_col).agg(F.min(node_col).alias("first_node"))
    labels = components_of_links(links.join(firsts, via_col).select(node_col, "first_node"))
    labels = labels.toDF("linked_node", "component")
    return (nodes.join(labels, nodes[node_col] == labels["linked_node"], "left")
            .select(nodes[node_col], F.coalesce(labels["component"], nodes[node_col]).alias("component")))
