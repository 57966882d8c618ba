"""Connected components of contacts linked by shared keys.

Contacts that share a bank account or an e-mail address, or that are linked
as household member and head, are grouped transitively. A shared key does
not emit every pair of its holders: each holder is linked to the key's
lowest holder, which keeps the edge count linear in the number of holders.

Components are found with the large-star / small-star iteration (Kiveris et
al., "Connected Components in MapReduce and Beyond", SoCC 2014): every round
is a few grouped aggregations and joins, the number of rounds grows with the
logarithm of the component size rather than its diameter, and at the end
every component is a star around its smallest id. Each round's edges are
written as a table to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftwise.session import stored


def star_edges(memberships: DataFrame, key: str, node: str = "contact_id") -> DataFrame:
    """Edges (u, v) linking every holder of a key to the key's smallest holder."""
    holders = memberships.select(key, node).distinct()
    centers = holders.groupBy(key).agg(F.min(node).alias("_center"))
    return (
        holders.join(centers, key)
        .filter(F.col(node) != F.col("_center"))
        .select(F.col(node).alias("u"), F.col("_center").alias("v"))
    )


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.filter(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    lower = both.filter(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    spokes = lower.join(m, "u").select(F.col("v").alias("u"), "m")
    hubs = m.select("u", "m")
    return spokes.unionByName(hubs).filter(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has one edge and no edge ends at a node that has one.

    Edges point to smaller ids, so each star's center is then the smallest id
    of its component and the labels are final; this ends the iteration a round
    earlier than waiting for an unchanged edge set, with one aggregation and
    one semi-join instead of two set differences.
    """
    stats = edges.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("u").alias("n_sources")).first()
    if stats["n"] != stats["n_sources"]:
        return False
    targets = edges.select(F.col("v").alias("u"))
    return targets.join(edges.select("u"), "u", "left_semi").limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component = smallest node id in it.

    `edges` has columns u and v (node ids, u != v).
    """
    current = stored(edges.filter(F.col("u") != F.col("v")).select("u", "v").distinct(), "components")
    while not _is_star_forest(current):
        current = stored(_small_star(_large_star(current)), "components")
    # At convergence every edge points from a node to its component's center.
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centers = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return labels.unionByName(centers).groupBy("node").agg(F.min("component").alias("component"))


def component_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component")
