"""Connected components of large sparse graphs, by alternating star operations.

Every round links the larger neighbours of each node to its smallest neighbour,
then its smaller ones, until each component is a star around its smallest node.
Distances shrink geometrically, so a chain of a thousand nodes takes about ten
rounds rather than a thousand.  The smallest neighbours are grouped minimums,
combined map-side; where a node may have very many edges they are checkpointed
before the edges are joined to them, so adaptive execution can split that node
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(edges: DataFrame) -> DataFrame:
    """(u, m): the smallest of node u and its neighbours."""
    return edges.groupBy("u").agg(F.min("v").alias("_v")).select("u", F.least("u", "_v").alias("m"))


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = both.where("v > u").join(_smallest(both).checkpoint(), "u")
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    # Here each node has only its smaller neighbours, which are few by now.
    smallest = _smallest(edges)
    linked = edges.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def components_of_edges(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the two-column table `edges` that has an edge
    to another node.  The component id is its smallest node.  Edges may repeat and go
    either way; those with a null end are left out."""
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (a != b).alias("_differ"))
    stars = stars.where("_differ").select("u", "v").distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        stars = _smaller_to_smallest(_larger_to_smallest(stars).checkpoint()).checkpoint()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component, component_size) for every node.

    `nodes` has one column `node`; `links` has (node, key): nodes that share a key
    are connected.  The component id is the smallest node id in the component.
    """
    links = links.select("node", "key").where(F.col("node").isNotNull() & F.col("key").isNotNull()).distinct()
    links = links.checkpoint()
    # One edge per node and key, to the smallest node of that key.
    hubs = links.groupBy("key").agg(F.min("node").alias("_hub")).checkpoint()
    roots = components_of_edges(links.join(hubs, "key").select("node", "_hub"))
    labels = nodes.select("node").distinct().join(roots, "node", "left")
    labels = labels.select("node", F.coalesce("component", "node").alias("component")).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return labels.join(sizes, "component").select("node", "component", "component_size")
