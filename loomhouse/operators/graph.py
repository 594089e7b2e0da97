"""Connected components by alternating star contractions.

Each round replaces links by shorter ones with the same components: first
every node hands its larger neighbours its smallest one, then its smaller
neighbours. The distance to a component's smallest node halves about every
round, so a chain of thousands of links takes a handful of rounds. The loop
ends when a round changes nothing; there is no limit on the rounds.

Both steps are minima with map-side partial aggregation, and the joins back to
the links are left joins on the link side, which adaptive execution can split
when one node has very many links. Each round's links are written to the
shared folder, which keeps the plan from growing and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.sources.store import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _larger_neighbours(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.join(least, "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v")))


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with a link to another one; the
    component is its smallest node. Links from or to NULL are ignored."""
    links = materialize(links.where(F.col(left) != F.col(right))
                        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                        .distinct(), "links")
    before = _fingerprint(links)
    while True:
        links = materialize(_smaller_neighbours(_larger_neighbours(links).distinct()), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def connected_components(labels: DataFrame, edges: DataFrame, node: str = "node",
                         key: str = "key", label: str = "label") -> DataFrame:
    """Smallest label per component.

    ``labels`` holds (node, label) with one row per node; ``edges`` holds
    (node, key). Nodes sharing a key are connected. Returns (node, component)
    where component is the smallest label in the node's component.
    """
    hubs = edges.groupBy(key).agg(F.min(node).alias("_hub"))
    roots = linked_components(edges.join(hubs, key), node, "_hub")
    rooted = (labels.join(roots.select(F.col("node").alias(node), F.col("component").alias("_root")), node, "left")
              .select(node, label, F.coalesce("_root", node).alias("_root")))
    least = rooted.groupBy("_root").agg(F.min(label).alias("component"))
    return rooted.join(least, "_root").select(node, "component")
