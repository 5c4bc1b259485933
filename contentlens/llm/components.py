"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``links`` has two number columns, ``node`` and ``other``. Each round links
    all neighbours of a node to its smallest one and then replaces every target
    by that target's own smallest neighbour, so path lengths halve. Rounds end
    when every node points straight at a component's smallest node.
    """
    pointers = (links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                .where(F.col("node") != F.col("other")).distinct())
    while True:
        pointers = stored(pointers, "component-links")
        smallest = pointers.groupBy("node").agg(F.min("other").alias("component"))
        targets = smallest.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        unsettled = (pointers.join(smallest, "node").where(F.col("other") != F.col("component")).select("node")
                     .union(smallest.join(targets, "component", "left_semi").select("node")))
        if unsettled.isEmpty():
            return smallest
        starred = (pointers.join(smallest, "node")
                   .select(F.explode(F.array(F.struct("node", "component"),
                                             F.struct(F.col("other").alias("node"), "component"))).alias("link"))
                   .select("link.*").where(F.col("node") != F.col("component")).distinct())
        pointers = (starred.join(targets, "component", "left")
                    .select("node", F.coalesce("beyond", "component").alias("other")).distinct())
