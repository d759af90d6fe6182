"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from susceptra.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link; component is the smallest node that links lead to.

    links: columns a and b, in either order; repeated links and links to itself do no harm.
    Each round merges every node into its smallest neighbour and keeps the links
    between what is left, so the graph shrinks until no link remains.  Links are
    written between rounds and never leave the executors.
    """
    both = links.where("a <> b").select("a", "b")
    edges = stored(both.union(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    members = None
    while not edges.isEmpty():
        parents = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("up")), "parents")
        jumped = parents.alias("p").join(parents.alias("q"), F.col("p.up") == F.col("q.node"))
        parents = stored(jumped.select("p.node", F.col("q.up").alias("up")), "parents")
        if members is None:
            members = parents.select("node", F.col("up").alias("component"))
        else:
            moved = parents.select(F.col("node").alias("component"), "up")
            members = stored(members.join(moved, "component", "left").select("node", F.coalesce("up", "component").alias("component")), "members")
        a = parents.select(F.col("node").alias("a"), F.col("up").alias("x"))
        b = parents.select(F.col("node").alias("b"), F.col("up").alias("y"))
        edges = stored(edges.join(a, "a").join(b, "b").where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    if members is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    return members
