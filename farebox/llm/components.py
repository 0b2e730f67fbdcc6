"""Connected components of a large link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import Steps


def connected_components(links: DataFrame, steps: Steps) -> DataFrame:
    """Label each node of ``links`` (columns ``a``, ``b``, bigint) with its component.

    Returns ``node`` and ``component``, one row per node that has a link to
    another node; ``component`` is the same value for nodes that links join.
    Nodes without such links don't occur in the result.

    Every round lets each node follow the neighbour (or itself) that comes first
    in an order drawn anew for the round, twice, and keeps only the links
    between nodes that arrive at different ones. The number of nodes falls by a constant
    share each round, so that long chains need few rounds, and a node with very
    many links is a partial aggregate.
    """
    pairs = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    links = steps.save(links.where("a != b").select(*pairs("a", "b")).distinct(), "links")
    followed: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(followed)
        order = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("draw"), node.alias("node"))
        first = links.select("a", "b").union(links.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.min(order(F.col("b"))).alias("best"))
        first = steps.save(first.select("node", F.least("best", order(F.col("node")))["node"].alias("next")), "follow")
        twice = first.join(first.select(F.col("node").alias("next"), F.col("next").alias("after")), "next").select("node", "after")
        ends = [twice.select(F.col("node").alias(c), F.col("after").alias(f"{c}_after")) for c in ("a", "b")]
        links = steps.save(links.join(ends[0], "a").join(ends[1], "b").where("a_after != b_after").select(*pairs("a_after", "b_after")).distinct(), "links")
        followed.append(twice)
    if not followed:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = followed[0].withColumnRenamed("after", "component")
    for later in followed[1:]:
        nodes = nodes.join(later.withColumnRenamed("node", "component"), "component", "left").select("node", F.coalesce("after", "component").alias("component"))
    return steps.save(nodes, "nodes")
