"""Connected components of a large graph, as joins that run until nothing moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyglow.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``); the
    component is its smallest node.

    Alternates two steps that keep the components: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Both
    are an aggregate and a join, so a node with very many links is spread out.
    Links of a node to itself and repeated links do no harm; no links, no rows.
    """
    given = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    edges, before = given, None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
        edges = staged(down.where("a != b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    return nodes.join(ends, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
