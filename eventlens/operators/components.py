"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import written


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the least node it knows, then its smaller ones. Each step is
    an aggregate and a join on the node, so a node with very many neighbours is
    summed per task first and its join partition can be split. The number of
    rounds grows with the logarithm of the graph's size. Self-edges and null
    nodes say nothing and are ignored.
    """
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")) \
        .where("u > v").distinct()
    edges = written(edges, "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .where("u > v").distinct()
        # every node also keeps its own tie to its least neighbour
        own = least.where("u > m").select("u", F.col("m").alias("v"))
        linked = large.unionByName(own).distinct()
        low = linked.groupBy("u").agg(F.min("v").alias("m"))
        small = linked.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .where("u > v").unionByName(low.select("u", F.col("m").alias("v"))).distinct()
        edges = written(small, "edges")
    stars = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    roots = edges.select(F.col("v").alias("node")).distinct().join(stars, "node", "left_anti") \
        .select("node", F.col("node").alias("component"))
    return stars.unionByName(roots)
