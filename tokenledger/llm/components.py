"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tokenledger.llm.numbering import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each end of an edge (``a``, ``b``).

    Union-find in rounds: every node's neighbours are hung under the smallest of them, first the larger
    neighbours, then the smaller, until all edges point to a root. Minima are pre-aggregated, so
    a node with many neighbours is no burden to one task. Loops (``a`` = ``b``) are allowed; null ends are not.
    """
    nodes = saved(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a"))).toDF("a", "b")
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("m"))
        hung = links.join(low, "a")
        links = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.toDF("a", "b")).where("a <> b").distinct()
        links = saved(links)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return nodes.join(links, nodes.node == links.a, "left").select("node", F.coalesce("b", "node").alias("root"))
        state = now
