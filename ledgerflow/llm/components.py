"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialized


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Point the neighbours of every node (those below it, or those above it) to its smallest one."""
    both = links if small else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")) if small else moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved.unionByName(least.select("a", F.col("least").alias("b"))) if small else moved).filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each node with the smallest node of its component; ``links`` has the columns a and b.

    Alternates two steps that replace links by links to smaller nodes, until only stars are
    left: the number of rounds grows with the logarithm of the longest path. Each step sums
    up per node before it shuffles, so a node with very many links costs no task more than
    others. Returns columns a and b, without the smallest nodes themselves.
    """
    links = materialized(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    while True:
        links = materialized(_star(_star(links, small=False), small=True), "links")
        # stars: every node points to one other, which points nowhere
        out, into = F.lit(1).alias("out"), F.lit(0).alias("out")
        ends = links.select(F.col("a").alias("node"), out).unionByName(links.select(F.col("b").alias("node"), into))
        counts = ends.groupBy("node").agg(F.sum("out").alias("out"), F.count_if(F.col("out") == 0).alias("into"))
        if counts.filter("out > 1 OR (out > 0 AND into > 0)").isEmpty():
            return links
