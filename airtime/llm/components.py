"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.stored import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b), each node's smallest reachable node: ``node``, ``root``.

    Each step takes the smallest root among a node and its neighbours, then follows that root's own root, so the
    number of steps grows with the logarithm of the longest path. Roots are aggregated before they are shuffled.
    """
    both = stored(links.union(links.select("b", "a")).toDF("node", "other").distinct(), "neighbours")
    roots = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    while True:
        roots = stored(roots, "roots")
        near = (both.join(roots.withColumnRenamed("node", "other"), "other").groupBy("node")
                .agg(F.min("root").alias("near")))
        next_roots = roots.join(near, "node").select("node", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("jumped"))
        moved = stored(next_roots.join(jump, "root")
                       .select("node", F.least("root", "jumped").alias("root"), "old"), "moved")
        if moved.where("root != old").isEmpty():
            return roots
        roots = moved.select("node", "root")
