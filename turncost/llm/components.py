"""Connected components of links between documents, as joins over the links.

Each step moves links towards the smallest node of a neighbourhood, first from the larger
neighbours' side and then from the smaller ones'. Links end as stars around the smallest
node of each component, after a number of steps that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turncost.llm.storage import Scratch


def _is_stars(links: DataFrame) -> bool:
    """True if every node above points to one node, and that one points nowhere."""
    tops = links.select(F.col("high").alias("low"))
    return (links.join(tops, "low", "left_semi").isEmpty()
            and links.groupBy("high").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").isEmpty())


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """node and component, the smallest node it can reach, for every node of ``links`` that isn't itself that.

    ``links`` has the 64-bit columns a and b. Nulls and links of a node to itself are ignored.
    """
    edges = scratch.save(links.filter("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    while not _is_stars(edges):
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = scratch.save(both.groupBy("node").agg(F.min("other").alias("least")).select(
            "node", F.least("node", "least").alias("least")), "least")
        larger = scratch.save(both.filter("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).distinct(), "larger")
        lowest = scratch.save(larger.groupBy("high").agg(F.min("low").alias("least")), "lowest")
        smaller = larger.join(lowest, "high").filter("low > least").select(
            F.col("low").alias("high"), F.col("least").alias("low"))
        moved = scratch.save(smaller.unionAll(lowest.select("high", F.col("least").alias("low"))).distinct(), "links")
        scratch.forget(edges, least, larger, lowest)
        edges = moved
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
