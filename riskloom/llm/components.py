"""Connected components of a link table, without gathering it anywhere.

Each round every node points at the smallest node among itself and its
neighbours, pointers are followed to their end by doubling, and the links are
rewritten between the ends.  A component loses at least half of its nodes
per round, so the rounds grow with the logarithm of the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import saved


def _followed(pointers: DataFrame) -> DataFrame:
    """``node, end``: every pointer followed until it points at itself."""
    while True:
        ends = pointers.select(F.col("node").alias("__via"), F.col("end").alias("__next"))
        longer = saved(pointers.join(ends, F.col("end") == F.col("__via"), "left")
                       .select("node", F.coalesce("__next", "end").alias("end"),
                               (F.coalesce("__next", "end") != F.col("end")).alias("moved")), "components")
        pointers = longer.select("node", "end")
        if longer.where("moved").isEmpty():
            return pointers


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    Links with a NULL end and links of a node to itself count for nothing.
    """
    links = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    found = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The smallest neighbour or the node itself: grouped before the shuffle, so a hub is cheap.
        pointers = saved(both.groupBy("a").agg(F.min("b").alias("b"))
                         .select(F.col("a").alias("node"), F.least("a", "b").alias("end")), "components")
        if pointers.isEmpty():
            return (pointers if found is None else found).select("node", F.col("end").alias("component"))
        pointers = _followed(pointers)
        if found is None:
            found = pointers
        else:
            step = pointers.select(F.col("node").alias("__via"), F.col("end").alias("__next"))
            found = saved(found.join(step, F.col("end") == F.col("__via"), "left")
                          .select("node", F.coalesce("__next", "end").alias("end")), "components")
        ends = [pointers.select(F.col("node").alias(side), F.col("end").alias(f"{side}_end")) for side in "ab"]
        links = saved(links.join(ends[0], "a").join(ends[1], "b").where("a_end <> b_end")
                      .select(F.col("a_end").alias("a"), F.col("b_end").alias("b")).distinct(), "components")
