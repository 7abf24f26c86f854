"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node of ``links``.

    ``links`` has the columns ``a`` and ``b``, in either direction. In each pass every node joins
    its smallest neighbour, and all nodes joined this way, however long their chain, become one; at
    least half of the nodes that still have links vanish each time, so the passes grow with the
    logarithm of the graph's size. The graph itself never leaves the executors.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    members = links.select(F.explode(F.array("a", "b")).alias("id")).distinct() \
        .withColumn("component", F.col("id"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("component")).agg(F.min("b").alias("parent")) \
            .withColumn("parent", F.least("component", "parent"))
        moved = True
        while moved:  # each time twice as far up
            above = parents.select(F.col("component").alias("parent"),
                                   F.col("parent").alias("grandparent"))
            parents = stored(parents.join(above, "parent").select(
                "component", F.col("grandparent").alias("parent"),
                (F.col("grandparent") != F.col("parent")).alias("moved")), "parents")
            moved = not parents.where("moved").isEmpty()
        members = stored(members.join(parents, "component", "left").select(
            "id", F.coalesce("parent", "component").alias("component")), "members")
        ends = [parents.select(F.col("component").alias(end), F.col("parent").alias(f"{end}_parent"))
                for end in ("a", "b")]
        links = stored(links.join(ends[0], "a").join(ends[1], "b")
                       .select(F.col("a_parent").alias("a"), F.col("b_parent").alias("b"))
                       .where("a <> b").distinct(), "links")
    return members
