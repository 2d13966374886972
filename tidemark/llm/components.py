"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import saved


def component_ids(edges: DataFrame) -> DataFrame:
    """Component of every linked node: (id, component), the component being its smallest id.

    `edges` has the columns a and b; direction, repeats and self-links do not matter. Each round
    joins every node to the first of its neighbours, in the order of ids at first and in hashed
    order later, and goes on with the links between the joined groups. The order makes a constant
    share of the nodes vanish per round, even on long chains. Every round is saved, and only
    grouping and joins touch the links, so a node may have any number of them.
    """
    links = saved(edges.where("a <> b").distinct(), "links")
    groups: DataFrame | None = None
    hashed = False
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = (lambda c: F.xxhash64(c)) if hashed else (lambda c: F.col(c))
        first = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), F.col("b").alias("id"))).alias("first"))
        joins_it = F.struct(rank("a").alias("rank"), F.col("a").alias("id")) > F.col("first")
        heads = saved(first.select("a", F.when(joins_it, F.col("first.id")).otherwise(F.col("a")).alias("head")), "heads")
        if groups is None:
            groups = heads.select(F.col("a").alias("id"), "head")
        else:
            later = heads.select(F.col("a").alias("head"), F.col("head").alias("next"))
            groups = groups.join(later, "head", "left").select("id", F.coalesce("next", "head").alias("head"))
        groups = saved(groups, "groups")
        of_b = heads.select(F.col("a").alias("b"), F.col("head").alias("head_b"))
        links = saved(
            links.join(heads, "a")
            .join(of_b, "b")
            .where("head <> head_b")
            .select(F.least("head", "head_b").alias("a"), F.greatest("head", "head_b").alias("b"))
            .distinct(),
            "links",
        )
        hashed = True
    if groups is None:
        return edges.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    smallest = groups.groupBy("head").agg(F.min("id").alias("component"))
    return groups.join(smallest, "head").select("id", "component")
