"""Connected components of an undirected graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmeter.llm.words import stored


def _hook(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Point neighbours of each node at the least node of its neighbourhood.

    The least neighbour is a pre-aggregated minimum joined back to the edges,
    so a node with very many neighbours is never gathered in one place.
    """
    if smaller_only:
        sides = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        sides = edges.select("a", "b").union(edges.select("b", "a")).toDF("u", "v")
    least = sides.groupBy("u").agg(F.min("v").alias("m"))
    joined = sides.join(least, "u").withColumn("m", F.least("m", "u"))
    if smaller_only:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    else:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.toDF("a", "b").where("a != b").distinct()


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """Return ``node, root`` for every node of ``edges`` (columns ``a``, ``b``).

    ``root`` is the smallest node that can be reached. Large-star and
    small-star steps alternate until every edge leads to its root; each round
    is written to the shared work folder, so lineage stays short. Self-loops
    and edges with a null end say nothing about other nodes and are left out.
    """
    current = stored(edges.select("a", "b").where("a != b").distinct(), label)
    before = None
    while True:
        current = stored(_hook(_hook(current, smaller_only=False), smaller_only=True), label)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select("b", "b")).distinct()
