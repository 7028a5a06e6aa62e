"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyloom.llm import tables as T


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of an edge list with long columns ``a`` and ``b``.

    Returns ``node`` and ``root``; a component's nodes share one root.  Each
    round gives every node its smallest neighbour as parent and rewrites the
    edges between parents.  Node numbers should be hashes: on random numbers the
    edges shrink by a steady factor, so few rounds are needed.  Every table is
    stored, and each grouping combines before it shuffles, so a node with very
    many neighbours is no burden.
    """
    edges = T.stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_least"))
        parents = T.stored(parents.select("node", F.least("node", "_least").alias("parent")), "parents")
        levels.append(parents)
        of_a, of_b = parents.toDF("a", "_a"), parents.toDF("b", "_b")
        moved = edges.join(of_a, "a").join(of_b, "b").where("_a <> _b")
        edges = T.stored(moved.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "edges")
    roots = levels.pop().toDF("node", "root")
    while levels:
        above = roots.toDF("parent", "_root")
        lower = levels.pop().join(above, "parent", "left")
        roots = T.stored(lower.select("node", F.coalesce("_root", "parent").alias("root")), "roots")
    return roots
