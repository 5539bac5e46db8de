"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.storage import written


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or the node itself if it is smaller."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a`` and ``b``, long); ``root`` is its component's smallest node.

    Edges are drawn towards ever smaller nodes: first a node's larger neighbours
    are tied to its smallest one, then its smaller neighbours are.  When nothing
    moves any more, every component is a star around its smallest node.  The
    number of passes grows with the logarithm of a component's size.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = mark(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = _smallest_neighbour(outward)
        inward = outward.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        inward = inward.unionByName(least.select("a", F.col("least").alias("b")))
        edges = written(inward.where("a != b").distinct(), "edges")
        after = mark(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
