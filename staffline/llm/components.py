"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.common import stored


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of ``edges``.

    ``edges`` has two long columns ``a`` and ``b``; their order and repeats don't
    matter. Alternates between linking the larger neighbours of each node to its
    smallest neighbour and linking the smaller ones, until every component is a
    star. A node with very many neighbours is only ever a join key, whose rows
    Spark can split. No edges give no rows.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   name)
    state = _summary(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.distinct(), name)
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest.select("a", F.col("m").alias("b"))))
        edges = stored(small.distinct(), name)
        before, state = state, _summary(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _summary(edges: DataFrame) -> tuple:
    """Number of edges and a checksum that changes when they do."""
    return tuple(edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
