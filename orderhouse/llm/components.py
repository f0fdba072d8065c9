"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .storage import saved


def _to_least(links: DataFrame) -> DataFrame:
    """Link each node's neighbours, and the node, to the least of them; links go from a node to its neighbour."""
    # Written first, so that the join can split a node with very many links.
    least = saved(links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")), "least")
    return links.join(least, "a")


def _is_done(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none of its own."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e"))
    return ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least")).where("up > 1 OR up = 1 AND least = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: link larger neighbours to the
    least neighbour, then smaller ones. The number of steps grows with the
    logarithm of the number of nodes, not with the length of chains.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _is_done(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_least(saved(large, "large"))
        pair = F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
        links = saved(small.select(pair.alias("p")).select("p.a", "p.b").where("a != b").distinct(), "links")
    names = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(names)
