"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ONE_TASK = 1_000_000


def connected_components(links: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes.  The large-star step hangs all
    larger neighbours of a node on the smallest node next to it; the small-star
    step does so with the smaller neighbours.  The number of rounds grows with
    the logarithm of the longest path.  A node's neighbours are never gathered:
    their minimum is an aggregate that is joined back, and Spark can split the
    join where one node has very many links.  Each round is checkpointed.

    A graph of up to ``one_task`` links is kept in one partition, so that its
    rounds need no shuffle.

    Links with a NULL end or from a node to itself are ignored.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct().checkpoint()
    before, now = None, _digest(edges)
    while now != before:
        # Neither step makes more links than there are, but for one to each node's smallest neighbour.
        few = now[0] <= one_task
        edges = _small_star(_large_star(_together(edges, few), few), few).checkpoint()
        before, now = now, _digest(edges)
    return edges.withColumnRenamed("to", "component")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def _together(edges: DataFrame, few: bool) -> DataFrame:
    return edges.coalesce(1) if few else edges


def _large_star(edges: DataFrame, few: bool) -> DataFrame:
    both = _together(edges.union(edges.select("to", "node")), few)
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    hung = both.where(F.col("to") > F.col("node")).join(least, "node")
    return hung.select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()


def _small_star(edges: DataFrame, few: bool) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    hung = edges.join(least, "node").where(F.col("to") != F.col("least"))
    return _together(hung.select(F.col("to").alias("node"), F.col("least").alias("to")).union(least), few).distinct()
