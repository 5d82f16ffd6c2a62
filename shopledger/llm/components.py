"""Connected components of a graph of any size, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.common import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that a link joins to another, where
    ``component`` is the smallest node reachable.  Links to oneself and to
    NULL are ignored; direction and repeats do not matter.

    Large-star and small-star steps take turns until every component is a
    star around its smallest node, after a number of rounds that grows with
    the logarithm of the graph.  No step gathers a node's neighbours in one
    row, so a node with very many links is as good as any other.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    edges = stored(edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    state = _state(edges)
    while state[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select("node", F.col("to").alias("component")).union(
        edges.select("to", "to").distinct()
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("to", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
    return both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = edges.join(least, "node").where("to != least").select("to", "least")
    return moved.union(least).toDF("node", "to").distinct()
