"""Connected components over a table of links, by alternating star contractions.

Both contractions replace a node's links by links to its smallest neighbour.
They keep components as they are and turn each into a star around its smallest
node within a few repetitions, whatever its shape. All state is a table; only
two numbers a repetition reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.shared import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link to another; ``root`` is the component's smallest node.

    ``links`` holds two columns of node numbers in either order. Nulls, repeated
    links and links from a node to itself are ignored; no links give no rows.
    """
    a, b = links.columns
    edges = checkpointed(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    seen = None
    while (state := _state(edges)) != seen:
        seen = state
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each larger neighbour of a node to the smallest of the node and its neighbours; links may repeat."""
    both = edges.union(edges.select(F.col("root"), F.col("node")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.where("node != root").union(least).distinct()
