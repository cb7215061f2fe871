"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they reach.

    ``edges`` has two columns of one type, the ends of each edge, in any order
    and with repeats.  Returns ``(node, component)`` for every node on an edge
    to another node.  Each round links all larger neighbours of a node, then
    all smaller ones, to the smallest node in sight; the graph turns into stars
    in a number of rounds that grows with the logarithm of its size.  Nodes and
    edges stay in Spark; each round is cut off from its history by a checkpoint.
    """
    a, b = edges.columns
    links = (edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        links = (large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest).distinct().checkpoint())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """The number of edges and a sum over them, equal only if a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
