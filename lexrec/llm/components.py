"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexrec.session import ensure_checkpoint_dir


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    ``both_ways``: all neighbours count, and only larger ones are moved; else
    only smaller neighbours count, and the node moves along with them.
    """
    if both_ways:
        edges = edges.select("a", "b").union(edges.select("b", "a"))
    smallest = edges.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least")
    )
    joined = edges.join(smallest, edges.a == smallest.node)
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            smallest.select("node", "least")
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of longs).

    A component is named by its smallest node. Links are rewired towards smaller
    nodes, from all neighbours and then from smaller ones, until every component
    is a star; the rounds grow with the logarithm of its diameter. No component
    is gathered anywhere, and a node with very many links is pre-aggregated.
    Links with a null end and links of a node to itself are ignored. An empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    edges = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b")))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state or after[0] == 0:
            break
        state = after
        edges = _to_smallest(_to_smallest(edges, True), False).checkpoint()
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
