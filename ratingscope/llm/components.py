"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.stages import discard, stage


def _point_down(edges: DataFrame) -> DataFrame:
    """Point every node at the smallest of the smaller nodes it is linked with."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    moved = edges.join(least, "node").where("other != least").select(F.col("other").alias("node"), "least")
    return least.union(moved).toDF("node", "other").distinct()


def _pull_up(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours with the smallest node among them all."""
    both = edges.union(edges.select("other", "node"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    pulled = both.join(least, "node").where("other > node")
    return pulled.select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of longs, in either order, repeated or not; links
    with a null or with the node itself are ignored.  Returns ``node`` and
    ``component`` for every node that reaches a smaller one; all other nodes are
    their own component.  Alternates two local steps until every node points
    straight at its smallest, which takes a number of rounds that grows with the
    logarithm of the longest path.  Each round is stored, so none is repeated.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    edges, before = stage(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select("node", F.col("other").alias("component"))
        after = stage(_point_down(_pull_up(edges)), "links")
        discard(edges)
        edges, before = after, now
