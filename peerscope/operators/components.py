"""Connected components of a graph given by its edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.session import work_root


def contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node around each node: the larger ones, or all that are not larger."""
    both = edges.union(edges.select("low", "id")) if larger else edges
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    pointed = both.join(least, "node")
    if larger:
        pointed = pointed.where("other > node").select("other", "least")
    else:
        pointed = pointed.select("other", "least").union(least.select("node", "least"))
    return pointed.toDF("id", "low").where("id != low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node ``low`` of every node ``id`` that has an edge to a smaller one.

    ``edges`` has the columns ``id`` and ``low``; loops are left out. Every
    round is written to the checkpoint folder, so no lineage grows.
    """
    work_root(edges.sparkSession)
    edges = edges.select(F.greatest("id", "low").alias("id"), F.least("id", "low").alias("low")).where("id != low").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        edges, before = contract(contract(edges, larger=True), larger=False).checkpoint(), state
