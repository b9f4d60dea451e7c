"""Connected components of a link table, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.llm.shared import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every linked node.

    ``links`` has the columns ``a`` and ``b``; returns ``node`` and
    ``component``.  Each round points the larger neighbours of a node at its
    smallest neighbour, then does the same among the smaller ones, until every
    component is a star around its smallest node.  Rounds grow with the
    logarithm of a component's size, rows never exceed the links, and each
    round is checkpointed.
    """
    edges = checkpointed(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    state = _state(edges)
    while state[0]:
        edges = checkpointed(_small_star(_large_star(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour or itself."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    lowered = edges.join(smallest.withColumnRenamed("a", "hub"), F.col("b") == F.col("hub"), "left")
    return lowered.select("a", F.coalesce("low", "b").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links the smaller neighbours of a node, and the node, to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    lowered = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
    return lowered.union(smallest.select("a", F.col("low").alias("b"))).distinct()
