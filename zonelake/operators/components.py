"""Connected components of large undirected graphs, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.where("v > u")
        .join(smallest, "u")
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges``; the component is its smallest node.

    Large-star and small-star steps alternate until nothing changes, which
    takes a number of rounds that grows with the logarithm of the graph's
    size, not with its longest chain. Every step is a grouped minimum and a
    join, so a node with very many links is never gathered in one task. Edges
    with a null end are ignored; a node linked only to itself is returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).where("l is not null and r is not null")
    pairs = pairs.select(F.greatest("l", "r").alias("u"), F.least("l", "r").alias("v")).distinct().checkpoint()
    alone = pairs.where("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    links, before = pairs.where("u > v"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            break
        before, links = state, _small_star(_large_star(links)).checkpoint()
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
