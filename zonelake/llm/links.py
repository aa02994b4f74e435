"""Connected components of link tables too large for one machine, by contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.llm.storage import stored

#: Links that one task joins at the end; a fixed bound, however many links there were.
LAST_LINKS = 10_000


def _order(node: str, turn: int) -> Column:
    """A node with its place in a random order that changes each turn, so that no chain of nodes is long in all of them."""
    return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("place"), F.col(node).alias("node"))


def _join_in_one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each node of the task's links and the smallest node that they lead to."""
    heads: dict[int, int] = {}

    def head(node: int) -> int:
        while (above := heads.setdefault(node, node)) != node:
            heads[node] = heads[above]
            node = above
        return node

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = head(a), head(b)
            heads[max(a, b)] = min(a, b)
    nodes = list(heads)
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (nodes, [head(n) for n in nodes])], ["node", "head"])


def linked_components(links: DataFrame, left: str, right: str, last_links: int = LAST_LINKS) -> DataFrame:
    """Return ``(node, component)`` for every node with a link to another; the component is its smallest node.

    Each turn moves every node to the first of its neighbours and itself in a
    random order, then on to where that one moves, and keeps the links between
    the nodes that remain. A minimum is combined before it is shuffled, and links
    meet the table of moves in plain joins, which Spark splits where one node has
    very many links. The last few links, at most ``last_links``, are joined in one
    task, which saves many short turns; with 0, only built-in functions are used.
    Links with a null end, and links of a node to itself, are ignored. Nodes are
    integers.
    """
    pairs = links.select(F.col(left).alias("l"), F.col(right).alias("r")).where("l <> r")
    pairs, moves = stored(pairs.distinct(), "links"), []
    while left_over := pairs.count():
        if left_over <= last_links:
            moves.append(stored(pairs.coalesce(1).mapInArrow(_join_in_one_task, "node long, head long"), "moves"))
            break
        turn = len(moves)
        both = pairs.unionByName(pairs.select(F.col("r").alias("l"), F.col("l").alias("r")))
        first = both.groupBy("l").agg(F.min(_order("r", turn)).alias("first"))
        first = first.select(F.col("l").alias("node"), F.least("first", _order("l", turn))["node"].alias("next"))
        moves.append(stored(first.join(first.toDF("next", "head"), "next").select("node", "head"), "moves"))
        for end in ("l", "r"):
            pairs = pairs.join(moves[-1].withColumnRenamed("node", end), end).drop(end).withColumnRenamed("head", end)
        pairs = stored(pairs.where("l <> r").select(F.least("l", "r").alias("l"), F.greatest("l", "r").alias("r")).distinct(), "links")
    if not moves:
        return pairs.select(F.col("l").alias("node"), F.col("r").alias("component"))
    labels = moves.pop()
    while moves:
        later = labels.select(F.col("node").alias("head"), F.col("head").alias("last"))
        labels = moves.pop().join(later, "head", "left").select("node", F.coalesce("last", "head").alias("head"))
    smallest = labels.groupBy("head").agg(F.min("node").alias("component"))
    return labels.join(smallest, "head").select("node", "component")
