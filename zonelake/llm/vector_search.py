"""Exact search for the largest inner products, pruned with segment statistics.

A vector is cut into 1, 2, 4, ... segments. With each segment's mean and
deviation, the Cauchy-Schwarz inequality bounds the inner product from above
(and so the distance from below). Bounds are taken coarse to fine, each only for
candidates that the one before let through; exact products are computed for the
survivors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of up to 64 components in a block, fewer of longer ones; a pair of blocks is compared at a time.
QUERY_BLOCK, ROW_BLOCK = 512, 4096
#: Cells of the grid of queries and rows for each shuffle partition; several even out how blocks fall.
CELLS_PER_TASK = 4
_SEGMENTS = (1, 2, 4, 8)
_BLOCK = "dims int, ids binary, vectors binary"
#: Sums of products stay exact in floating point below this bound, and in 64-bit integers below the next.
_EXACT_FLOAT, _EXACT_INT = 2.0**53, 2.0**63


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of a vector's segments, scaled so that the product of two rows is the bound."""
    parts = [p for p in np.array_split(vectors, segments, axis=1) if p.shape[1]]
    scales = [np.sqrt(p.shape[1]) for p in parts]
    return np.stack([s * p.mean(axis=1) for s, p in zip(scales, parts, strict=True)] + [s * p.std(axis=1) for s, p in zip(scales, parts, strict=True)], axis=1)


def search_block(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of one block for each query, as query ids, row ids and scores."""
    limit = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(queries.shape[1], 1)
    if limit >= _EXACT_INT:
        raise ValueError("inner products of these vectors exceed 64-bit integers")
    exact = float if limit < _EXACT_FLOAT else np.int64
    whole_q, whole_r = queries.astype(exact), rows.astype(exact)
    levels = [(_statistics(queries, s), _statistics(rows, s)) for s in _SEGMENTS if s <= queries.shape[1]]
    slack = 1e-9 * limit + 1e-6
    out: list[tuple[np.ndarray, np.ndarray]] = []
    bounds = levels[0][0] @ levels[0][1].T if levels else np.zeros((len(queries), len(rows)))
    for i, bound in enumerate(bounds):
        others = np.flatnonzero(row_ids != query_ids[i])
        if len(others) > k:
            # The best rows by the coarse bound give a score that the k best must reach.
            likely = others[np.argpartition(-bound[others], k - 1)[:k]]
            reached = (whole_r[likely] @ whole_q[i]).min() - slack
            others = others[bound[others] >= reached]
            for own, all_rows in levels[1:]:
                others = others[all_rows[others] @ own[i] >= reached]
        scores = whole_r[others] @ whole_q[i]
        best = np.lexsort((row_ids[others], -scores))[:k]
        out.append((row_ids[others[best]], scores[best].astype(np.int64)))
    counts = [len(x) for x, _ in out]
    join = lambda at: np.concatenate([x[at] for x in out]) if out else np.zeros(0, np.int64)
    return np.repeat(query_ids, counts), join(0), join(1)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack rows of ``id`` and ``vector`` into blocks of up to ``size`` vectors of equal length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            lengths, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
            starts = np.cumsum(lengths) - lengths
            for dims in np.unique(lengths):
                at = np.flatnonzero(lengths == dims)
                step = max(size * 64 // max(int(dims), 64), 1)
                for i in range(0, len(at), step):
                    own = at[i : i + step]
                    data = values[starts[own][:, None] + np.arange(dims)].astype(np.int64)
                    row = [pa.array([int(dims)], pa.int32()), pa.array([ids[own].tobytes()]), pa.array([data.tobytes()])]
                    yield pa.RecordBatch.from_arrays(row, ["dims", "ids", "vectors"])

    return rows.mapInArrow(pack, _BLOCK)


def paired_blocks(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """Pair every block of queries with every block of rows that have as many components.

    Shares of the queries and of the rows form a grid. Each of its cells is a
    join key of its own, so the comparisons spread over all tasks although most
    tables hold vectors of one length. Rows, which are many, are copied to fewer
    cells than queries.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_shares = max(math.isqrt(tasks) // 4, 1)
    row_shares = CELLS_PER_TASK * tasks // query_shares
    cell = ["dims", "query_share", "row_share"]

    def deal(blocks: DataFrame, own: str, shares: int, other: str, others: int) -> DataFrame:
        dealt = blocks.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(shares)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))).repartition(tasks, *cell)

    asked = deal(queries, "query_share", query_shares, "row_share", row_shares)
    asked = asked.withColumnsRenamed({"ids": "q_ids", "vectors": "q_vectors"})
    return deal(rows, "row_share", row_shares, "query_share", query_shares).join(asked, cell).select("dims", "ids", "vectors", "q_ids", "q_vectors")


def top_products(queries: DataFrame, rows: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """For each query, the ``k`` rows with the largest inner products: ``query_id, rank, vec_id, score``.

    A component x counts as floor(``scale`` * x), so scores are integers and
    ties are real: they go to the smaller key. A row is never its own query's
    result. Vectors that are null, or that hold a null or non-finite component,
    take no part, nor do rows without a key; vectors of different lengths are
    not compared. Repeated rows each count. Every block of queries meets every
    block of rows, and each meeting returns at most ``k`` rows a query.
    """

    def clean(df: DataFrame) -> DataFrame:
        whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & fine).select(F.col(key).cast("long").alias("id"), whole.alias("vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, others = (np.frombuffer(row[x], np.int64) for x in ("q_ids", "ids"))
                own, vectors = (np.frombuffer(row[x], np.int64).reshape(len(i), row["dims"]) for x, i in (("q_vectors", ids), ("vectors", others)))
                found = search_block(ids, own, others, vectors, k)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    meetings = paired_blocks(_blocks(clean(queries), QUERY_BLOCK), _blocks(clean(rows), ROW_BLOCK))
    found = meetings.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
