"""A uniform shuffle of a table into shards of exact sizes.

How many rows go from each input partition to each shard is drawn first, as one
matrix with the multivariate hypergeometric law that a uniform shuffle has.
Each partition orders its rows at random and deals them out by its row of the
matrix; after the exchange each shard orders its rows at random again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.llm.storage import free_name, stored

#: Rows of a shard that one task orders at a time.
ROWS_PER_TILE = 20_000
#: The matrix is broadcast up to this size and joined by partition beyond it.
BROADCAST_BYTES = 64 << 20


def communication_matrix(rows: dict[int, int], shards: int, seed: int) -> dict[int, list[int]]:
    """Draw, for each partition, how many of its rows go to each shard.

    Shard sizes differ by at most one. The result holds running totals, so a
    partition's row number decides its shard.
    """
    total, draw = sum(rows.values()), np.random.default_rng(seed)
    left = np.array([total // shards + (i < total % shards) for i in range(shards)], np.int64)
    out = {}
    for part, n in sorted(rows.items()):
        sent = draw.multivariate_hypergeometric(left, n, method="marginals")
        left, out[part] = left - sent, np.cumsum(sent).tolist()
    return out


def _chance(df: DataFrame, seed: int) -> Column:
    """A pseudo-random number fixed by the row's values, so that a repeated task deals alike."""
    return F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind))


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard); columns of these names are replaced.

    ``df`` must give the same partitions each time it is read, as stored tables
    and checkpoints do; a row that the drawn matrix doesn't know raises an
    error. Every row is placed, repeated rows and nulls too. An empty table
    stays empty; with fewer rows than shards, some shards stay empty.
    """
    df, spark = df.drop("shard", "slot"), df.sparkSession
    order, at, part, ends, tile = (free_name(df, x) for x in ("order", "at", "part", "ends", "tile"))
    rows = {r["part"]: r["count"] for r in df.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    total = sum(rows.values())
    matrix = spark.createDataFrame(list(communication_matrix(rows, shards, seed).items()), f"`{part}` long, `{ends}` array<long>")
    matrix = F.broadcast(matrix) if len(rows) * (shards + 2) * 8 <= BROADCAST_BYTES else matrix
    # Row numbers within a partition follow its random order; no exchange is needed for them.
    local = df.withColumn(order, _chance(df, seed)).sortWithinPartitions(order).withColumn(at, F.monotonically_increasing_id())
    local = local.withColumn(part, F.shiftrightunsigned(at, 33)).withColumn(at, F.col(at).bitwiseAND((1 << 33) - 1))
    dealt = local.join(matrix, part, "left").withColumn("shard", F.size(F.filter(ends, lambda x: x <= F.col(at))))
    known = F.when(F.col("shard").between(0, shards - 1), F.col("shard")).otherwise(F.raise_error(F.lit("the table's partitions changed between two reads")).cast("int"))
    tiles = total // shards // ROWS_PER_TILE + 1
    again = _chance(df, seed + 1)
    dealt = dealt.withColumns({"shard": known, order: again, tile: F.pmod(F.shiftright(again, 20), F.lit(tiles)).cast("int")})
    dealt = stored(dealt.drop(at, part, ends), "dealt")
    # Tiles follow each other in a shard; each is ordered at random by itself.
    sizes = dealt.groupBy("shard", tile).count()
    before = Window.partitionBy("shard").orderBy(tile).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", tile, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(ends))
    own = Window.partitionBy("shard", tile).orderBy(order)
    placed = dealt.withColumn(at, F.row_number().over(own)).join(starts, ["shard", tile])
    return placed.select(*(F.col(f"`{c}`") for c in df.columns), "shard", (F.col(ends) + F.col(at) - 1).alias("slot"))
