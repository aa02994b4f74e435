"""Packing of tokenised documents into sequences of one length, by column generation.

Documents are cut into full sequences and one rest each. The rests' lengths form
a histogram of classes. A linear program chooses how often to use each pattern
(a set of classes that fits into a sequence) so that few sequences hold all
rests; its columns come from a knapsack dynamic program priced with the dual
values. The rounded plan gives every rest, by its rank in its class, a sequence.
Only the histogram reaches the driver, whatever the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.llm.encoding import encoder
from zonelake.llm.storage import returning_memory, stored, text_rows
from zonelake.llm.text_arrays import text_slices

#: Classes of lengths in a sequence; a piece takes the room of its class's longest length.
CLASSES = 128
#: Pieces of one length that one task ranks at a time.
ROWS_PER_GROUP = 200_000


def _knapsack(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits into ``room``."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = sizes <= r
        total = np.where(fits, values + best[np.maximum(r - sizes, 0)], -1.0)
        at = int(total.argmax())
        best[r], last[r] = (total[at], at) if total[at] > best[r - 1] + 1e-12 else (best[r - 1], -1)
    counts, r = np.zeros(len(sizes)), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            counts[last[r]] += 1
            r -= sizes[last[r]]
    return float(best[room]), counts


def cutting_patterns(demand: dict[int, int], room: int = CLASSES) -> list[tuple[int, dict[int, int]]]:
    """Patterns that hold exactly ``demand`` pieces of each size, with the number of sequences of each.

    Solves the linear relaxation by column generation, rounds it down and packs
    what is left over, less than one sequence a pattern, longest piece first.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), int)
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes], float)
    columns = np.diag((room // sizes).astype(float))
    uses = wanted / np.diag(columns)
    for _ in range(50 * len(sizes) + 200):
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        value, new = _knapsack(prices, sizes, room)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(columns, new)
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        columns[:, out] = new
        uses = np.maximum(np.linalg.solve(columns, wanted), 0)
    left, plan = wanted.astype(int), Counter()
    for column, n in zip(columns.T.astype(int), uses, strict=True):
        times = min([int(n + 1e-9), *(left[column > 0] // column[column > 0]).tolist()])
        if times > 0:
            plan[tuple(column)] += times
            left = left - times * column
    while left.any():
        column, free = np.zeros(len(sizes), int), room
        for i in range(len(sizes) - 1, -1, -1):
            column[i] = min(left[i], free // sizes[i])
            free -= column[i] * sizes[i]
        times = int((left[column > 0] // column[column > 0]).min())
        plan[tuple(column)] += times
        left = left - times * column
    return [(n, {int(s): int(c) for s, c in zip(sizes, column, strict=True) if c}) for column, n in plan.items()]


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, room: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, add ``end_id`` and cut the ids into pieces of up to ``room``; stored in the shared folder.

    Returns ``key``, ``start``, ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit). A null text counts as empty, so every row
    has at least one piece.
    """
    names = ["key", "start", "length", "doc_tokens", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = np.uint32(end_id).tobytes()
        for batch in batches:
            for at, texts in text_slices(batch.column(1), 4 << 20):
                out: list[list] = [[] for _ in names]
                for k, found in zip(batch.column(0).slice(at, len(texts)).to_pylist(), encoder(tokenizer_file).encode(texts), strict=True):
                    found += tail
                    for start in range(0, len(found), 4 * room):
                        piece = found[start : start + 4 * room]
                        for column, value in zip(out, (k, start // 4, len(piece) // 4, len(found) // 4, piece), strict=True):
                            column.append(value)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out, kinds, strict=True)], names)

    rows = text_rows(docs, key, text)
    return stored(rows.mapInArrow(returning_memory(encode), "key long, start long, length long, doc_tokens long, ids binary"), "pieces")


def pack_pieces(pieces: DataFrame, room: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``room``; other columns stay.

    ``pieces`` should be a stored table, as it is read twice. Pieces in a
    sequence follow each other without gaps and never exceed ``room``. Equal
    rows are placed each by itself; an empty table stays empty.
    """
    spark, width = pieces.sparkSession, -(-room // CLASSES)
    if room % width:
        raise ValueError(f"room must be at most {CLASSES} or a multiple of it")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    demand: Counter = Counter()
    for length, n in lengths.items():
        demand[-(-length // width)] += n
    slots, sequence, taken = [], 0, Counter()
    for times, column in cutting_patterns(dict(demand), room // width):
        for size, each in column.items():
            slots.append((size, taken[size], taken[size] + times * each, each, sequence))
            taken[size] += times * each
        sequence += times
    slots = spark.createDataFrame(slots, "size int, first long, past long, each long, sequence long")
    # Ranks run over groups of one length and salt, longest first; a frequent length is spread over several groups.
    salts = max(lengths.values(), default=0) // ROWS_PER_GROUP + 1
    names = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*names).alias("piece"), "length").withColumn("order", F.xxhash64("piece"))
    rows = rows.withColumns({"size": F.ceil(F.col("length") / width).cast("int"), "salt": F.pmod("order", F.lit(salts)).cast("int")})
    rows = stored(rows, "ranked")
    before = Window.partitionBy("size").orderBy(F.desc("length"), "salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("size", "length", "salt").count()
    groups = groups.select("size", "length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    own = Window.partitionBy("size", "length", "salt").orderBy("order")
    ranked = rows.withColumn("place", F.row_number().over(own) - 1).join(groups, ["size", "length", "salt"])
    ranked = ranked.withColumn("rank", F.col("ahead") + F.col("place"))
    # At most one row for each class and pattern: a size that depends on CLASSES alone.
    placed = ranked.join(F.broadcast(slots), "size").where("rank >= first and rank < past")
    placed = placed.withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("piece.*", "sequence_id", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))
