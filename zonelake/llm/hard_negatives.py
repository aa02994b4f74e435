"""Hard negatives: rows of another label that score almost as high against an anchor as its positives.

Rows are packed into boxes by sort-tile-recursive packing, and boxes into larger
ones. A box's smallest and largest coordinates bound every inner product with its
rows from both sides, and its labels tell whether it can hold a wanted one. A
block of anchors meets one tree of boxes after the other. It takes the most
promising boxes first and passes over those that lie outside the wanted scores or
strictly below the worst result kept, whichever tree that came from.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.llm.storage import few_blocks, returning_memory, small_batches, stored

#: Rows in the smallest boxes, boxes in a larger one, rows in a tree, and anchors in a block.
LEAF_ROWS, FANOUT, TREE_ROWS, ANCHOR_BLOCK = 64, 8, 4096, 2048
#: Blocks of anchors that a task holds on average while trees stream past.
HELD_BLOCKS = 32
#: Coordinates by which packing sorts, one after the other.
SORTED_COORDINATES = 3
#: Sums of products stay exact in single and in double precision below these bounds.
_EXACT_SINGLE, _EXACT = 2.0**24, 2.0**53
_PACKED = "dims int, ids binary, labels binary, vectors binary, wanted binary"


def packing_order(vectors: np.ndarray) -> np.ndarray:
    """Order in which each run of ``LEAF_ROWS`` rows lies close together: sorted into slabs by one coordinate, these by the next."""
    spread = np.argsort(-vectors.var(axis=0), kind="stable")[:SORTED_COORDINATES]

    def tile(rows: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        if not len(coordinates) or len(rows) <= LEAF_ROWS:
            return rows
        rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
        leaves = -(-len(rows) // LEAF_ROWS)
        slabs = int(np.ceil(leaves ** (1 / len(coordinates))))
        size = -(-leaves // slabs) * LEAF_ROWS
        return np.concatenate([tile(rows[i : i + size], coordinates[1:]) for i in range(0, len(rows), size)])

    return tile(np.arange(len(vectors)), spread)


def _by_label(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Packing order with the rows of each label together, so that most boxes hold one label."""
    order = packing_order(vectors)
    return order[np.argsort(labels[order], kind="stable")]


class BoxTree:
    """Boxes over packed rows; level 0 has the smallest boxes, the last level one box."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        low, high, step = vectors, vectors, LEAF_ROWS
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while not self.levels or len(low) > 1:
            starts = np.arange(0, len(low), step)
            low, high, step = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), FANOUT
            self.levels.append((low, high))
        starts = np.arange(0, len(labels), LEAF_ROWS)
        self.first_labels, self.last_labels = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)

    def intervals(self, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level, the least and greatest possible inner product of each query with each box."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]

    def best(self, own: int, label: int, query: np.ndarray, intervals: list, same: bool, low: float, high: float, k: int) -> list[tuple[float, int]]:
        """The ``k`` best rows with scores from ``low`` to ``high``, of the same or of another label, as (-score, id)."""
        asked = Anchors(*(np.array([x]) for x in (own, label, query, 0, low, high)), same, k)
        asked.search(self, query[None], [(least[None], most[None]) for least, most in intervals])
        return [(-score, row) for _, row, score in zip(*(x.tolist() for x in asked.results()), strict=True)]


class Anchors:
    """A block of anchors with windows of wanted scores and the ``k`` best rows that trees had for each window so far.

    ``of`` has the anchor of each window, in ascending order; every anchor has one or more.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, of: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int):
        self.ids, self.labels, self.vectors, self.same, self.k = ids, labels, vectors, same, k
        self.first, self.windows = np.searchsorted(of, np.arange(len(ids))), np.bincount(of, minlength=len(ids))
        self.low, self.high = np.where(low <= high, low, np.inf), high
        self.scores, self.rows = np.full((len(of), k), -np.inf), np.zeros((len(of), k), np.int64)

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Look for better rows among packed ones with vectors as long as the anchors'."""
        limit = float(np.abs(self.vectors).max()) * float(np.abs(vectors).max()) * vectors.shape[1]
        if limit >= _EXACT:
            raise ValueError("inner products of these vectors are too large to be exact")
        kind = np.float32 if limit < _EXACT_SINGLE else np.float64
        tree, queries = BoxTree(ids, labels, vectors.astype(kind, copy=False)), self.vectors.astype(kind, copy=False)
        self.search(tree, queries, tree.intervals(queries))

    def search(self, tree: BoxTree, queries: np.ndarray, intervals: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Go down the tree with all anchors at once, then through its open leaves, the most promising first."""
        kind, reached = queries.dtype, self._reached()
        least_wanted = np.minimum.reduceat(reached, self.first).astype(kind)
        most_wanted = np.maximum.reduceat(self.high, self.first).astype(kind)
        opened = np.ones((len(queries), 1), bool)
        for least, most in reversed(intervals):
            opened = np.repeat(opened, FANOUT, axis=1)[:, : least.shape[1]] & (most >= least_wanted[:, None]) & (least <= most_wanted[:, None])
            if not opened.any():
                return
        own = self.labels[:, None]
        if self.same:
            opened &= (tree.first_labels <= own) & (own <= tree.last_labels)
        else:
            opened &= (tree.first_labels != own) | (own != tree.last_labels)
        for leaf in np.argsort(-most.max(axis=0), kind="stable"):
            at = np.flatnonzero(opened[:, leaf] & (most[:, leaf] >= least_wanted))
            if not len(at):
                continue
            rows = slice(leaf * LEAF_ROWS, (leaf + 1) * LEAF_ROWS)
            scores = queries[at] @ tree.vectors[rows].T
            asked, met = np.nonzero((scores >= least_wanted[at, None]) & (scores <= most_wanted[at, None]))
            scores, asked, labels, ids = scores[asked, met], at[asked], tree.labels[rows][met], tree.ids[rows][met]
            fits = ((labels == self.labels[asked]) == self.same) & (ids != self.ids[asked])
            scores, asked, ids = scores[fits], asked[fits], ids[fits]
            # Each row found is held against every window of its anchor.
            windows = self.windows[asked]
            window = _ranges(self.first[asked], windows)
            scores, ids = np.repeat(scores, windows).astype(float), np.repeat(ids, windows)
            fits = (scores >= reached[window]) & (scores <= self.high[window])
            if fits.any():
                self._keep(window[fits], scores[fits], ids[fits])
                reached = self._reached()
                least_wanted = np.minimum.reduceat(reached, self.first).astype(kind)

    def _reached(self) -> np.ndarray:
        """The least score that can still be a result of each window."""
        return np.maximum(self.low, self.scores[:, -1])

    def _keep(self, window: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge rows found into the best of their windows; equal scores are ranked by id."""
        changed, place = np.unique(window, return_inverse=True)
        place = np.concatenate([place, np.repeat(np.arange(len(changed)), self.k)])
        scores, ids = np.concatenate([scores, self.scores[changed].ravel()]), np.concatenate([ids, self.rows[changed].ravel()])
        order = np.lexsort((ids, -scores, place))
        best = order[np.searchsorted(place[order], np.arange(len(changed)))[:, None] + np.arange(self.k)]
        self.scores[changed], self.rows[changed] = scores[best], ids[best]

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, row and score of every row kept, the best of each window first."""
        window, rank = np.nonzero(self.scores > -np.inf)
        return window, self.rows[window, rank], self.scores[window, rank]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _packed(rows: DataFrame, size: int, order: Callable[[np.ndarray, np.ndarray], np.ndarray], name: str) -> DataFrame:
    """Pack rows of ``id, label, vector, wanted`` into stored blocks of up to ``size`` vectors of equal length.

    ``wanted`` lists an anchor's positives, each as its id and its score. A
    block has them as rows of the anchor's place in it, id and score.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
            (lengths, values), (n_wanted, wanted) = ((np.diff(c.offsets.to_numpy()), c.flatten().to_numpy()) for c in batch.columns[2:])
            starts, firsts = np.cumsum(lengths) - lengths, np.cumsum(n_wanted) - n_wanted
            for dims in np.unique(lengths[lengths > 0]):
                at = np.flatnonzero(lengths == dims)
                data = values[starts[at][:, None] + np.arange(dims)]
                places = order(data, labels[at])
                data = data.astype(np.float32 if np.abs(data).max() < _EXACT_SINGLE else np.float64)
                for i in range(0, len(at), size):
                    own = places[i : i + size]
                    rows = at[own]
                    pairs = wanted[_ranges(firsts[rows], n_wanted[rows])].reshape(-1, 2)
                    pairs = np.column_stack([np.repeat(np.arange(len(rows)), n_wanted[rows] // 2), pairs])
                    columns = [pa.array([x.tobytes()], pa.binary()) for x in (ids[rows], labels[rows], data[own], pairs)]
                    yield pa.RecordBatch.from_arrays([pa.array([int(dims)], pa.int32()), *columns], [x.split()[0] for x in _PACKED.split(", ")])

    with small_batches(rows.sparkSession):
        return stored(rows.select("id", "label", "vector", "wanted").mapInArrow(returning_memory(pack), _PACKED), name)


def _search(trees: DataFrame, asked: DataFrame, k: int, window: tuple[int, int] | None = None) -> DataFrame:
    """The ``k`` best rows for each anchor: ``anchor_id, of, of_score, rank, id, score``.

    Without a ``window`` these are rows of the anchor's label. With one, they are
    rows of other labels for each positive that the anchor lists (``of``), with
    scores within these hundredths of the positive's.
    """
    names = ["anchor_id", "of", "of_score", "id", "score"]

    def results(held: list) -> Iterator[pa.RecordBatch]:
        for anchors, wanted in held:
            found, rows, scores = anchors.results()
            columns = (anchors.ids[wanted[found, 0]], wanted[found, 1], wanted[found, 2], rows, scores.astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["cell"] != cell:
                    yield from results(held)
                    cell, held = row["cell"], []
                ids, labels, wanted = (np.frombuffer(row[x], np.int64) for x in ("ids", "labels", "wanted"))
                kind = np.float32 if len(row["vectors"]) == 4 * len(ids) * row["dims"] else np.float64
                vectors, wanted = np.frombuffer(row["vectors"], kind).reshape(len(ids), -1), wanted.reshape(-1, 3)
                if row["tree"]:
                    for anchors, _ in held:
                        if anchors.vectors.shape[1] == row["dims"]:
                            anchors.meet(ids, labels, vectors)
                    continue
                low, high = np.full(len(wanted), -np.inf), np.full(len(wanted), np.inf)
                if window:
                    low, high = -(-window[0] * wanted[:, 2] // 100).astype(float), (window[1] * wanted[:, 2] // 100).astype(float)
                held.append((Anchors(ids, labels, vectors, wanted[:, 0], low, high, window is None, k), wanted))
        yield from results(held)

    # Shares of the anchors and of the trees form a grid. In each cell the anchors are held while the trees stream past.
    # Trees, which are many, are copied to fewer cells than anchors.
    parts = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _packed(asked, ANCHOR_BLOCK, lambda data, labels: np.arange(len(data)), "anchors")
    anchor_shares = max(math.isqrt(parts) // 4, blocks.count() // HELD_BLOCKS + 1)
    tree_shares = -(-parts // anchor_shares)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    share = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n))
    dealt = trees.select("*", share(tree_shares).alias("column"), every(anchor_shares).alias("row"), F.lit(True).alias("tree"))
    dealt = dealt.unionByName(blocks.select("*", every(tree_shares).alias("column"), share(anchor_shares).alias("row"), F.lit(False).alias("tree")))
    sent = dealt.withColumn("cell", (F.col("row") * tree_shares + F.col("column")).cast("int")).drop("row", "column")
    found = sent.repartitionById(parts, "cell").sortWithinPartitions("cell", "tree").mapInArrow(returning_memory(search), ", ".join(f"{x} long" for x in names))
    best = Window.partitionBy("anchor_id", "of", "of_score").orderBy(F.desc("score"), "id")
    with few_blocks(trees.sparkSession):
        return stored(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "found")


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
    key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score a little less.

    A component x counts as floor(``scale`` * x), and a row's score is its inner
    product with the anchor. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores. For each, up to ``negatives`` rows
    of other labels are returned whose scores are ``least`` to ``most`` hundredths
    of the positive's: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``. Equal scores are ranked by key. Rows without
    a key or label, and vectors that are null or empty or hold a null or
    non-finite component, take no part. Vectors of different lengths are not
    compared. Keys should be unique; of repeated rows, each can be a result, and
    an anchor's own key never is. Anchors without positives or without rows in
    the window give nothing, and so does an empty table.
    """

    def clean(df: DataFrame) -> DataFrame:
        whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        named = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & fine)
        return named.select(F.col(key).cast("long").alias("id"), F.xxhash64(F.col(label).cast("string")).alias("label"), whole.alias("vector"))

    # Ids part rows with equal coordinates, so a frequent vector fills several partitions.
    parts, nothing = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.array().cast("array<long>")
    near = clean(rows).withColumns({"first": F.get("vector", F.lit(0)), "wanted": nothing}).repartitionByRange(parts, "first", "id")
    trees, asked = _packed(near, TREE_ROWS, _by_label, "trees"), stored(clean(anchors).distinct(), "asked")
    found = _search(trees, asked.withColumn("wanted", F.array(F.lit(0), F.lit(0)).cast("array<long>")), positives)
    found = found.select(F.col("anchor_id").alias("id"), F.array("id", "score").alias("positive")).distinct()
    found = found.groupBy("id").agg(F.flatten(F.collect_list("positive")).alias("wanted"))
    # Stored vectors take far less room than in memory, so their size must not lead to a broadcast.
    result = _search(trees, asked.hint("merge").join(found, "id"), negatives, (least, most))
    return result.select(
        "anchor_id", F.col("of").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("of_score").alias("positive_score"), F.col("score").alias("negative_score")
    )
