"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Each batch of documents adds one run: a table of line keys, bucketed and sorted
by key, with the number of the batch's documents that hold each. When a level
has ``fanout`` runs they are merged into one run of the next level, so that a
corpus of any age has few runs. Counts of known lines keep growing with new
batches, so the runs are summed when common lines are asked for.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm.storage import free_name, stored
from zonelake.llm.text_groups import similar_texts
from zonelake.session import shared_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["key_a", "key_b"]


def text_lines(text: str | Column) -> Column:
    """The lines of a text, split at line feeds; a null text is one empty line."""
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without outer ASCII white space, with A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), _UPPER, _LOWER)


def row_mark(docs: DataFrame, seed: int = 0) -> Column:
    """A hash of a row's whole numbers and strings, which names the row without relying on its id."""
    return F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c, kind in docs.dtypes if kind in ("bigint", "int", "string")))


def _hashes(line: Column) -> list[Column]:
    key = line_key(line)
    return [F.xxhash64(F.lit(i), key).alias(name) for i, name in enumerate(_KEY)]


class LineRuns:
    """The runs of one corpus, stored in the shared folder and registered as bucketed tables."""

    def __init__(self, spark: SparkSession, fanout: int = 3, buckets: int | None = None):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"line_runs_{uuid.uuid4().hex[:12]}"
        self.levels: list[list[DataFrame]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame) -> DataFrame:
        table = f"{self.name}_{self.written}"
        self.written += 1
        place = f"{shared_dir(self.spark)}/zonelake/{table}"
        run = run.repartition(self.buckets, "key_a").sortWithinPartitions(*_KEY)
        run.write.bucketBy(self.buckets, "key_a").sortBy(*_KEY).option("path", place).saveAsTable(table)
        return self.spark.table(table)

    def add(self, docs: DataFrame, text: str = "text") -> None:
        """Add a batch's run: its line keys and the number of its documents that hold each."""
        keys = F.explode(F.array_distinct(F.transform(text_lines(text), line_key))).alias("line")
        lines = docs.select(keys).where("line <> ''").select(*_hashes(F.col("line")))
        self._place(lines.groupBy(*_KEY).agg(F.count("*").alias("docs")), 0)

    def add_held(self, lines: DataFrame) -> None:
        """Add a batch given as ``held_lines``: each key counts once for every different holder."""
        self._place(lines.select(*_KEY, "holder").distinct().groupBy(*_KEY).agg(F.count("*").alias("docs")), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self._write(run))
        if len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._place(_merged(merged), level + 1)

    def common(self, min_docs: int) -> DataFrame:
        """Keys that at least ``min_docs`` documents of all batches hold."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return self.spark.createDataFrame([], "key_a long, key_b long")
        return _merged(runs).where(F.col("docs") >= min_docs).select(*_KEY)


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy(*_KEY).agg(F.sum("docs").alias("docs"))


def held_lines(docs: DataFrame, holder: Column, text: str = "text") -> DataFrame:
    """The keys of the lines with visible characters of each document, beside its ``holder``."""
    keys = F.explode(F.array_distinct(F.transform(text_lines(text), line_key))).alias("line")
    return docs.select(holder.alias("holder"), keys).where("line <> ''").select("holder", *_hashes(F.col("line")))


def common_among_texts(docs: DataFrame, min_texts: int, text: str = "text") -> LineRuns:
    """Runs in which a line counts once for each group of equal or mostly equal texts.

    Otherwise a text with many copies would lose all its lines in each of them.
    Lines are counted by different texts first; only the texts that hold a line
    of ``min_texts`` of them are then grouped, and only such lines counted again.
    """
    mark = F.xxhash64(text)
    lines = stored(held_lines(docs, mark, text), "held_lines")
    first = LineRuns(docs.sparkSession)
    first.add_held(lines)
    shared = stored(lines.join(first.common(min_texts), _KEY, "left_semi"), "shared_lines")
    holders = docs.select(mark.alias("holder"), text).join(shared.select("holder").distinct(), "holder", "left_semi")
    groups = similar_texts(holders, "holder", text)
    runs = LineRuns(docs.sparkSession)
    runs.add_held(shared.join(groups, "holder", "left").select(*_KEY, F.coalesce("group", "holder").alias("holder")))
    return runs


def drop_common_lines(docs: DataFrame, runs: LineRuns, min_docs: int, text: str = "text") -> DataFrame:
    """Remove every line whose key at least ``min_docs`` documents hold; the other lines stay as they are.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; columns of these names
    are replaced. Lines without visible characters are never dropped. A null
    text counts as one empty line and becomes empty; rows that repeat count as
    documents of their own and all stay. Only line hashes meet the runs; a text
    moves once, to the positions of its dropped lines.
    """
    docs = docs.drop("n_lines", "n_dropped")
    row_a, row_b, drops = (free_name(docs, x) for x in ("row_a", "row_b", "drops"))
    # The pair names a text; the other columns spread copies of one text over the tasks.
    docs = docs.withColumns({row_a: row_mark(docs), row_b: row_mark(docs, 1)})
    lines = docs.select(row_a, row_b, F.posexplode(text_lines(text)).alias("at", "line"))
    lines = lines.select(row_a, row_b, "at", *_hashes(F.col("line")))
    found = lines.join(runs.common(min_docs), _KEY, "left_semi")
    found = found.groupBy(row_a, row_b).agg(F.sort_array(F.collect_set("at")).alias(drops))
    both = docs.join(found, [row_a, row_b], "left")
    both = both.withColumn(drops, F.coalesce(drops, F.array().cast("array<int>"))).withColumn("n_lines", F.size(text_lines(text)).cast("long"))
    starts = F.concat(F.array(F.lit(0)), F.transform(drops, lambda x: x + 1))
    ends = F.concat(F.col(drops), F.array(F.col("n_lines").cast("int")))
    # The outer transform binds the lines to a name, so that a text is split once however many lines it loses.
    kept = F.transform(
        F.array(text_lines(text)),
        lambda lines: F.flatten(F.transform(F.arrays_zip(starts, ends), lambda x: F.slice(lines, x["0"] + 1, x["1"] - x["0"]))),
    )
    same = F.when(F.size(drops) == 0, F.coalesce(text, F.lit(""))).otherwise(F.array_join(kept[0], "\n"))
    return both.withColumn("n_dropped", F.size(drops).cast("long")).withColumn(text, same).drop(row_a, row_b, drops)


def arrival_batches(docs: DataFrame, batches: int, order: str = "doc_id") -> list[DataFrame]:
    """Cut ``docs`` into up to ``batches`` runs of about equal size by ascending ``order``; every row is in one."""
    cuts = docs.approxQuantile(order, [i / batches for i in range(1, batches)], 0.01)
    edges = [None, *sorted({int(x) for x in cuts}), None]
    out = []
    for low, high in zip(edges, edges[1:], strict=False):
        own = F.lit(True) if low is None else F.col(order) >= low
        own = own if high is None else own & (F.col(order) < high)
        out.append(docs.where(own if low is not None else own | F.col(order).isNull()))
    return out
