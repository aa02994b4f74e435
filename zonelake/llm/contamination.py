"""Training passages that copy or paraphrase benchmark items.

Runs of a few words that are rare among the items serve as seeds. Passages
around a seed are joined to the items that hold it and scored by Smith-Waterman
alignment of their words, which tolerates changed, added and missing words.
Items too short for a seed are found by their whole word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.llm.storage import returning_memory, stored, text_rows
from zonelake.llm.text_arrays import Words, shingles, text_slices, words

SEED_WORDS = 4
#: A seed is rare if at most this many items hold it; an item without one uses its rarest.
RARE_ITEMS = 3
#: Size of the filter that a scan carries: 2 MB, whatever the number of seeds. More seeds only let more passages through.
FILTER_BITS = 24
MATCH, MISMATCH, GAP = 1.0, -0.5, 0.5
_CELLS = 1 << 18


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each passage with its item, and the passage's word after its end."""
    scores, ends = np.zeros(len(items)), np.zeros(len(items), np.int64)
    order, at = np.argsort([len(x) * 100_000 + len(y) for x, y in zip(passages, items, strict=True)], kind="stable"), 0
    while at < len(order):
        own = order[at : at + max(_CELLS // max(len(items[order[at]]), 1), 1)]
        width = max(len(items[i]) for i in own)
        own = own[: max(_CELLS // max(width, 1), 1)]
        at += len(own)
        height = max(len(passages[i]) for i in own)
        # Padding differs on both sides, so that it never matches.
        left, right = np.zeros((len(own), height), np.uint64), np.ones((len(own), width), np.uint64)
        for row, i in enumerate(own):
            left[row, : len(passages[i])], right[row, : len(items[i])] = passages[i], items[i]
        slope, last = GAP * np.arange(width), np.zeros((len(own), width + 1))
        best, end = np.zeros(len(own)), np.zeros(len(own), np.int64)
        for j in range(height):
            fit = last[:, :-1] + np.where(right == left[:, j : j + 1], MATCH, MISMATCH)
            fit = np.maximum(np.maximum(fit, last[:, 1:] - GAP), 0)
            last[:, 1:] = np.maximum.accumulate(fit + slope, axis=1) - slope
            top = last.max(axis=1)
            end = np.where(top > best, j + 1, end)
            best = np.maximum(best, top)
        scores[own], ends[own] = best, end
    return scores, ends


def contaminated_passages(docs: DataFrame, items: DataFrame, least: float = 0.5, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Find documents that hold a benchmark item or an edited copy: ``key, item_id, score, end_word``.

    ``score`` is the alignment's score as a share of an unchanged copy's; pairs
    below ``least`` are left out, so a clean document has no row. ``end_word``
    counts the document's words up to the end of the copy. Case and punctuation
    don't count. Each character of a script written without spaces is a word.
    Items with fewer than ``SEED_WORDS`` words match only unchanged, wherever
    their words stand in a row. Texts without words, null texts and null keys
    are ignored. Repeated rows of either table give one row for each pair of keys.
    """
    spark = docs.sparkSession

    def seeds_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1), 1 << 20):
                found = words(texts, alphanumeric=True, characters=True)
                seeds, short = shingles(found, SEED_WORDS), [shingles(found, n) for n in range(1, SEED_WORDS)]
                for i, item in enumerate(batch.column(0).slice(at, len(texts)).to_pylist()):
                    own = found.hashes[found.offsets[i] : found.offsets[i + 1]]
                    if len(own):
                        runs = seeds if len(own) >= SEED_WORDS else short[len(own) - 1]
                        marks = np.unique(runs.hashes[runs.offsets[i] : runs.offsets[i + 1]]).view(np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array([item]), pa.array([own.tobytes()]), pa.array([len(own)]), pa.array([marks])], ["item", "item_words", "n", "seeds"])

    tests = items.select(F.col(item_key).cast("long").alias("item"), F.col(item_text).cast("string").alias("text")).where("item is not null and text is not null")
    tests = stored(tests.distinct().mapInArrow(seeds_of, "item long, item_words binary, n long, seeds array<long>"), "items")
    reach = tests.agg(F.max("n")).first()[0] or 0
    sizes = [r["n"] for r in tests.where(F.col("n") < SEED_WORDS).select("n").distinct().collect()]
    held = tests.select("item", F.explode("seeds").alias("seed"))
    counts = held.groupBy("seed").agg(F.count_distinct("item").alias("n_items"))
    rarest = F.min("n_items").over(Window.partitionBy("item"))
    seeds = held.join(counts, "seed").withColumn("least", rarest).where(F.col("n_items") <= F.greatest(F.lit(RARE_ITEMS), "least"))
    seeds = stored(seeds.select("item", "seed").distinct(), "seeds")
    place = F.shiftrightunsigned("seed", 64 - FILTER_BITS) + 1
    parts = seeds.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part in parts.collect():
        bits[(part["part"] - 1) * 4096 : part["part"] * 4096] = np.frombuffer(part["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(bits)

    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
    names = ["key", "begin", "passage", "seeds"]

    def marked(runs: Words, marks: np.ndarray) -> np.ndarray:
        place = (runs.hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return np.flatnonzero((marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1)

    def short_runs(found: Words, keys: pa.Array, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The last place of each run that may be a short item: no passage, and the word after the run as ``begin``."""
        for size in sizes:
            runs = shingles(found, size)
            hits = marked(runs, marks)[::-1]
            if not len(hits):
                continue
            rows = np.searchsorted(runs.offsets, hits, "right") - 1
            last = np.unique(np.stack([rows.astype(np.uint64), runs.hashes[hits]]), axis=1, return_index=True)[1]
            hits, rows = hits[last], rows[last]
            seeds = pa.ListArray.from_arrays(np.arange(len(hits) + 1, dtype=np.int32), runs.hashes[hits].view(np.int64))
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(rows)), pa.array(hits - runs.offsets[rows] + size), pa.nulls(len(hits), pa.binary()), seeds], names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in batches:
            for at, texts in text_slices(batch.column(1), 1 << 20):
                found = words(texts, alphanumeric=True, characters=True)
                yield from short_runs(found, batch.column(0).slice(at, len(texts)), marks)
                runs = shingles(found, SEED_WORDS)
                hits = marked(runs, marks)
                if not len(hits):
                    continue
                rows = np.searchsorted(runs.offsets, hits, "right") - 1
                first = hits - runs.offsets[rows]
                # Seeds closer than an item's reach share a passage.
                cut = np.flatnonzero((np.diff(rows) != 0) | (np.diff(first) > 2 * reach)) + 1
                keys, out = batch.column(0).slice(at, len(texts)), [[], [], [], []]
                for own in np.split(np.arange(len(hits)), cut):
                    begin, end = found.offsets[rows[own[0]]], found.offsets[rows[own[0]] + 1]
                    low = max(begin, begin + first[own[0]] - 2 * reach)
                    high = min(end, begin + first[own[-1]] + SEED_WORDS + 2 * reach)
                    values = (keys[int(rows[own[0]])].as_py(), int(low - begin), found.hashes[low:high].tobytes(), np.unique(runs.hashes[hits[own]]).view(np.int64))
                    for column, value in zip(out, values, strict=True):
                        column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out, kinds, strict=True)], names)

    rows = text_rows(docs, key, text).where("key is not null and text is not null")
    found = stored(rows.mapInArrow(returning_memory(scan), "key long, begin long, passage binary, seeds array<long>"), "passages")
    passages = found.where("passage is not null")
    met = passages.select("key", "begin", F.explode("seeds").alias("seed")).join(seeds, "seed").select("key", "begin", "item").distinct()
    pairs = met.join(passages.drop("seeds").distinct(), ["key", "begin"]).join(tests.select("item", "item_words").distinct(), "item")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, tested = ([np.frombuffer(x, np.uint64) for x in batch.column(i).to_pylist()] for i in (3, 4))
            scores, ends = align(texts, tested)
            share = scores / np.array([max(len(x), 1) for x in tested]) / MATCH
            columns = [batch.column(0), batch.column(1), pa.array(share), pa.array(ends + batch.column(2).to_numpy())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "item", "score", "end_word"])

    aligned = pairs.select("key", "item", "begin", "passage", "item_words").mapInArrow(score, "key long, item long, score double, end_word long")
    if sizes:
        whole = seeds.join(tests.where(F.col("n") < SEED_WORDS).select("item").distinct(), "item", "left_semi")
        exact = found.where("passage is null").select("key", "begin", F.col("seeds")[0].alias("seed")).join(whole, "seed")
        aligned = aligned.unionByName(exact.select("key", "item", F.lit(1.0).alias("score"), F.col("begin").alias("end_word")))
    best = aligned.where(F.col("score") >= least).groupBy("key", "item").agg(F.max(F.struct("score", "end_word")).alias("best"))
    return best.select("key", F.col("item").alias("item_id"), "best.score", "best.end_word")
