"""Near-duplicate documents by SetSketch registers of word shingles, verified on full sets.

A SetSketch register keeps the exponentially spaced, truncated logarithm of the
smallest of many hash values. Registers of similar sets are often equal, so
documents that agree on a band of registers become candidates. Candidates are
gathered into clusters; within these, the likelihood of the registers and both
set sizes rules out pairs that are too different, and the rest are compared on
their full shingle sets. Links then join documents into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.llm.links import linked_components
from zonelake.llm.storage import returning_memory, stored, text_rows
from zonelake.llm.text_arrays import Words, distinct_sets, mix, shingles, text_slices, words

#: Spacing of the registers' values, rate of the exponential hash values and largest register.
BASE, RATE, TOP = 1.09, 20.0, 255
#: Registers in a band, and the share of pairs at the threshold that no band may miss.
BAND_ROWS, MISSED = 6, 1e-5
#: Log-likelihood by which a pair must fall short of the threshold to be ruled out: over five standard deviations.
RULED_OUT = 14.0
#: Shingles that one task compares at a time; larger clusters are compared block by block.
BLOCK_SHINGLES = 1 << 21
#: Sets that are compared one by one rather than with all others of their task in one pass.
FEW_SETS = 16
_SLICE = 1 << 18


def bands_for(similarity: float) -> int:
    """Bands needed so that pairs at ``similarity`` are missed at most at the rate ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - similarity**BAND_ROWS))


def registers(sets: Words, count: int) -> np.ndarray:
    """SetSketch registers of each set; the registers of a union are the larger ones of its parts."""
    draw = np.random.default_rng(2021)
    factors = draw.integers(1 << 32, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(0, 1 << 63, count, np.uint64)
    full = np.flatnonzero(np.diff(sets.offsets))
    out = np.zeros((len(sets.offsets) - 1, count), np.uint8)
    if len(full):
        hashes, least = mix(sets.hashes), np.empty((count, len(full)), np.uint64)
        values = np.empty_like(hashes)
        for i in range(count):
            np.multiply(hashes, factors[i], out=values)
            values += shifts[i]
            np.minimum.reduceat(values, sets.offsets[full], out=least[i])
        smallest = -np.log1p(-(least.T.astype(float) + 1) / 2.0**64 * (1 - 1e-16)) / RATE
        out[full] = np.clip(np.floor(1 - np.log(smallest) / math.log(BASE)), 0, TOP)
    return out


def ruled_out(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the registers and set sizes make ``similarity`` or more too unlikely, for one set against others."""
    above, below = (own > others).sum(axis=1), (own < others).sum(axis=1)
    equal = len(own) - above - below
    u, v = size / (size + sizes), sizes / (size + sizes)

    def likelihood(jaccard: np.ndarray) -> np.ndarray:
        more, less = (-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / math.log(BASE) for x in (u - v * jaccard, v - u * jaccard))
        parts = ((above, more), (below, less), (equal, 1 - more - less))
        return sum(n * np.log(np.maximum(p, 1e-12)) for n, p in parts)

    limit = np.minimum(np.minimum(u, v) / np.maximum(u, v), similarity)
    at_limit = likelihood(limit)
    best = np.max([likelihood(limit * x) for x in np.linspace(0, 0.98, 12)], axis=0)
    return best - at_limit > RULED_OUT


def linked_members(keys: np.ndarray, sides: np.ndarray, sets: Words, sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the members whose sets have a Jaccard similarity of ``percent`` or more.

    Returns a spanning forest of the links, so copies do not multiply into
    pairs. Where ``sides`` differ, only members of different sides are compared.
    """
    sizes, part, links = np.diff(sets.offsets), np.arange(len(keys)), []
    codes = np.unique(sets.hashes, return_inverse=True)[1]
    marked, two_sided = np.zeros(len(sets.hashes) + 1, bool), len(np.unique(sides)) > 1

    def link(i: int, others: np.ndarray) -> None:
        """Link the member ``i`` with those of ``others`` that are similar and not yet joined with it."""
        marked[codes[sets.offsets[i] : sets.offsets[i + 1]]] = True
        if len(others) <= FEW_SETS:
            shared = np.array([np.count_nonzero(marked[codes[sets.offsets[j] : sets.offsets[j + 1]]]) for j in others], np.int64)
        else:
            shared = np.add.reduceat(marked[codes], sets.offsets[:-1], dtype=np.int64)[others]
        marked[codes[sets.offsets[i] : sets.offsets[i + 1]]] = False
        for j in others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]:
            if part[j] != part[i]:
                links.append((int(keys[i]), int(keys[j])))
                part[part == part[j]] = part[i]

    for i in range(len(keys) - 1):
        rest = np.arange(i + 1, len(keys))
        near = 100 * np.minimum(sizes[i], sizes[rest]) >= percent * np.maximum(sizes[i], sizes[rest])
        near &= part[rest] != part[i]
        if two_sided:
            near &= sides[rest] != sides[i]
        rest = rest[near]
        # One member of each joined group is tried first: a link to it settles the whole group.
        first = np.unique(part[rest], return_index=True)[1]
        if len(first) <= FEW_SETS < len(rest):
            link(i, rest[first])
            rest = rest[part[rest] != part[i]]
        if len(rest):
            rest = rest[~ruled_out(sketches[i], sizes[i], sketches[rest], sizes[rest], percent / 100)]
        if len(rest):
            link(i, rest)
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` hundredths.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key that
    links lead to, for every row. A text with fewer words than a shingle has its
    whole sequence as its one shingle. A text without words, or null, is linked
    with nothing. Copies of a set are one member, whatever their number. Rows
    without a key name no component; they get that of their copies, or null.
    Rows that share a key but not a text follow each its own text.
    """
    bands = bands_for(percent / 100)

    def sets_of(texts: pa.Array) -> Words:
        return distinct_sets(shingles(words(texts), shingle_words))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for at, texts in text_slices(batch.column(1), _SLICE):
                sets = sets_of(texts)
                values = registers(sets, bands * BAND_ROWS)
                rows = np.ascontiguousarray(values.reshape(-1, bands, BAND_ROWS)).astype(np.uint64)
                band = mix(np.arange(bands, dtype=np.uint64) + (rows << (np.arange(BAND_ROWS, dtype=np.uint64) * np.uint64(8))).sum(axis=2) * np.uint64(509))
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets.hashes), dtype=np.uint64)])
                other = np.concatenate([[np.uint64(0)], np.cumsum(mix(~sets.hashes), dtype=np.uint64)])
                marks = [(x[sets.offsets[1:]] - x[sets.offsets[:-1]]).view(np.int64) for x in (total, other)]
                lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * bands, band.view(np.int64).ravel())
                columns = [batch.column(0).slice(at, len(texts)), pa.array(np.diff(sets.offsets)), *map(pa.array, marks), lists]
                out.append(pa.RecordBatch.from_arrays(columns, ["key", "n_shingles", "set_a", "set_b", "bands"]))
            yield from out

    rows = text_rows(docs, key, text)
    sketched = stored(rows.mapInArrow(returning_memory(sketch), "key long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    named = sketched.where("n_shingles > 0 and key is not null")
    classes = named.groupBy(*same_set).agg(F.min(F.struct("key", "bands")).alias("first"), F.count("*").alias("copies"))
    classes = stored(classes.select(*same_set, "copies", "first.key", "first.bands"), "classes")

    # Members of a band's bucket are tied to its smallest key: a link each, not a pair each.
    buckets = classes.select(F.explode("bands").alias("band"), "key")
    heads = buckets.groupBy("band").agg(F.min("key").alias("head"), F.count("*").alias("n")).where("n > 1")
    ties = buckets.join(heads, "band").where("key <> head").select("key", "head")
    clusters = linked_components(ties, "key", "head")

    # Large clusters are cut into blocks, and each pair of blocks is compared by itself.
    members = clusters.withColumnRenamed("node", "key").join(classes.select("key", "n_shingles"), "key")
    weights = members.groupBy("component").agg((F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("last"))
    blocks = members.select("key", "component").distinct().join(weights, "component")
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("key"), F.col("last") + 1).cast("int"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(4), _SLICE):
                sets = sets_of(texts)
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(sets.offsets * 8), pa.py_buffer(sets.hashes)])
                sketches = pa.array([x.tobytes() for x in registers(sets, bands * BAND_ROWS)], pa.binary())
                own = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns[:4], data.cast(pa.binary()), sketches], ["key", "component", "last", "block", "shingles", "registers"])

    texts = blocks.join(rows, "key").select("key", "component", "last", "block", "text")
    sets = texts.mapInArrow(returning_memory(full_sets), "key long, component long, last int, block int, shingles binary, registers binary")
    other = F.explode(F.sequence(F.lit(0), "last")).alias("other")
    meetings = sets.select("key", "component", "block", "shingles", "registers", other)
    meetings = meetings.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    together = ["component", "low", "high"]
    meetings = meetings.select(*together, "key", "block", "shingles", "registers").where("shingles <> x''")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []

        def links() -> pa.RecordBatch:
            sets = [np.frombuffer(x[2], np.uint64) for x in held]
            found = Words(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])]))
            sketches = np.stack([np.frombuffer(x[3], np.uint8) for x in held])
            pairs = linked_members(np.array([x[0] for x in held]), np.array([x[1] for x in held]), found, sketches, percent)
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["l", "r"])

        for batch in batches:
            names = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            for name, row in zip(names, zip(*(batch.column(i).to_pylist() for i in range(3, 7)), strict=True), strict=True):
                if name != group and held:
                    yield links()
                    held = []
                group = name
                held.append(row)
        if held:
            yield links()

    links = meetings.repartition(*together).sortWithinPartitions(*together).mapInArrow(returning_memory(verify), "l long, r long")
    components = linked_components(links, "l", "r").withColumnRenamed("node", "key")

    # Only sets with copies or links need another component than their own key.
    found = classes.join(components, "key", "left").where("copies > 1 or component is not null")
    found = found.select(*same_set, F.coalesce("component", "key").alias("component_id"))
    result = sketched.drop("bands").join(found, same_set, "left")
    return result.select("key", "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
