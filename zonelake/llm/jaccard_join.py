"""Documents linked by the Jaccard similarity of their word n-grams, found exactly by pigeonhole.

Sets of similar size are compared in one size band. A band cuts the universe of
n-grams into segments by hash. Two sets that differ in at most d n-grams differ
in at most d segments, so all their other segments are equal. Each set therefore
indexes only as many of its segments as its largest allowed difference, and one
more: the cheapest ones, those whose n-grams are rarest in the corpus. Both sides
rank equal segments alike, so similar sets still meet in one of them. In the
bands of very small sets, which allow one difference, the whole set and the sets
with one n-gram left out are cheaper.

Sets that meet are first compared by their parity marks, which hold about a bit
for each n-gram. Marks that differ in more bits than similar sets have
differences rule a pair out for certain. Only the texts of the other pairs are
moved, and their sets are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.llm.links import linked_components
from zonelake.llm.storage import returning_memory, small_batches, stored
from zonelake.llm.text_arrays import Words, distinct_sets, mix, shingles, text_slices, words

#: Counters of the n-grams' frequencies: an n-gram's low bits choose its counter. Their number doesn't grow with the corpus.
COUNTERS = 1 << 16
#: Texts compared with one other text in a task; a text that meets more is sent to several tasks.
TEXTS_PER_TASK = 500
#: Sets with one signature whose pairs are listed one by one; larger groups are compared inside tasks, block by block.
PAIRED_SETS = 30
#: N-grams of the sets in a block.
BLOCK_SHINGLES = 1 << 19
#: N-grams of the sets whose parity marks are compared in one block, and what a set counts besides its n-grams.
BLOCK_MARKS, SET_WEIGHT = 1 << 22, 256
#: Bits of the filter that picks the texts to move. Their number doesn't grow with the corpus; a full filter lets all texts pass.
FILTER_BITS = 1 << 23
#: Low bits of a signature that hold its band.
BAND_BITS = 7
_SLICE = 1 << 20


def largest_difference(sizes: np.ndarray | int, others: np.ndarray | int, percent: int) -> np.ndarray | int:
    """N-grams that only one of two sets may hold if their similarity is ``percent`` hundredths or more."""
    return (100 - percent) * (sizes + others) // (100 + percent)


def size_bands(largest: int, percent: int) -> Iterator[tuple[int, int]]:
    """Bands of set sizes up to ``largest``, each as wide as two similar sets may differ in size."""
    low = 1
    while low <= largest:
        high = low * 100 // percent
        yield low, high
        low = high + 1


def spare_segments(most: int) -> int:
    """Segments that a set indexes beyond the fewest needed, in a band that allows up to ``most`` differences."""
    return (most + 1) // 4 if most > 1 else 0


def signatures(sets: Words, rarity: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of each set, as set numbers and 64-bit signatures.

    Two different sets with a similarity of ``percent`` or more share more
    signatures of one band than that band has spare segments. ``rarity`` has a level for each counter of n-grams, from 0 to 255.
    """
    sizes, rows, found = np.diff(sets.offsets), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    content = mix(sets.hashes + np.uint64(1))
    levels = rarity[sets.hashes & np.uint64(COUNTERS - 1)].astype(np.int64)
    for band, (low, high) in enumerate(size_bands(int(sizes.max(initial=0)), percent)):
        # A band holds the pairs whose smaller set lies in it.
        widest = high * 100 // percent
        at = np.flatnonzero((sizes >= low) & (sizes <= widest))
        most = largest_difference(high, widest, percent)
        if not len(at) or not most:
            continue
        own, mark = sizes[at], np.uint64(band << 32)
        band_of = lambda x: (x & ~np.uint64((1 << BAND_BITS) - 1)) | np.uint64(band % (1 << BAND_BITS))
        tokens = np.arange(own.sum()) + np.repeat(sets.offsets[at] - np.cumsum(own) + own, own)
        if most == 1:
            whole = np.add.reduceat(content[tokens], np.cumsum(own) - own)
            rows += [at, np.repeat(at, own)]
            found += [band_of(mix(whole + mark)), band_of(mix(np.repeat(whole, own) - content[tokens] + mark))]
            continue
        differences = largest_difference(own, np.where(own <= high, own * 100 // percent, high), percent)
        segments = 2 * (most + 1) + 4
        place = ((sets.hashes[tokens] >> np.uint64(12)) * np.uint64(segments) >> np.uint64(40)).astype(np.int64)
        place += np.repeat(np.arange(len(at)) * segments, own)
        held, sums, rarest = np.bincount(place, minlength=len(at) * segments), *(np.zeros(len(at) * segments, t) for t in (np.uint64, np.int64))
        np.add.at(sums, place, content[tokens])
        np.maximum.at(rarest, place, levels[tokens])
        # Sorting puts the cheapest segments last; empty ones come first.
        rank = np.where(held > 0, 1 + rarest * 16 + np.minimum(held, 15), 0).astype(np.uint64)
        marks = mix(np.arange(segments, dtype=np.uint64) + mark)
        sums = mix(sums + np.tile(marks, len(at))).reshape(len(at), segments)
        order = np.argsort((rank.reshape(sums.shape) << np.uint64(48)) | (sums >> np.uint64(16)), axis=1)
        kept = differences + 1 + spare_segments(most)
        chosen = np.arange(segments) >= segments - kept[:, None]
        found.append(band_of(np.take_along_axis(sums, order, axis=1)[chosen]))
        rows.append(np.repeat(at, kept))
    return np.concatenate(rows), np.concatenate(found)


def parity_marks(sets: Words) -> pa.Array:
    """For each set, bits that tell whether an even or odd number of its n-grams fall on them.

    A set has as many bits as n-grams, rounded up to a power of two, and 64 at least.
    """
    sizes = np.diff(sets.offsets)
    bits = 64 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    starts = np.append(0, np.cumsum(bits))
    at = np.repeat(starts[:-1], sizes) + (sets.hashes.astype(np.int64) & np.repeat(bits - 1, sizes))
    odd = np.packbits((np.bincount(at, minlength=starts[-1]) & 1).astype(bool), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((starts // 8).astype(np.int32)), pa.py_buffer(odd)])


def _folded(marks: list[bytes]) -> np.ndarray:
    """Parity marks brought to the length of the shortest, as rows of 64-bit words."""
    words_each = min(map(len, marks)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, words_each), axis=0) for x in marks])


def may_be_similar(marks: list[bytes], sizes: np.ndarray, parts: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set may have a similarity of ``percent`` or more with a set of another part.

    Each n-gram that only one of two sets holds changes one bit, so their marks
    never differ in more bits than the sets have differences.
    """
    folded, found = _folded(marks), np.zeros(len(marks), bool)
    for i in range(len(marks) - 1):
        others = np.flatnonzero((parts[i + 1 :] != parts[i]) & ~(found[i + 1 :] & found[i])) + i + 1
        near = np.bitwise_count(folded[others] ^ folded[i]).sum(axis=1, dtype=np.int64) <= largest_difference(sizes[i], sizes[others], percent)
        found[others[near]] = True
        found[i] |= near.any()
    return found


def _rarity(counts: np.ndarray) -> np.ndarray:
    share = np.maximum(counts, 1) / max(counts.mean(), 1)
    return np.clip(128 - np.floor(4 * np.log2(share)), 0, 255).astype(np.uint8)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From entries sorted by signature, those whose signature occurs more than once."""
    last = np.zeros((2, 0), np.int64)
    for batch in batches:
        found = np.concatenate([last, np.stack([batch.column(i).to_numpy() for i in (0, 1)])], axis=1)
        again = np.append(False, found[0, 1:] == found[0, :-1])
        met = again | np.append(again[1:], False)
        # The last entry waits for the next batch; it is kept twice at most, when both its neighbours are equal.
        last = found[:, -1:]
        yield pa.RecordBatch.from_arrays([pa.array(x[met]) for x in found], ["signature", "key"])


def _similar(own: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of ``percent`` hundredths or more."""
    if not len(own) or not len(other):
        return False
    places = np.minimum(np.searchsorted(own, other), len(own) - 1)
    shared = int((own[places] == other).sum())
    return 100 * shared >= percent * (len(own) + len(other) - shared)


def named_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose key is in ``keys``, and a few others: a filter of fixed size drops most texts before they are moved."""
    slot = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS)).alias("slot")
    filled = keys.select(slot).groupBy(F.expr("slot div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
    wanted = np.zeros(FILTER_BITS // 64, np.int64)
    for at, bits in filled.collect():
        wanted[at] = bits

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy()
            yield batch.select([0, 1]).filter(pa.array((wanted[slots >> 6] >> (slots & 63) & 1).astype(bool)))

    return rows.select("key", "text", slot).mapInArrow(returning_memory(keep), "key long, text string")


def possible_pairs(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` of ``head`` and ``key`` that their parity marks do not rule out."""
    heads, keys = (sizes.select(F.col("key").alias(x), F.col("n_shingles").alias(f"{x}_size"), F.col("parity").alias(f"{x}_parity")) for x in ("head", "key"))
    both = pairs.join(heads, "head").join(keys, "key").select("head", "key", "head_size", "key_size", "head_parity", "key_parity")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = np.arange(2)
        for batch in batches:
            sides = zip(*(x.to_pylist() for x in batch.columns[2:]), strict=True)
            near = [may_be_similar([a, b], np.array([m, n]), apart, percent)[0] for m, n, a, b in sides]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return stored(both.mapInArrow(check, "head long, key long").distinct(), "possible")


def confirmed_links(pairs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The distinct ``pairs`` of ``head`` and ``key`` whose full sets have a similarity of ``percent`` or more.

    A head's set is held while the texts it is compared with stream past.
    """
    counts = pairs.groupBy("head").agg(F.floor(F.count("*") / TEXTS_PER_TASK).cast("int").alias("last"))
    parts = pairs.join(counts, "head").select("head", "key", F.pmod(F.xxhash64("key"), F.col("last") + 1).cast("int").alias("part"))
    heads = counts.select("head", F.col("head").alias("key"), F.explode(F.sequence(F.lit(0), "last")).alias("part"))
    sent = parts.unionByName(heads).join(named_rows(rows, pairs.select(F.explode(F.array("head", "key")).alias("key"))), "key")
    sent = sent.select("head", "part", (F.col("key") != F.col("head")).alias("other"), "key", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, group = [], None
        for batch in batches:
            links = []
            for at, texts in text_slices(batch.column(4), _SLICE):
                sets = distinct_sets(shingles(words(texts), size))
                names = zip(*(batch.column(i).slice(at, len(texts)).to_pylist() for i in range(4)), strict=True)
                for i, (head, part, other, key) in enumerate(names):
                    found = sets.hashes[sets.offsets[i] : sets.offsets[i + 1]]
                    if group != (head, part):
                        own, group = [], (head, part)
                    if not other:
                        own.append(found.copy())
                    elif any(_similar(x, found, percent) for x in own):
                        links.append((head, key))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["l", "r"])

    together = sent.repartition("head", "part").sortWithinPartitions("head", "part", "other")
    with small_batches(rows.sparkSession):
        return stored(together.mapInArrow(returning_memory(compare), "l long, r long"), "confirmed")


def links_in_block(keys: np.ndarray, parts: np.ndarray, sides: np.ndarray, sets: Words, percent: int) -> list[tuple[int, int]]:
    """Links that join the sets of a block as all their links would; sets of one part are joined already.

    Where both ``sides`` occur, only sets of different sides are compared.
    """
    sizes, links = np.diff(sets.offsets), []
    codes, parts = np.unique(sets.hashes, return_inverse=True)[1], np.unique(parts, return_inverse=True)[1]
    marked, two_sided = np.zeros(len(sets.hashes) + 1, bool), len(np.unique(sides)) > 1
    for i in range(len(keys) - 1):
        wanted = parts != parts[i]
        wanted[: i + 1] = False
        wanted &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        if two_sided:
            wanted &= sides != sides[i]
        if not wanted.any():
            continue
        own = codes[sets.offsets[i] : sets.offsets[i + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes], sets.offsets[:-1], dtype=np.int64)
        marked[own] = False
        for j in np.flatnonzero(wanted & (100 * shared >= percent * (sizes + sizes[i] - shared))):
            if parts[j] != parts[i]:
                links.append((int(keys[i]), int(keys[j])))
                parts[parts == parts[j]] = parts[i]
    return links


def paired_blocks(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """Cut each signature's members into blocks of a total ``weight`` of about ``most``, and give each pair of blocks its members."""
    weights = members.groupBy("signature").agg(F.floor(F.sum(weight) / most).cast("int").alias("last"))
    blocks = members.join(weights, "signature").withColumn("block", F.pmod(F.xxhash64("key"), F.col("last") + 1).cast("int"))
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    return blocks.select("signature", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "key", "part", "block")


def possible_members(members: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The ``members`` of a signature that, by their parity marks, may be similar to a member of another part."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []

        def near() -> pa.RecordBatch:
            keys, parts, counts, marks = zip(*held, strict=True)
            found = pa.array(may_be_similar(marks, np.array(counts), np.array(parts), percent))
            kept = pa.array(keys, pa.int64()).filter(found)
            return pa.RecordBatch.from_arrays([pa.array([group[0]] * len(kept), pa.int64()), kept], ["signature", "key"])

        for batch in batches:
            for *name, key, part, count, marks in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if name != group and held:
                    yield near()
                    held = []
                group = name
                held.append((key, part, count, marks))
        if held:
            yield near()

    sent = paired_blocks(members, F.col("n_shingles") + SET_WEIGHT, BLOCK_MARKS).join(sizes.select("key", "n_shingles", "parity"), "key")
    sent = sent.select("signature", "low", "high", "key", "part", "n_shingles", "parity")
    together = sent.repartition("signature", "low", "high").sortWithinPartitions("signature", "low", "high")
    near = together.mapInArrow(check, "signature long, key long").distinct()
    return stored(members.join(near, ["signature", "key"], "left_semi"), "possible")


def links_in_crowds(members: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the members (``signature, key, part, n_shingles``) of each signature, without a row for each pair.

    Every pair of blocks of a signature's members is compared in one task.
    """
    sent = paired_blocks(members, F.col("n_shingles"), BLOCK_SHINGLES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []

        def links() -> pa.RecordBatch:
            keys, parts, sides, sets = zip(*held, strict=True)
            found = Words(np.concatenate(sets), np.append(0, np.cumsum([len(x) for x in sets])))
            pairs = links_in_block(*(np.array(x) for x in (keys, parts, sides)), found, percent)
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["l", "r"])

        for batch in batches:
            for at, texts in text_slices(batch.column(6), _SLICE):
                sets = distinct_sets(shingles(words(texts), size))
                for i, (*name, key, part, side) in enumerate(zip(*(batch.column(i).slice(at, len(texts)).to_pylist() for i in range(6)), strict=True)):
                    if name != group and held:
                        yield links()
                        held = []
                    group, own = name, sets.hashes[sets.offsets[i] : sets.offsets[i + 1]]
                    if len(own):
                        held.append((key, part, side, own.copy()))
        if held:
            yield links()

    together = sent.join(named_rows(rows, members), "key").select("signature", "low", "high", "key", "part", "block", "text")
    together = together.repartition("signature", "low", "high").sortWithinPartitions("signature", "low", "high")
    with small_batches(rows.sparkSession):
        return stored(together.mapInArrow(returning_memory(compare), "l long, r long"), "crowds")


def jaccard_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Join documents whose sets of word n-grams have a Jaccard similarity of at least ``percent`` hundredths.

    Returns ``key``, ``n_shingles`` (the set's size) and ``component_id`` (the
    smallest key that links lead to) for every row; other columns play no part. A
    text with fewer words than an n-gram has its whole sequence as its one n-gram.
    A text without words, or null, is linked with nothing. Copies of a text are
    linked to the first of them, not to each other. Rows that share a key count
    as one document with the links of them all; a row without a key gets no
    component. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))

    def sets_in(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, Words]]:
        for at, texts in text_slices(batch.column(1), _SLICE):
            yield batch.column(0).slice(at, len(texts)), distinct_sets(shingles(words(texts), shingle_words))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = ["key", "n_shingles", "set_a", "set_b", "parity", "counts"], np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for keys, sets in sets_in(batch):
                counts += np.bincount(sets.hashes & np.uint64(COUNTERS - 1), minlength=COUNTERS)
                sums = (np.append(np.uint64(0), np.cumsum(mix(x), dtype=np.uint64)) for x in (sets.hashes, ~sets.hashes))
                marks = [pa.array((x[sets.offsets[1:]] - x[sets.offsets[:-1]]).view(np.int64)) for x in sums]
                marks += [parity_marks(sets), pa.nulls(len(keys), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([keys, pa.array(np.diff(sets.offsets)), *marks], names)
        none = [pa.nulls(1, pa.int64())] * 4
        yield pa.RecordBatch.from_arrays([*none, pa.nulls(1, pa.binary()), pa.array([counts], pa.list_(pa.int64()))], names)

    with small_batches(spark):
        found = rows.mapInArrow(returning_memory(measure), "key long, n_shingles long, set_a long, set_b long, parity binary, counts array<long>")
        measured = stored(found, "sizes")
    counts = np.zeros(COUNTERS, np.int64)
    total = measured.where("counts is not null").select(F.posexplode("counts").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
    for at, n in total.collect():
        counts[at] = n
    rarity = _rarity(counts)

    sizes = measured.where("counts is null").drop("counts")
    same = ["n_shingles", "set_a", "set_b"]
    named = sizes.where("n_shingles > 0 and key is not null")
    first = named.groupBy(*same).agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = stored(named.join(first, same).where("key <> first").select("key", "first"), "copies")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, sets in sets_in(batch):
                at, found = signatures(sets, rarity, percent)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), keys.take(pa.array(at))], ["signature", "key"])

    # A copy needs no entries of its own, unless its key has other texts too.
    single = named.groupBy("key").agg(F.count("*").alias("n")).where("n = 1")
    once = rows.where("key is not null").join(copies.join(single, "key", "left_semi").select("key"), "key", "left_anti")
    with small_batches(spark):
        entries = once.mapInArrow(returning_memory(index), "signature long, key long").repartition("signature").sortWithinPartitions("signature", "key")
        shared = stored(entries.mapInArrow(_shared, "signature long, key long").distinct(), "shared")
    crowd = shared.groupBy("signature").agg(F.count("*").alias("sets"))
    band = F.col("signature").bitwiseAND((1 << BAND_BITS) - 1)
    spare = [spare_segments(largest_difference(high, high * 100 // percent, percent)) for _, high in islice(size_bands(1 << 62, percent), 1 << BAND_BITS)]
    crowded_first = Window.partitionBy("key", band).orderBy(F.desc("sets"), "signature")
    ranked = shared.join(crowd, "signature").withColumn("rank", F.row_number().over(crowded_first))
    left = stored(ranked.where(F.col("rank") > F.get(F.lit(spare), band.cast("int"))).select("signature", "key"), "left")

    # First each set is compared with one other: the one that comes first in most of its signatures.
    heads = left.groupBy("signature").agg(F.min("key").alias("head"))
    pairs = left.join(heads, "signature").where("key <> head").groupBy("key", "head").agg(F.count("*").alias("n"))
    pairs = pairs.groupBy("key").agg(F.max(F.struct("n", "head"))["head"].alias("head"))
    links = confirmed_links(possible_pairs(stored(pairs, "pairs"), named, percent), rows, shingle_words, percent).unionByName(copies.toDF("l", "r"))
    parts = stored(linked_components(links, "l", "r"), "parts")

    # Others that share a signature need a comparison only where these links have not joined them yet.
    left = left.join(parts.withColumnRenamed("node", "key"), "key", "left").select("signature", "key", F.coalesce("component", "key").alias("part"))
    apart = left.groupBy("signature").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("sets")).where("low <> high")
    left = stored(left.join(apart.select("signature", "sets"), "signature"), "apart")
    few = left.where(F.col("sets") <= PAIRED_SETS)
    others = few.select("signature", F.col("key").alias("head"), F.col("part").alias("other"))
    pairs = few.join(others, "signature").where("head < key and part <> other").select("head", "key").distinct()
    more = confirmed_links(possible_pairs(stored(pairs, "pairs"), named, percent), rows, shingle_words, percent)
    crowds = left.where(F.col("sets") > PAIRED_SETS).drop("sets").join(sizes.groupBy("key").agg(F.max("n_shingles").alias("n_shingles")), "key")
    more = more.unionByName(links_in_crowds(possible_members(crowds, named, percent), rows, shingle_words, percent))
    found = linked_components(parts.toDF("l", "r").unionByName(more), "l", "r").withColumnRenamed("node", "key")
    return sizes.join(found, "key", "left").select("key", "n_shingles", F.coalesce("component", "key").alias("component_id"))
