"""Spelling variants: words of a corpus that one inserted, deleted or replaced character turns into each other.

The vocabulary is a minimal acceptor. Composing it with a transducer that makes
exactly one edit, and with itself again, accepts the pairs of words at distance
one. The work is divided by the state that a known part of the word leads to:
one edit leaves the first or the second half of a word as it is, so the words
that share a half and a length form a partition with acceptors of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.llm.storage import returning_memory, stored

#: Words of each side that one composition takes; larger partitions are composed block by block.
BLOCK_WORDS = 4000
_PARTITION = ["length", "side", "half", "i", "j"]


class Acceptors:
    """Minimal deterministic acceptors that share their states: equal states accept the same endings."""

    def __init__(self) -> None:
        self.states: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        self.shared: dict[tuple[int, int], list[str]] = {}

    def add(self, words: list[str]) -> int:
        """The first state of an acceptor of the given distinct, sorted words."""

        def state(low: int, high: int, depth: int) -> int:
            final, arcs = len(words[low]) == depth, {}
            at = low + final
            while at < high:
                letter, end = words[at][depth], at + 1
                while end < high and words[end][depth] == letter:
                    end += 1
                arcs[letter] = state(at, end, depth + 1)
                at = end
            found = self.states.setdefault((final, *arcs.items()), len(self.final))
            if found == len(self.final):
                self.final.append(final)
                self.arcs.append(arcs)
            return found

        return state(0, len(words), 0)

    def common(self, p: int, q: int) -> list[str]:
        """Endings that both states accept."""
        found = self.shared.get((p, q))
        if found is None:
            found = [""] if self.final[p] and self.final[q] else []
            others = self.arcs[q]
            for letter, after in self.arcs[p].items():
                if letter in others:
                    found += [letter + x for x in self.common(after, others[letter])]
            self.shared[p, q] = found
        return found

    def one_edit(self, p: int, q: int) -> Iterator[tuple[str, str]]:
        """Pairs of a word from ``p`` and one from ``q`` that a replaced character, or one more in the second, tells apart."""
        waiting = [(p, q, "")]
        while waiting:
            p, q, before = waiting.pop()
            own, others = self.arcs[p], self.arcs[q]
            for new, after in others.items():
                yield from ((before + x, before + new + x) for x in self.common(p, after))
                for old, state in own.items():
                    if old != new:
                        yield from ((before + old + x, before + new + x) for x in self.common(state, after))
                    else:
                        waiting.append((state, after, before + new))


def lower_ascii(word: Column) -> Column:
    """``word`` with A to Z in lower case and all other characters as they are."""
    # Most words have no capitals, and Spark's own lower case finds that out quickly.
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, letters, letters.lower()))


def long_words(docs: DataFrame, least: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every occurrence of a run of at least ``least`` Latin letters, as ``key`` and ``word``, with A to Z in lower case."""
    runs = F.regexp_extract_all(F.col(text).cast("string"), F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return docs.select(F.col(key).alias("key"), F.explode(runs).alias("word")).select("key", lower_ascii(F.col("word")).alias("word"))


def _halves(words: DataFrame, least: int) -> DataFrame:
    """Each word's partitions: ``length`` of the shorter word of a pair, the ``side`` that is equal, that ``half`` and the ``rest``.

    A word is on the left of a pair as the shorter or an equally long one; on the right it may be one longer.
    """
    size = F.length("word")
    roles = F.array(*(F.struct((size - more).alias("length"), F.lit(right).alias("right")) for more, right in ((0, False), (0, True), (1, True))))
    rows = words.select("word", "n", F.explode(roles).alias("role")).select("word", "n", "role.*").where(F.col("length") >= least)
    rows = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    head = F.expr("length div 2").cast("int")
    cut = F.when(F.col("side") == 0, head).otherwise(F.length("word") - (F.col("length") - head))
    rows = rows.withColumns({"first": F.substring("word", F.lit(1), cut), "second": F.substring("word", cut + 1, F.length("word"))})
    first = F.col("side") == 0
    return rows.select("length", "side", F.when(first, F.col("first")).otherwise(F.col("second")).alias("half"),
                       F.when(first, F.col("second")).otherwise(F.col("first")).alias("rest"), "right", "n")


def near_words(words: DataFrame, least: int) -> DataFrame:
    """Pairs of distinct words, of ``least`` or more characters, that one edit tells apart: ``word, n, near, near_n``, both ways round."""
    rows = stored(_halves(words, least), "halves")
    keys = ["length", "side", "half"]
    sizes = rows.where("right").groupBy(*keys).agg(F.count("*").alias("words")).where("words > 1")
    rows = rows.join(sizes.select(*keys, F.floor(F.col("words") / BLOCK_WORDS).cast("int").alias("last")), keys)
    own, others = F.pmod(F.xxhash64("rest"), F.col("last") + 1).cast("int"), F.explode(F.sequence(F.lit(0), "last"))
    rows = rows.select("*", own.alias("own"), others.alias("other"))
    rows = rows.withColumns({"i": F.when(F.col("right"), F.col("other")).otherwise(F.col("own")), "j": F.when(F.col("right"), F.col("own")).otherwise(F.col("other"))})

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sides = None, ({}, {})

        def pairs() -> pa.RecordBatch:
            machine, (left, right), out = Acceptors(), sides, set()
            if left and right:
                start, half = (machine.add(sorted(left)), machine.add(sorted(right))), group[2]
                for x, y in machine.one_edit(*start):
                    a, b = (half + x, half + y) if group[1] == 0 else (x + half, y + half)
                    out |= {(a, left[x], b, right[y]), (b, right[y], a, left[x])}
            columns = zip(*out, strict=True) if out else ((),) * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64()) * 2, strict=True)], ["word", "n", "near", "near_n"])

        for batch in batches:
            for *name, rest, right, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != group:
                    if group:
                        yield pairs()
                    group, sides = name, ({}, {})
                sides[right][rest] = n
        if group:
            yield pairs()

    together = rows.select(*_PARTITION, "rest", "right", "n").repartition(*_PARTITION).sortWithinPartitions(*_PARTITION)
    return together.mapInArrow(returning_memory(compose), "word string, n long, near string, near_n long").distinct()


def spelling_variants(occurrences: DataFrame, least: int = 7, repeats: int = 2, ratio: int = 10, word: str = "word") -> DataFrame:
    """Find each word's usual spelling among the words that one edit away.

    Counts the occurrences of ``word``. Words of at least ``least`` characters
    and ``repeats`` occurrences are returned, one row each: ``word``; ``n``, its
    occurrences; ``n_near``, how many other such words are one edit away;
    ``form``, the most frequent of these (ties: the first in code-point order)
    if it occurs at least ``ratio`` times as often, else null; ``form_n``, that
    form's occurrences; and ``root``, where following forms ends, which is the
    word itself if it has none. Null words don't count; other columns play no
    part; an empty table gives an empty result. ``ratio`` must be 2 or more.
    """
    words = occurrences.select(F.col(word).alias("word")).where(F.length("word") >= least)
    words = stored(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= repeats), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    found = near_words(words, least).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= ratio * F.col("n")
    forms = words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n"),
    )
    forms = stored(forms, "forms")
    # Each step doubles the forms followed. Counts grow with every form, so few steps reach the last.
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
