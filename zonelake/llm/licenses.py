"""Licence texts and notices inside documents, by the Dice coefficient of word bigrams.

Words are compared without case and punctuation. A passage matches a template if
twice their shared bigrams, over the bigrams of both, reach a threshold; a shared
bigram counts once, however often it repeats. That
bounds the passage's size and its shared bigrams, so a template is compared only
with passages where enough of its bigrams stand close enough together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.llm.license_texts import LICENSE_TEXTS, full_license_texts
from zonelake.llm.storage import text_rows
from zonelake.llm.text_arrays import shingles, text_slices, words


class Match(NamedTuple):
    """A passage that matches a template: its words from ``start`` to before ``end``."""

    license_id: str
    score: float
    start: int
    end: int


def template_bigrams(templates: list[tuple[str, str]]) -> list[tuple[str, np.ndarray, int]]:
    """Each template's name, its distinct bigrams in order and the number of its repeated ones."""
    found = shingles(words(pa.array([text for _, text in templates]), alphanumeric=True), 2)
    sets = [np.unique(found.hashes[a:b]) for a, b in zip(found.offsets, found.offsets[1:], strict=False)]
    return [(name, own, int(n) - len(own)) for (name, _), own, n in zip(templates, sets, np.diff(found.offsets), strict=True)]


def size_bounds(size: int, least: float) -> tuple[int, int]:
    """Fewest shared bigrams and most bigrams of a passage that can reach ``least`` with a template of ``size``."""
    return max(math.ceil(least * size / (2 - least) - 1e-9), 1), math.floor((2 - least) / least * size + 1e-9)


def _best_passage(at: np.ndarray, bigrams: np.ndarray, size: int, longest: int) -> tuple[float, int, int, int]:
    """The best score of a passage that begins and ends with a shared bigram, its first and last bigram and how many it shares."""
    order = np.argsort(bigrams, kind="stable")
    same = bigrams[order[1:]] == bigrams[order[:-1]]
    previous, final = np.full(len(at), -1), np.ones(len(at), bool)
    previous[order[1:][same]], final[order[:-1][same]] = order[:-1][same], False
    left = np.cumsum(final[::-1])[::-1]
    ends, steps = np.searchsorted(at, at + longest), np.arange(len(at))
    best = (0.0, 0, 0, 0)
    for i, end in enumerate(ends):
        # Later passages share no more bigrams than are left, so none of them can be better.
        if 2 * left[i] / (size + left[i]) <= best[0]:
            break
        seen = np.cumsum(previous[i:end] < i)
        scores = 2 * seen / (size + seen + at[i:end] - at[i] - steps[: end - i])
        j = len(scores) - 1 - int(np.argmax(scores[::-1]))
        if scores[j] > best[0]:
            best = (float(scores[j]), int(at[i]), int(at[i + j]), int(seen[j]))
    return best


def find_licenses(texts: pa.Array, templates: list[tuple[str, np.ndarray, int]], least: float) -> list[list[Match]]:
    """Matches in each text that don't overlap, those that share more words and fit their template better first."""
    found = shingles(words(texts, alphanumeric=True), 2)
    every = np.unique(np.concatenate([x for _, x, _ in templates]))
    place = np.minimum(np.searchsorted(every, found.hashes), len(every) - 1)
    hits = np.flatnonzero(every[place] == found.hashes) if len(found.hashes) else np.zeros(0, np.int64)
    codes, rows = place[hits], np.searchsorted(found.offsets, hits, "right") - 1
    out: list[list[tuple[float, Match]]] = [[] for _ in range(len(texts))]
    for name, bigrams, repeats in templates:
        fewest, longest = size_bounds(len(bigrams), least)
        longest += repeats  # a passage may repeat bigrams as often as the template does
        member = np.zeros(len(every), bool)
        member[np.searchsorted(every, bigrams)] = True
        own = np.flatnonzero(member[codes])
        at, row = hits[own], rows[own]
        if len(own) < fewest:
            continue
        dense = np.flatnonzero((at[fewest - 1 :] - at[: len(at) - fewest + 1] < longest) & (row[fewest - 1 :] == row[: len(row) - fewest + 1]))
        # Begins of dense stretches that lie within a passage's length of each other are looked at together.
        cuts = np.flatnonzero((np.diff(at[dense]) >= longest) | (np.diff(row[dense]) != 0)) + 1
        for group in np.split(dense, cuts) if len(dense) else []:
            begin = group[0]
            limit = np.searchsorted(at, at[group[-1]] + longest)
            while limit > begin and row[limit - 1] != row[begin]:
                limit -= 1
            base, parts = int(found.offsets[row[begin]]), [(begin, limit)]
            while parts:
                low, high = parts.pop()
                if high - low < fewest:
                    continue
                score, first, last, shared = _best_passage(at[low:high], codes[own][low:high], len(bigrams), longest)
                if score < least - 1e-12:
                    continue
                out[row[begin]].append((score * shared, Match(name, score, first - base, last - base + 2)))
                # Passages on both sides may follow directly, but share no word with this one.
                parts += [(low, int(np.searchsorted(at, first - 1))), (int(np.searchsorted(at, last + 2)), high)]
    kept: list[list[Match]] = []
    for matches in out:
        free: list[Match] = []
        for _, match in sorted(matches, key=lambda x: (-x[0], x[1].start, x[1].license_id)):
            if all(match.end <= x.start or match.start >= x.end for x in free):
                free.append(match)
        kept.append(free)
    return kept


def scan_licenses(docs: DataFrame, least: float = 0.8, templates: list[tuple[str, str]] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licences in every whole text: ``key, license_id, score, matches`` for each row.

    ``matches`` lists every passage with its licence, score and words from
    ``start`` to before ``end``; ``license_id`` and ``score`` are those of the
    first, the largest match, and null where there is none, as for null and
    empty texts. Ties go to the earlier passage, then the smaller name.
    """
    known = template_bigrams(templates or LICENSE_TEXTS + full_license_texts())
    match = pa.struct([("license_id", pa.string()), ("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1), 1 << 20):
                found = [[x._asdict() for x in matches] for matches in find_licenses(texts, known, least)]
                first = [x[0] if x else {} for x in found]
                columns = [pa.array([x.get(n) for x in first], t) for n, t in (("license_id", pa.string()), ("score", pa.float64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *columns, pa.array(found, pa.list_(match))], ["key", "license_id", "score", "matches"])

    rows = text_rows(docs, key, text)
    return rows.mapInArrow(scan, "key long, license_id string, score double, matches array<struct<license_id: string, score: double, start: long, end: long>>")
