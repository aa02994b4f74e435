"""Words and word shingles of Arrow text columns as numpy arrays, without Python strings.

A word is a maximal run of bytes other than ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return). Letters A to Z count as
a to z. Words and shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEPS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)


class Words(NamedTuple):
    """Word hashes of several texts and, for each text, where its words begin (one entry more than texts)."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_STEPS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_STEPS[1])
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int, max_rows: int = 4096) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of whole texts of about ``max_bytes``; yields each run's first row and the run."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32 if pa.types.is_string(texts.type) else np.int64)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, int(offsets[at]) + max_bytes, "right")) - 1
        end = min(max(end, at + 1), at + max_rows, len(texts))
        yield at, texts.slice(at, end - at)
        at = end


def _byte_table(words_of: bytes | None) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    if words_of is not None:
        inside = np.zeros(256, bool)
        inside[list(words_of)] = True
        inside[65:91] = inside[97:123]
        table[~inside] = 0
    table[list(WHITE_SPACE)] = 0
    table[0] = 0 if words_of is not None else 1
    return table


_ANY = _byte_table(None)
#: Letters, digits and every byte of a character outside ASCII.
_ALPHANUMERIC = _byte_table(bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256)))


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of scripts written without spaces, by the lead bytes of UTF-8.

    Returns where each begins, where it ends, and the first bytes of these
    scripts' punctuation, which takes three bytes each.
    """
    at = np.flatnonzero(data >= 0xE0)
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    a, b, c = data[at], padded[at + 1], padded[at + 2]
    marks = (a == 0xE3) & (b == 0x80) & ((c < 0x85) | (c > 0x87)) & (c < 0xA1) | (a == 0xE3) & (b == 0x83) & (c == 0xBB)
    marks |= (a == 0xEF) & (b == 0xBC) & ((c < 0x90) | (c > 0x99) & (c < 0xA1) | (c > 0xBA)) | (a == 0xEF) & (b == 0xBD) & ((c == 0x80) | (c > 0x9A) & (c < 0xA6))
    # Thai, Lao and Tibetan; Burmese and Khmer; Chinese, Japanese and Yi; compatibility forms and narrow kana; rare Chinese characters.
    alone = (a == 0xE0) & (b >= 0xB8) | (a == 0xE1) & ((b <= 0x82) | (b == 0x9E) | (b == 0x9F)) | (a == 0xE2) & (b >= 0xBA)
    alone |= (a >= 0xE3) & (a <= 0xE9) | (a == 0xEA) & (b <= 0x93) | (a == 0xEF) & ((b >= 0xA4) & (b <= 0xAB) | (b == 0xBD) & (c >= 0xA6) | (b == 0xBE) & (c <= 0x9F))
    alone |= (a == 0xF0) & (b >= 0xA0) & (b <= 0xBF)
    alone &= ~marks
    return at[alone], at[alone] + np.where(a[alone] == 0xF0, 4, 3), at[marks]


def words(texts: pa.Array, alphanumeric: bool = False, characters: bool = False) -> Words:
    """Hash the words of each text; null texts have none.

    With ``alphanumeric``, ASCII punctuation separates words as white space does.
    With ``characters``, each character of a script written without spaces, such
    as Chinese, Japanese or Thai, is a word, and their punctuation separates words.
    """
    kind = np.int32 if pa.types.is_string(texts.type) else np.int64
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or offsets[-1] == offsets[0]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1] - offsets[0], offsets[0])
    offsets = offsets - offsets[0]
    folded = (_ALPHANUMERIC if alphanumeric else _ANY)[data]
    begins, ends, marks = _unspaced(data) if characters else (np.zeros(0, np.int64),) * 3
    for step in range(3 if len(marks) else 0):
        folded[marks + step] = 0
    inside = folded != 0
    first = np.empty(len(data), bool)
    first[0] = True
    np.logical_not(inside[:-1], out=first[1:])
    borders = offsets[:-1][offsets[:-1] < len(data)]
    first[borders] = True
    first[begins] = True
    first[ends[ends < len(data)]] = True
    starts = np.flatnonzero(first & inside)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    # Polynomial in the odd base: each byte counts by its place in its word. Bytes between words count as zero.
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else np.concatenate(
        [np.zeros(starts[0], np.int64), np.repeat(starts, np.diff(np.append(starts, len(data))))]
    )
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(place.max()), _BASE)]), dtype=np.uint64)
    hashes = mix(np.add.reduceat(folded * powers[place], starts))
    return Words(hashes, np.searchsorted(starts, offsets).astype(np.int64))


def shingles(found: Words, size: int) -> Words:
    """Hash every run of ``size`` words; a text with fewer words has its whole sequence as its one shingle."""
    counts = np.diff(found.offsets)
    out = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(out)])
    at = np.arange(offsets[-1]) + np.repeat(found.offsets[:-1] - offsets[:-1], out)
    ends = np.repeat(found.offsets[1:], out)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for step in range(size):
        total = total * _BASE + np.where(at + step < ends, padded[at + step], np.uint64(0)) * np.uint64(_STEPS[2])
    return Words(mix(total), offsets)


def distinct_sets(found: Words) -> Words:
    """Sort each text's hashes and drop repeats; hashes keep 52 bits, under the text's number (at most 4096 texts)."""
    rows = np.repeat(np.arange(len(found.offsets) - 1, dtype=np.uint64), np.diff(found.offsets))
    keyed = np.sort((rows << np.uint64(52)) | (found.hashes >> np.uint64(12)))
    keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])] if len(keyed) else keyed
    limits = np.arange(len(found.offsets), dtype=np.uint64)
    offsets = np.searchsorted(keyed >> np.uint64(52), limits).astype(np.int64)
    return Words(keyed & np.uint64((1 << 52) - 1), offsets)
