"""Encoding of whole texts with tokenizer files, with a bounded memory of the pieces that texts are made of."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces in each of the two generations that a Python worker remembers; about 200 bytes each.
CACHED_PIECES = 1_000_000
#: Longer pieces, in characters, are seldom met again and not remembered.
LONGEST_PIECE = 64
_BLOCK = 64
_encoders: dict[str, "TextEncoder"] = {}


# What a byte of UTF-8 can be, as bits.
_WHITE, _BEGINS_INK, _ENDS_INK, _LETTER, _DIGIT, _MARK, _LATIN_BEGIN, _LATIN_END = (1 << i for i in range(8))
_KINDS = _LETTER | _DIGIT | _MARK


def _traits(byte: int) -> int:
    white, control = byte in b" \t\n\x0b\x0c\r", byte < 33
    letter, digit = byte < 128 and chr(byte).isalpha(), byte < 128 and chr(byte).isdigit()
    found = {
        _WHITE: white,
        # Bytes that can neither begin nor end white space, in ASCII or beyond it.
        _BEGINS_INK: not control and byte not in b"\xc2\xe1\xe2\xe3",
        _ENDS_INK: not control and not 0x80 <= byte <= 0x8A and byte not in b"\x9f\xa0\xa8\xa9\xaf",
        _LETTER: letter,
        _DIGIT: digit,
        _MARK: 33 <= byte < 127 and not letter and not digit,
        # Latin letters of two bytes, U+00C0 to U+027F, but those that end like a sign or like U+0130, whose lower case is two characters.
        _LATIN_BEGIN: 0xC3 <= byte <= 0xC9,
        _LATIN_END: 0x80 <= byte <= 0xBF and byte not in b"\x97\xb0\xb7",
    }
    return sum(bit for bit, holds in found.items() if holds)


_TRAITS = bytes(_traits(x) for x in range(256))
_LETTERS = "".join(chr(x) for x in (*range(65, 91), *range(97, 123), *range(0xC0, 0x250)) if x not in (0xD7, 0xF7, 0x130))
_WORD = re.compile(f" ?[{_LETTERS}]+")
#: Every kind of border between pieces, to see whether a tokenizer splits there as well.
_BORDERS = "It's (a) co-op, über.\n\nThe  3rd\tone: 4.5% é!?\r\n   'Tis x2\n (b)\n"


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    It suits tokenizers that never join a character to the space after it, as
    the usual split patterns guarantee: a text's ids are then those of its
    pieces, each cut before a space. Most tokenizers also split between letters,
    digits, punctuation and line feeds; for them pieces end there too, so that a
    word is the same piece whatever follows it, and new words go straight to the
    tokenizer's model. Texts that name an added token are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [x.content for x in added]
        self.spelling: dict[int, str] = {}
        self.fine = self.tokenizer.pre_tokenizer is not None and not any(x.normalized for x in added)
        if self.fine:
            self.spelling = {ord(x): "".join(self._split(x)) for x in f" {_LETTERS}"}
            pieces = self._pieces(pa.array([_BORDERS]))[0].to_pylist()
            words = [f" {_LETTERS}", _LETTERS]
            self.fine = self._split(_BORDERS) == [x for piece in pieces for x in self._split(piece)]
            self.fine &= all(self._split(x) == [x.translate(self.spelling)] for x in words)

    def _split(self, text: str) -> list[str]:
        """What the tokenizer's model is given for ``text``."""
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pieces of all texts, one after the other, and where each text's pieces begin (one entry more than texts)."""
        texts = texts.cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        begins = np.zeros(len(data) + 1, bool)
        if len(data):
            traits = np.frombuffer(data.tobytes().translate(_TRAITS), np.uint8)
            last, here = traits[:-1], traits[1:]
            white = traits & _WHITE > 0 if self.fine else data == 32
            # White space begins a piece after other characters, and its last character does before them.
            begins[:-2] = white[:-1] & (here & _BEGINS_INK > 0)
            begins[ends[1:][ends[1:] > 0] - 1] = False
            begins[1:-1] |= white[1:] & (last & _ENDS_INK > 0)
            if self.fine:
                begins[1:-1] |= white[:-1] & (data[:-1] != 32) & (here & _BEGINS_INK > 0)
                before, after = last & _KINDS, here & _KINDS
                before[1:][(traits[:-2] & _LATIN_BEGIN > 0) & (traits[1:-1] & _LATIN_END > 0)] = _LETTER
                before[data[:-1] == ord("'")] = 0  # it may belong to the letters after it
                begins[1:-1] |= (before != after) & (before > 0) & (after > 0)
            for token in self.added:
                for row in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)):
                    begins[ends[row] : ends[row + 1]] = False
        begins[ends] = True
        starts = np.flatnonzero(begins)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        return pieces, np.searchsorted(starts, ends)

    def _whole(self, texts: list) -> list:
        """Encode texts, or lists of pieces that are encoded each by itself, with the number of its piece for each id."""
        if texts and isinstance(texts[0], list):
            return self.tokenizer.encode_batch(texts, is_pretokenized=True, add_special_tokens=False)
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _learn(self, pieces: list[str]) -> list[bytes]:
        """Encode pieces that are not remembered."""
        word = [self.fine and _WORD.fullmatch(x) is not None for x in pieces]
        ids, counts, tokenize = [], [], self.model.tokenize
        for x in (x for x, plain in zip(pieces, word, strict=True) if plain):
            found = [token.id for token in tokenize(x.translate(self.spelling))]
            ids += found
            counts.append(len(found))
        other = [x for x, plain in zip(pieces, word, strict=True) if not plain]
        blocks = [other[i : i + _BLOCK] for i in range(0, len(other), _BLOCK)]
        for block, found in zip(blocks, self._whole(blocks), strict=True):
            ids += found.ids
            counts += np.bincount(np.array(found.word_ids, int), minlength=len(block)).tolist()
        data, ends = np.array(ids, "<u4").tobytes(), (4 * np.cumsum([0, *counts])).tolist()
        out = [data[a:b] for a, b in zip(ends, ends[1:])]
        plain, rest = iter(out), iter(out[sum(word) :])
        return [next(plain if x else rest) for x in word]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        pieces, rows = self._pieces(pc.fill_null(texts, ""))
        # A text's first piece lacks the space that its word has elsewhere. It is encoded by itself and not remembered.
        first = rows[:-1][rows[:-1] < rows[1:]]
        heads = iter(self._whole(pieces.take(pa.array(first)).to_pylist()))
        later = np.ones(len(pieces), bool)
        later[first] = False
        coded = pc.if_else(pa.array(later), pieces, None).dictionary_encode()
        if len(self.known) > CACHED_PIECES:  # pieces in use move on from the older generation, the rest are forgotten
            self.older, self.known = self.known, {}
        names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, names))
        gaps = [i for i, x in enumerate(found) if x is None]
        for i in gaps:
            found[i] = self.older.get(names[i])
        new = [i for i in gaps if found[i] is None]
        for i, ids in zip(new, self._learn([names[i] for i in new]), strict=True):
            found[i] = ids
        self.known.update((names[i], found[i]) for i in gaps if len(names[i]) <= LONGEST_PIECE)
        joined = pa.array(found, pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(joined.buffers()[1], np.int64)[rows].tolist()
        data = memoryview(joined.buffers()[2] or b"")
        some = (rows[:-1] < rows[1:]).tolist()
        return [np.array(next(heads).ids, "<u4").tobytes() + data[a:b] if x else b"" for x, a, b in zip(some, ends, ends[1:])]


def encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
