"""Language identification with unigram piece models that sum over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, which a
forward algorithm computes, so no single segmentation is chosen. Probabilities
are learnt from a sample of the labelled documents by expectation maximisation
with the same forward algorithm. Only letters and marks count, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.llm.storage import bound_batches, returning_memory, stored
from zonelake.llm.text_arrays import text_slices

UNDETERMINED = "und"
#: Words of up to this many characters are scored together. A longer word carries its
#: forward values on when it is scored; when languages are learnt it counts as several words.
WORD_BLOCK = 32
#: Labelled documents of each language that are learnt from, on average, whatever the size of the corpus.
LEARNT_DOCS = 3000
_LONGEST_PIECE = 12
#: No character is less likely than this, so a product over ``WORD_BLOCK`` characters stays above zero.
_LEAST_CHANCE, _UNKNOWN_CHANCE = 1e-9, 1e-7
#: Characters after which a long word's forward values are scaled, and those looked up at a time.
_SCALED_AFTER, _LOOKED_UP = 16, 4096
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_LONGEST_PIECE, _BASE)]), dtype=np.uint64)
_WORDS_AT_ONCE = 8192
#: Bytes of text whose distinct words are scored together.
TEXT_AT_ONCE = 12 << 20


class Span(NamedTuple):
    """A span of characters, the words in which it counts, and its piece in each (an unknown character's is the last)."""

    begin: int
    end: int
    words: np.ndarray
    pieces: np.ndarray


class Pieces:
    """The usable pieces of a sentencepiece vocabulary, found in words by hash."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        texts = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        texts = sorted({x for x in texts if len(x) <= _LONGEST_PIECE and x.replace("▁", "").isalpha() and x == x.lower()})
        hashes = np.array([self._hash(x) for x in texts], np.uint64)
        self.hashes, self.size = np.sort(hashes), len(texts)
        # Most spans are no piece; a small table of the hashes' highest bits rules them out quickly.
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(text: str) -> int:
        total = 0
        for c in text:
            total = (total * int(_BASE) + ord(c)) % (1 << 64)
        return total

    def in_words(self, chars: np.ndarray) -> Iterator[Span]:
        """Every span of the words' characters that is a piece, and every single character."""
        prefix = np.zeros((chars.shape[1] + 1, len(chars)), np.uint64)
        for i in range(chars.shape[1]):
            prefix[i + 1] = prefix[i] * _BASE + chars[:, i]
        for end in range(1, chars.shape[1] + 1):
            for begin in range(max(0, end - _LONGEST_PIECE), end):
                rows, at = self._found(prefix[end] - prefix[begin] * _POWERS[end - begin])
                if end - begin == 1:
                    single = np.full(len(chars), self.size)
                    single[rows] = at
                    yield Span(begin, end, np.arange(len(chars)), single)
                elif len(rows):
                    yield Span(begin, end, rows, at)


    def _found(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the wanted hashes are pieces, and which pieces these are."""
        rows = np.flatnonzero(self.likely[wanted >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, wanted[rows]), self.size - 1)
        found = self.hashes[at] == wanted[rows]
        return rows[found], at[found]

    def before(self, chars: np.ndarray) -> np.ndarray:
        """For each character of one word and each length, the piece of that length that ends there, or -1.

        A character that is no piece has the number of the unknown one.
        """
        out = np.full((len(chars), _LONGEST_PIECE), -1)
        out[:, 0] = self.size
        spans = np.zeros(len(chars), np.uint64)
        for length in range(1, min(_LONGEST_PIECE, len(chars)) + 1):
            # The hash of the span that is one longer begins with the character before it.
            spans = chars[: len(chars) - length + 1] * _POWERS[length - 1] + (spans[1:] if length > 1 else spans)
            rows, at = self._found(spans)
            out[rows + length - 1, length - 1] = at
        return out


_pieces: dict[str, Pieces] = {}


def _pieces_of(model_file: str) -> Pieces:
    if model_file not in _pieces:
        _pieces[model_file] = Pieces(model_file)
    return _pieces[model_file]


def _forward(spans: list[Span], length: int, words: int, table: np.ndarray) -> np.ndarray:
    """Probability of each word's first characters under each language, summed over segmentations."""
    alpha = np.zeros((length + 1, words, table.shape[1]))
    alpha[0] = 1
    for begin, end, rows, pieces in spans:
        alpha[end][rows] += alpha[begin][rows] * table[pieces]
    return alpha


def _long_word_chance(pieces: Pieces, word: str, table: np.ndarray) -> np.ndarray:
    """Log probability of a word of any length under each language, summed over all segmentations.

    Only the forward values within reach of the next piece are kept, and they are scaled as they shrink.
    """
    chars = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
    chances = np.vstack([table, np.zeros(table.shape[1])])  # the last row is for -1, no piece
    alpha, logs = np.zeros((_LONGEST_PIECE, table.shape[1])), np.zeros(table.shape[1])
    alpha[0] = 1  # the latest value comes first
    for start in range(0, len(chars), _LOOKED_UP):
        back = min(start, _LONGEST_PIECE - 1)
        steps = chances[pieces.before(chars[start - back : start + _LOOKED_UP])[back:]]
        for i, step in enumerate(steps):
            latest = (alpha * step).sum(axis=0)
            alpha[1:] = alpha[:-1].copy()
            alpha[0] = latest
            if i % _SCALED_AFTER == 0:
                peak = alpha.max(axis=0)
                alpha /= peak
                logs += np.log(peak)
    return logs + np.log(alpha[0])


def _expected(spans: list[Span], alpha: np.ndarray, table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in words that occur ``counts`` times, for one language."""
    beta, total = np.zeros(alpha.shape[:2]), np.zeros(len(table))
    beta[-1] = counts / alpha[-1, :, 0]
    for begin, end, rows, pieces in reversed(spans):
        flow = table[pieces, 0] * beta[end][rows]
        beta[begin][rows] += flow
        total += np.bincount(pieces, flow * alpha[begin][rows, 0], len(table))
    return total[:-1]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each text's words as numbers into a list of distinct words, and the text of each word."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+", " ")
    cut = pc.split_pattern(letters, " ")
    words = pc.list_flatten(cut).dictionary_encode()
    rows, codes = pc.list_parent_indices(cut).to_numpy(), words.indices.to_numpy()
    return rows, codes, words.dictionary.to_pylist()


def _blocks(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Characters of equally long words (with the mark of a word's start), and which words they are."""
    texts = [f"▁{x}" for x in words]
    owner = np.arange(len(texts))
    long = [i for i, x in enumerate(texts) if len(x) > WORD_BLOCK]
    for i in long:
        more = [texts[i][j : j + WORD_BLOCK] for j in range(WORD_BLOCK, len(texts[i]), WORD_BLOCK)]
        texts[i], owner = texts[i][:WORD_BLOCK], np.append(owner, np.full(len(more), i))
        texts += more
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        if length > 1 or len(words) != len(texts):
            for i in range(0, len(at), _WORDS_AT_ONCE):
                part = at[i : i + _WORDS_AT_ONCE]
                chars = np.array([texts[j] for j in part], f"U{length}").view(np.uint32).reshape(len(part), length)
                if length > 1 or chars[0, 0] != ord("▁"):
                    yield chars, owner[part]


def _table(weights: np.ndarray) -> np.ndarray:
    """Piece probabilities by language, and a floor for unknown characters."""
    shared = weights.sum(axis=1, keepdims=True) + 0.01
    smooth = weights + 0.5 * shared / shared.sum() * len(weights) ** 0.5
    smooth = np.maximum(smooth / smooth.sum(axis=0), _LEAST_CHANCE)
    return np.vstack([smooth, np.full(weights.shape[1], _UNKNOWN_CHANCE)])


class LanguageModel:
    """Learnt languages, their shares among the training documents and their piece probabilities."""

    def __init__(self, languages: list[str], shares: np.ndarray, table: np.ndarray, model_file: str):
        self.languages, self.shares, self.table, self.model_file = languages, shares, table, model_file

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for each text, and whether the text has a letter."""
        pieces = _pieces_of(self.model_file)
        rows, codes, words = _words(texts)
        logs = np.zeros((len(words), len(self.languages)))
        long = [i for i, x in enumerate(words) if len(x) >= WORD_BLOCK]
        for i in long:
            logs[i] = _long_word_chance(pieces, f"▁{words[i]}", self.table)
            words[i] = ""
        for chars, owner in _blocks(words):
            alpha = _forward(list(pieces.in_words(chars)), chars.shape[1], len(chars), self.table)
            logs[owner] = np.log(alpha[-1])
        total = np.stack([np.bincount(rows, x[codes], len(texts)) for x in logs.T], axis=1) + np.log(self.shares)
        total = np.exp(total - total.max(axis=1, keepdims=True))
        lettered = pc.match_substring_regex(pc.fill_null(texts, ""), r"\p{L}").to_numpy(zero_copy_only=False)
        return total / total.sum(axis=1, keepdims=True), lettered


def learn_languages(
    docs: DataFrame, model_file: str, label: str = "lang", text: str = "text", rounds: int = 2, docs_per_language: int = LEARNT_DOCS
) -> LanguageModel:
    """Learn a piece model for each label.

    Languages and their shares come from all rows. Piece probabilities come from
    a random sample with about ``docs_per_language`` whole texts of each label,
    or all of them where there are fewer, so that learning costs the same for a
    corpus of any size. Every round is one pass over the sample: tasks send
    expected piece counts, which are summed to one number for each piece and
    language. Rows without a label teach nothing; without any labelled row the
    model knows no language and calls every text undetermined.
    """
    bound_batches(docs.sparkSession)
    docs = docs.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), F.col(text).alias("text"))
    seen = sorted((r["label"], r["count"]) for r in docs.groupBy("label").count().collect())
    if not seen:
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)), model_file)
    docs = stored(docs.sampleBy("label", {x: min(1.0, docs_per_language / n) for x, n in seen}, seed=7), "labelled")
    languages, shares = [x for x, _ in seen], np.array([n for _, n in seen], float)
    size = _pieces_of(model_file).size
    table = _table(np.ones((size, len(languages))))
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], table: np.ndarray = table) -> Iterator[pa.RecordBatch]:
            pieces, total = _pieces_of(model_file), np.zeros((size, len(languages)))
            for batch in batches:
                for at, texts in text_slices(batch.column(1), TEXT_AT_ONCE):
                    own = pc.index_in(batch.column(0).slice(at, len(texts)), pa.array(languages)).to_numpy()
                    for k in np.unique(own):
                        _, codes, words = _words(texts.filter(pa.array(own == k)))
                        counts = np.bincount(codes, minlength=len(words)).astype(float)
                        for chars, owner in _blocks(words):
                            spans, column = list(pieces.in_words(chars)), table[:, [k]]
                            alpha = _forward(spans, chars.shape[1], len(chars), column)
                            total[:, k] += _expected(spans, alpha, column, counts[owner])
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(piece), pa.array(total[piece, language])], ["language", "piece", "uses"])

        found = docs.mapInArrow(returning_memory(expect), "language long, piece long, uses double").groupBy("language", "piece").agg(F.sum("uses").alias("uses"))
        weights, got = np.zeros((size, len(languages))), found.toPandas()
        weights[got["piece"], got["language"]] = got["uses"]
        table = _table(weights)
    return LanguageModel(languages, shares / shares.sum(), table, model_file)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the likeliest language of each whole text and its probability.

    A null text and one without a letter get ``und`` and score 0, and so does
    every text if the model knows no language. Repeated rows get equal results. Columns named ``lang_pred`` or ``score`` are replaced.
    """
    languages, spark = model.languages, docs.sparkSession
    if not languages:
        kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)  # its size depends on the vocabulary and the languages only

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labels, scores = [], []
            for _, part in text_slices(pa.array(batch, pa.string()), TEXT_AT_ONCE):
                found, lettered = shared.value.posteriors(part)
                best = found.argmax(axis=1)
                labels += [languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
                scores += np.where(lettered, found.max(axis=1), 0.0).tolist()
            yield pd.DataFrame({"lang_pred": labels, "score": scores})

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from returning_memory(label)(batches)

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    # Results don't vary, but Spark would label every text again for a filter on the label.
    once = predict.asNondeterministic()
    return docs.select(*(F.col(f"`{c}`") for c in kept), once(F.col(text)).alias("found")).select(*(F.col(f"`{c}`") for c in kept), "found.lang_pred", "found.score")
