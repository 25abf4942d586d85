"""Characters and words of many texts at once, for the operators that use NumPy inside tasks."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scanlens.llm.hashing import splitmix64

_CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
# Kana and Han are written without spaces, so each such character counts as a word.
_UNSPACED = (0x3040, 0x9FFF)
# White space, ASCII punctuation and the Chinese comma and full stop are never part of a word.
_BETWEEN_WORDS = re.compile(r"[\s!-/:-@\[-`{-~、。，]|\Z")


def slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Texts without nulls in order, about ``size`` bytes at a time."""
    chunk = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // size
    for start, stop in pairwise([0, *(np.flatnonzero(np.diff(chunk)) + 1), len(texts)]):
        yield texts[start:stop]


def byte_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Whole texts in order, a few hundred kilobytes at a time, so that working memory stays small. Null is empty."""
    for some in slices(texts.cast(pa.large_binary()).fill_null(b""), _CHUNK_BYTES):
        yield some.to_pylist()


def text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Like ``byte_chunks``, decoded. Bytes that are not UTF-8 become replacement characters."""
    for chunk in byte_chunks(texts):
        yield [text.decode(errors="replace") for text in chunk]


def window_end(text: str, start: int, chunks: int = 1) -> int:
    """The first place between words that lies so many ``chunks`` after ``start``, or the end of the text."""
    return _BETWEEN_WORDS.search(text, start + chunks * _CHUNK_BYTES).start()


def isolate_long_texts(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts, each after the number of its first. A text that is longer than a chunk stands alone."""
    for _, run in groupby(
        enumerate(texts), lambda it: it[0] if len(it[1]) > _CHUNK_BYTES else None
    ):
        numbers, some = zip(*run)
        yield numbers[0], list(some)


def folded_code_points(
    texts: list[str], categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points in lower case, and the offsets at which texts start, plus the end.

    A character outside the Unicode ``categories`` (such as ``"LN"``) becomes 0, and a 0 ends every text.
    """
    points = np.frombuffer(
        "".join(text + " " for text in texts).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    table = np.bincount(points).astype(np.uint64)
    for point in np.flatnonzero(table):
        character = chr(point)
        table[point] = (
            ord(character.casefold()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
    return table[points], np.cumsum([0, *(len(text) + 1 for text in texts)])


class Words:
    """The runs of letters and digits in some texts, without regard to case.

    Words are numbered through all texts. Text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``,
    and ``owner`` gives each word's text.
    """

    def __init__(self, texts: list[str]):
        points, self._offsets = folded_code_points(texts, "LMN")
        inside = points != 0
        joinable = inside & ((points < _UNSPACED[0]) | (points > _UNSPACED[1]))
        continues = joinable & np.roll(joinable, 1)
        self._start = np.flatnonzero(inside & ~continues)
        self._stop = np.flatnonzero(inside & ~np.roll(continues, -1)) + 1
        self.bounds = np.searchsorted(self._start, self._offsets)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        # Running sums of a polynomial hash give the hash of any stretch by one subtraction.
        self._sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(
            points * np.cumprod(np.full(len(points), _BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(
            np.full(len(points), pow(_BASE, -1, 1 << 64), np.uint64)
        )[self._start]

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first ``letters`` letters."""
        stop = (
            self._stop
            if letters is None
            else np.minimum(self._stop, self._start + letters)
        )
        return splitmix64(
            (self._sums[stop] - self._sums[self._start]) * self._unshift
            + np.uint64(letters or 0)
        )

    def span(self, first: int, last: int) -> tuple[int, int]:
        """Where the words ``first`` to ``last`` start and stop in their text, in code points from 0."""
        offset = self._offsets[self.owner[first]]
        return int(self._start[first] - offset), int(self._stop[last] - offset)


def word_windows(
    texts: list[str], overlap: int = 0
) -> Iterator[tuple[int, int, Words]]:
    """All words of the texts in bounded memory: the number of a text, an offset in it, and the words from there on.

    A long text comes in several windows, each of which repeats the last ``overlap`` words of the one before.
    """
    for number, (text, *others) in isolate_long_texts(texts):
        start, chunks = 0, 1
        while (stop := window_end(text, start, chunks)) < len(text):
            words = Words([text[start:stop]])
            if (repeated := len(words.owner) - overlap) < overlap:
                chunks *= 2
            else:
                yield number, start, words
                start = start + words.span(repeated, repeated)[0] if overlap else stop
        yield number, start, Words([text[start:], *others])


def ngram_hashes(hashes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each length from 1 to ``longest``, the hash of the run of so many words that starts at each word."""
    runs = hashes
    for length in range(1, longest + 1):
        yield runs
        runs = runs[:-1] * np.uint64(_BASE) + hashes[length:]
