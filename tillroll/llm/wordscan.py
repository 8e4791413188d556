"""Vectorised scanning of whole texts inside Arrow tasks.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts are scanned in slices of about a
megabyte, so a task's memory does not depend on how many texts a batch holds;
only a single text longer than that makes a larger slice.

Word hashes are 64-bit polynomial hashes of the word's bytes with A-Z lowered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    folded = np.arange(256)
    folded[65:91] += 32
    return mix(folded.astype(np.uint64) + np.uint64(1))


_VALUES = _byte_values()
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0..n, modulo 2**64; the table grows when a longer text needs it."""
    if len(_powers[base]) <= n:
        table = np.full(n + 1, base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base]


def joined_hashes(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for each stretch of words from ``begin`` up to ``end``, whatever its length."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_BASE, len(words))[: len(words)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * _power(_INVERSE, len(words))[begin])


@dataclass
class Slice:
    """Some whole texts: their bytes, and where each text's bytes and words begin and end.

    ``bounds`` has one entry more than there are texts, as has ``first_word``:
    text ``i`` has the words ``first_word[i]`` to ``first_word[i + 1]``.
    """

    row: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def word_hashes(self) -> np.ndarray:
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * _power(_BASE, n)[:n], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * _power(_INVERSE, n)[self.starts])

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")

    def per_text(self, values: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Sum ``values`` (one per word, or per byte with ``at=bounds``) within each text."""
        at = self.first_word if at is None else at
        sums = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
        return sums[at[1:]] - sums[at[:-1]]


def slices(texts: pa.Array) -> Iterator[Slice]:
    """Scan an Arrow array of texts; a null counts as an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        part, own = data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        letter = ~_SPACE[part]
        opens, closes = letter.copy(), letter.copy()
        opens[1:] &= ~letter[:-1]
        closes[:-1] &= ~letter[1:]
        inner = own[(own > 0) & (own < len(part))]
        opens[inner] = letter[inner]
        closes[inner - 1] = letter[inner - 1]
        starts = np.flatnonzero(opens)
        yield Slice(row, part, own, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, own))
        row = end


class WordTable:
    """Remembers a vector of numbers for the words met, so that a common word is worked out once per task.

    ``score`` takes a list of words and returns a matrix with a row for each.
    A word may take the place of another one with the same slot; memory is
    fixed and results don't depend on it.
    """

    def __init__(self, score: Callable[[list[str]], np.ndarray], width: int, slots: int = 1 << 21):
        self.score, self.mask = score, np.uint64(slots - 1)
        self.keys, self.values = np.zeros(slots, np.uint64), np.zeros((slots, width))

    def look_up(self, part: Slice) -> np.ndarray:
        """A row for each word of the slice."""
        keys, first, inverse = np.unique(part.word_hashes(), return_index=True, return_inverse=True)
        slot = keys & self.mask
        new = self.keys[slot] != keys
        out = self.values[slot]
        if new.any():
            out[new] = self.score([part.word(i) for i in first[new]])
            self.keys[slot], self.values[slot] = keys, out
        return out[inverse]


_kept: dict[str, WordTable] = {}


def word_table(name: str, score: Callable[[list[str]], np.ndarray], width: int) -> WordTable:
    """The table called ``name`` of this Python process, which later tasks of the same model go on using."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = WordTable(score, width)
    return _kept[name]
