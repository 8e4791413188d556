"""Document quality by histogram gradient-boosted trees over document statistics.

The statistics are shares of kinds of characters and measures of repetition,
over the whole text. Trees of fixed depth are fitted to binned values and kept
as flat arrays, so that a batch of documents goes down all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.wordscan import Slice, mix, slices

SAMPLE = 20_000
TREES = 60
DEPTH = 4
BINS = 32
RATE = 0.2

_KINDS = ["a-z", "A-Z", "0-9", " ", "\n", ".,;:?'\"()-", "!", "|", "%&$#*@~^=+<>\\/_{}[]`"]
_OTHER = len(_KINDS)


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.int64)
    for k, members in enumerate(_KINDS):
        if k < 3:
            kinds[ord(members[0]) : ord(members[2]) + 1] = k
        else:
            kinds[[ord(c) for c in members]] = k
    return kinds


_KIND = _kind_of_byte()
STATISTICS = _OTHER + 1 + 7


def statistics(part: Slice) -> np.ndarray:
    """A row of statistics for each text of the slice; an empty text has zeros."""
    n, bounds = len(part), part.bounds
    sizes, counts = np.diff(bounds), np.diff(part.first_word)
    text_of_byte = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(text_of_byte * (_OTHER + 1) + _KIND[part.data], minlength=n * (_OTHER + 1))
    text_of_word = np.repeat(np.arange(n), counts)
    words = mix(part.word_hashes() + mix(text_of_word.astype(np.uint64)))
    again = np.zeros(len(words))
    again[1:] = words[1:] == words[:-1]
    last, first = part.data[part.ends - 1], part.data[part.starts]
    marked = np.isin(_KIND[last], [6, 7, 8]).astype(float)
    capital = (_KIND[first] == 1).astype(float)
    new = np.zeros(len(words))
    new[np.unique(words, return_index=True)[1]] = 1
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    fresh = np.ones(len(words))
    fresh[:-1] = 0
    fresh[np.unique(pairs, return_index=True)[1]] = 1
    per_word = np.stack([again, marked, capital, new, fresh, (part.ends - part.starts).astype(float)], axis=1)
    return np.hstack(
        [
            kinds.reshape(n, -1) / np.maximum(sizes, 1)[:, None],
            part.per_text(per_word) / np.maximum(counts, 1)[:, None],
            np.log1p(counts)[:, None],
        ]
    )


class Trees:
    """Boosted trees for the logistic loss, as arrays: a split for every inner node, a value for every leaf."""

    def __init__(self, values: np.ndarray, labels: np.ndarray):
        self.start = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        inner, leaves = 2**DEPTH - 1, 2**DEPTH
        self.feature = np.zeros((TREES, inner), np.int64)
        self.border = np.full((TREES, inner), np.inf)
        self.value = np.zeros((TREES, leaves))
        if not len(labels):
            return
        borders = np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        bins = np.stack([np.searchsorted(b, v, "left") for b, v in zip(borders, values.T)], axis=1)
        place_of = bins + np.arange(values.shape[1]) * BINS
        score = np.full(len(labels), self.start)
        for tree in range(TREES):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = labels - chance, chance * (1 - chance)
            node = np.zeros(len(labels), np.int64)
            for level in range(DEPTH):
                for here in range(2**level - 1, 2 ** (level + 1) - 1):
                    rows = np.flatnonzero(node == here)
                    self._split(tree, here, place_of[rows], slope[rows], bend[rows], borders)
                node = self._down(tree, node, values)
            leaf = node - inner
            total = np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + 1)
            self.value[tree] = RATE * total
            score += self.value[tree][leaf]

    def _split(self, tree, here, place_of, slope, bend, borders) -> None:
        """Take the split that gains most from one histogram of slopes and bends over all statistics."""
        if len(place_of) < 10:
            return
        size, width = borders.shape[0] * BINS, place_of.shape[1]
        sums = [np.bincount(place_of.ravel(), np.repeat(x, width), size).reshape(-1, BINS) for x in (slope, bend)]
        g, h = (np.cumsum(s, axis=1)[:, :-1] for s in sums)
        gain = g**2 / (h + 1) + (slope.sum() - g) ** 2 / (bend.sum() - h + 1) - slope.sum() ** 2 / (bend.sum() + 1)
        best = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[best] > 1e-3:
            self.feature[tree, here], self.border[tree, here] = best[0], borders[best]

    def _down(self, tree: int | np.ndarray, node: np.ndarray, values: np.ndarray) -> np.ndarray:
        rows = np.arange(len(values)).reshape(-1, *[1] * (node.ndim - 1))
        return 2 * node + 1 + (values[rows, self.feature[tree, node]] > self.border[tree, node])

    def chance(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        every = np.arange(TREES)
        node = np.zeros((len(values), TREES), np.int64)
        for _ in range(DEPTH):
            node = self._down(every, node, values)
        score = self.start + self.value[every, node - self.value.shape[1] + 1].sum(axis=1)
        return 1 / (1 + np.exp(-score))


def _measured(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for part in slices(batch.column("text")) for row in statistics(part)]
            found = pa.array(found, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), found], ["label", "statistics"])

    return docs.select(F.col("label").cast("long"), "text").mapInArrow(measure, "label long, statistics array<double>")


def learn_quality(labelled: DataFrame, sample: int = SAMPLE) -> Trees:
    """Fit trees on at most ``sample`` rows of ``text`` and ``label`` (0 or 1), chosen by a hash of the text."""
    chosen = labelled.where("label in (0, 1)")
    share = min(1.0, sample / max(1, chosen.count()))
    picked = chosen.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = _measured(picked).orderBy(F.xxhash64("statistics"), "statistics", "label").limit(sample).collect()
    values = np.array([r.statistics for r in rows]).reshape(-1, STATISTICS)
    return Trees(values, np.array([r.label for r in rows], float))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id, score`` for every row: the probability that the text has label 1. A null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.chance(statistics(part)) for part in slices(batch.column("text"))]
            found = pa.array(np.concatenate(found) if found else [], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
