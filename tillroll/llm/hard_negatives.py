"""Hard negatives for contrastive training, mined by a secondary sort.

An anchor's positives are the rows of its label that score highest with it. For
each of them, the negatives wanted are the best rows of other labels whose
score lies between two shares of the positive's: close enough to be hard, and
not so close that they may be unlabelled positives.

Scores and openings of windows are sorted under the key (anchor, falling score,
id), and an iterator runs down each anchor's list once: it opens a positive's
window where the list falls to the window's upper end, hands out what follows,
and closes it when it is full or the list leaves it. No anchor's list is ever
held in memory.

Anchors are sent out in blocks and meet every vector where it lies. A task
passes on only the rows that can still be wanted: for each window the best ones
of its own vectors. So the sort sees a few dozen rows per anchor and task, even
if one label or one repeated vector makes up most of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import map_rows, stored

ANCHORS_AT_ONCE = 2000
_CELLS = 1 << 21
_LEAST, _MOST = -(2**63), 2**63 - 1


@dataclass
class Anchors:
    """A block of anchors: ids, labels and whole-numbered vectors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Inner products with other vectors, exact; those that don't fit a long become the nearest one that does."""
        size = lambda x: np.abs(x).max(initial=0)
        if size(self.vectors) * size(vectors) * vectors.shape[1] < 2**53:
            return (self.vectors @ vectors.T).astype(np.int64)
        whole = lambda x: np.array([[int(v) for v in row] for row in x], object).reshape(x.shape)
        return np.clip(whole(self.vectors) @ whole(vectors).T, _LEAST, _MOST).astype(np.int64)


class Best:
    """The ``k`` best rows of each window met so far: highest score, then smallest id.

    A window belongs to an anchor and takes scores from ``low`` to ``high`` of
    rows that have the anchor's label (``same``) or another one.
    """

    def __init__(self, anchors: Anchors, owner: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int):
        self.anchors, self.owner, self.low, self.high, self.same, self.k = anchors, owner, low.copy(), high, same, k
        self.window, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, rows: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        own = scores[self.owner]
        fits = (own >= self.low[:, None]) & (own <= self.high[:, None])
        fits &= (self.anchors.labels[self.owner][:, None] == labels) == self.same
        fits &= self.anchors.ids[self.owner][:, None] != rows
        window, place = np.nonzero(fits)
        window, score, row = (
            np.concatenate(pair)
            for pair in ((self.window, window), (self.score, own[window, place]), (self.row, rows[place]))
        )
        order = np.lexsort((row, ~score, window))
        window, score, row = window[order], score[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (window[1:] != window[:-1]) | (score[1:] != score[:-1]) | (row[1:] != row[:-1])
        window, score, row = window[new], score[new], row[new]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        kept = rank < self.k
        self.window, self.score, self.row = window[kept], score[kept], row[kept]
        full = rank == self.k - 1
        self.low[window[full]] = score[full]


def _found(vectors: DataFrame, anchors: Anchors, windows: tuple, same: bool, k: int) -> DataFrame:
    """``anchor_id, score, vec_id`` of the rows that are among the ``k`` best of a window in their task."""
    sent = vectors.sparkSession.sparkContext.broadcast((anchors, *(np.array(w, np.int64) for w in windows)))
    at_once = max(16, _CELLS // max(1, len(windows[0])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        anchors, owner, least, most = sent.value
        best = Best(anchors, owner, least, most, same, k)
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                matrix = part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)
                best.add(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), anchors.scores(matrix))
        found = zip(anchors.ids[best.owner[best.window]].tolist(), best.score.tolist(), best.row.tolist())
        yield from dict.fromkeys(found)

    return map_rows(vectors, search, "anchor_id long, score long, vec_id long")


def _hand_out(batches: Iterator[pa.RecordBatch], negatives: int, low: int) -> Iterator[tuple]:
    """Run down each anchor's scores, and number the negatives of every window that is open."""
    anchor, opened, last = None, [], None
    for batch in batches:
        for own, score, opens, name, positive in zip(*(column.to_pylist() for column in batch.columns)):
            if own != anchor:
                anchor, opened = own, []
            if opens:
                opened.append([name, positive, 0])
            if opens or last == (own, score, name):
                continue
            last = (own, score, name)
            opened = [w for w in opened if w[2] < negatives and 100 * score >= low * w[1]]
            for window in opened:
                window[2] += 1
                yield anchor, window[0], window[2], name, window[1], score


def hard_negatives(
    vectors: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """The hard negatives of every anchor and positive, ranked from 1.

    ``vectors`` needs ``vec_id, label, embedding``; other columns are ignored.
    Anchors are the rows whose id is divisible by ``every``. Components become
    whole numbers, ``floor(scale * x)``; the score of two rows is their inner
    product, and ties go to the smaller id. A positive's negatives score from
    ``low`` to ``high`` percent of what it does, so a positive with a negative
    score has none.

    Rows with a null id, label or vector, a null or non-finite component, or
    another number of components than most, take no part. Rows that share an id
    count once for each score; as an anchor, the least of them by label and
    vector stands for all. Scores that don't fit a long count as the nearest one
    that does. An empty table gives an empty result.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    number = F.col("embedding").cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(number, lambda x: F.floor(x * scale).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")
    )
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = usual["n"] if usual else 0
    rows = stored(rows.where(F.size("vector") == width), "vectors")
    asked = rows.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    blocks = max(1, -(-asked.count() // ANCHORS_AT_ONCE))
    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")) <= positives
    listed = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").collect()
        anchors = Anchors(
            np.array([r.vec_id for r in own], np.int64),
            np.array([r.row.label for r in own], np.int64),
            np.array([r.row.vector for r in own]).reshape(len(own), width),
        )
        n = len(own)
        near = _found(rows, anchors, (range(n), [_LEAST] * n, [_MOST] * n), True, positives)
        near = stored(near.distinct().withColumn("first", first).where("first").drop("first"), "positives")
        place = {r.vec_id: i for i, r in enumerate(own)}
        windows = sorted((place[r.anchor_id], -(-low * r.score // 100), high * r.score // 100) for r in near.collect())
        hard = _found(rows, anchors, tuple(zip(*windows)) or ([], [], []), False, negatives)
        opening = F.floor(F.col("score").cast("decimal(38,0)") * high / 100).cast("long")
        listed.append(
            near.select("anchor_id", opening.alias("at"), F.lit(True).alias("opens"), "vec_id", "score").union(
                hard.select("anchor_id", "score", F.lit(False), "vec_id", F.lit(None).cast("long"))
            )
        )
    ordered = reduce(DataFrame.union, listed).repartition("anchor_id")
    ordered = ordered.sortWithinPartitions("anchor_id", F.desc("at"), F.desc("opens"), "vec_id")
    return map_rows(
        ordered,
        lambda batches: _hand_out(batches, negatives, low),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
