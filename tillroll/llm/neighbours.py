"""Approximate nearest neighbours by cosine: multiprobe hashing with p-stable projections.

A table's key is made of ``WIDE`` projections on Gaussian directions, each cut
into cells of ``CELL`` times the vector length. A query looks into its own
bucket and into those that differ by one cell in some projections, in the order
in which they are likely to hold neighbours: that of the summed squared
distances from the query to the cell borders crossed. What the tables find is
merged and ranked by the exact cosine.

Queries are sent out in blocks of 2,000, and every vector is hashed and met by
the queries that probe its bucket where it lies, so no pair of rows is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import stored

TABLES = 4
WIDE = 7
CELL = 2.0
PROBES = 250
QUERIES_AT_ONCE = 2000
_ROWS = 2048


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Tables:
    """The buckets that a block of unit-length queries probes, by table."""

    def __init__(self, queries: np.ndarray, tables: int, probes: int, seed: int):
        luck = np.random.default_rng(seed)
        self.directions = luck.standard_normal((tables, queries.shape[1], WIDE))
        self.shifts = luck.uniform(0, 1, (tables, WIDE))
        steps = np.array(list(product((-1, 0, 1), repeat=WIDE)))
        self.buckets: list[dict[int, np.ndarray]] = []
        for t in range(tables):
            place = queries @ self.directions[t] / CELL + self.shifts[t]
            inside = place - np.floor(place)
            cost = inside**2 @ (steps == -1).T + (1 - inside) ** 2 @ (steps == 1).T
            likely = np.argpartition(cost, min(probes, len(steps)) - 1, axis=1)[:, :probes]
            keys = self._key(np.floor(place)[:, None, :] + steps[likely]).ravel()
            owner = np.repeat(np.arange(len(queries)), likely.shape[1])
            order = np.argsort(keys, kind="stable")
            found, first = np.unique(keys[order], return_index=True)
            self.buckets.append(dict(zip(found.tolist(), np.split(owner[order], first[1:]))))

    @staticmethod
    def _key(cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) + 128) @ (256 ** np.arange(WIDE, dtype=np.int64))

    def cosines(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Cosine of every query and vector that share a probed bucket in some table; minus infinity elsewhere."""
        out = np.full((len(queries), len(vectors)), -np.inf)
        for t, buckets in enumerate(self.buckets):
            keys = self._key(np.floor(vectors @ self.directions[t] / CELL + self.shifts[t]))
            order = np.argsort(keys, kind="stable")
            found, first = np.unique(keys[order], return_index=True)
            for key, rows in zip(found.tolist(), np.split(order, first[1:])):
                asking = buckets.get(key)
                if asking is not None:
                    out[np.ix_(asking, rows)] = queries[asking] @ vectors[rows].T
        return out


def nearest(
    vectors: DataFrame, every: int = 50, k: int = 5, tables: int = TABLES, probes: int = PROBES, seed: int = 7
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query.

    ``vectors`` needs ``vec_id`` and ``embedding``; the queries are the rows
    whose id is divisible by ``every``. Rows with a null id, a null or zero
    vector, a null or non-finite component, or another number of components
    than most, take no part. Equal vectors are searched as one and then stand
    for their ``k + 1`` smallest ids, which is all that a result can hold.
    """
    number = F.col("embedding").cast("array<double>")
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), number.alias("vector")).where(
        F.col("vec_id").isNotNull() & usable & F.exists(number, lambda x: x != 0)
    )
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = usual["n"] if usual else 0
    rows = stored(rows.where(F.size("vector") == width).distinct(), "vectors")
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    least = rows.withColumn("turn", turn).where(F.col("turn") <= k + 1)
    classes = stored(least.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "classes")
    asked = rows.where(F.col("vec_id") % every == 0)
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").collect()
        sent = vectors.sparkSession.sparkContext.broadcast(
            (np.array([r.vec_id for r in own], np.int64), np.array([r.vector for r in own]).reshape(-1, max(width, 1)))
        )

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names, queries = sent.value
            if not len(names):
                return
            queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
            probed = Tables(queries, tables, probes, seed)
            for batch in batches:
                for start in range(0, batch.num_rows, _ROWS):
                    part = batch.slice(start, _ROWS)
                    # by smallest id, so that of equal cosines the first ones are those wanted
                    part = part.take(pc.sort_indices(pc.list_element(part.column("ids"), 0)))
                    given = _matrix(part.column("vector"))
                    cosines = probed.cosines(queries, given / np.linalg.norm(given, axis=1, keepdims=True))
                    top = np.argsort(-cosines, axis=1, kind="stable")[:, : k + 1]
                    query, place = np.repeat(np.arange(len(names)), top.shape[1]), top.ravel()
                    score = cosines[query, place]
                    query, place, score = (x[score > -np.inf] for x in (query, place, score))
                    columns = [pa.array(names[query]), part.column("ids").take(pa.array(place)), pa.array(score)]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "ids", "score"])

        hits = classes.mapInArrow(search, "query_id long, ids array<long>, score double")
        found = hits if found is None else found.union(hits)
    each = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
