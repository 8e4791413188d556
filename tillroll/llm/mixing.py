"""Mixing sources to target weights: fixed-length blocks of words, drawn source by source.

Each source's documents are laid end to end and cut into blocks of ``block``
words. The mix is a row of output shards. How many blocks a shard takes from
each source is a multinomial draw, made by halving the row of shards again and
again, so that any shard can work out its own share and the ranks it starts at,
and each source's total stays exact. A source's ranks are mapped to its blocks
through a pseudorandom permutation, a new one for each pass over the source,
and the blocks are joined by index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import stored
from tillroll.llm.wordscan import mix, slices

WEIGHTS = (1.0, 2.0, 3.0)
MOST_PASSES = 3
BLOCK_WORDS = 64
SHARD_BLOCKS = 4096
SHARDS_PER_TASK = 32
_CHUNKS = 4096


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, source, version, size``: the number of words of every text; a null text has none.

    ``version`` is a hash of the text. It tells rows that share an id apart;
    rows that are the same throughout count once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(part.first_word) for part in slices(batch.column("text"))]
            sizes = pa.array(np.concatenate(sizes) if sizes else [], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sizes], [*batch.schema.names[:-1], "size"])

    ready = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64("text").alias("version"), "text"
    )
    return ready.mapInArrow(count, "doc_id long, source string, version long, size long").distinct()


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Per source, ``source_size`` and ``target``, the words that the mix should take from it.

    Sources in code-point order, null last, weigh ``weights`` in turn. Targets
    share the size of all sources by weight; none is above ``most`` times its
    source's size, and what is above goes to the others by weight. That is
    solved in one step: sources reach their limit in the order of limit by
    weight, so the first one that does not fixes the share of all that follow.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    sources = sources.withColumn("place", F.row_number().over(in_order))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    limit = F.col("source_size") * float(most)
    by_limit = Window.orderBy(limit / F.col("weight"), "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    share = left / F.sum("weight").over(onward)
    sources = sources.withColumn("share", share).withColumn("free", share * F.col("weight") <= limit)
    common = F.min(F.when(F.col("free"), F.struct(limit / F.col("weight"), "place", "share"))).over(everything)
    return sources.select(
        "source", "place", "source_size", F.least(limit, common["share"] * F.col("weight")).alias("target")
    )


def _pieces(sizes: DataFrame, block: int) -> DataFrame:
    """Which words of which document lie in each block of a source: ``place, block, doc_id, version, from_word, words``.

    Prefix sums run within 4,096 hash chunks a source, whose own sums are added
    up first, so that a large source is shared among tasks.
    """
    chunked = sizes.where("size > 0").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(_CHUNKS)))
    chunks = chunked.groupBy("place", "chunk").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("place").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("place", "chunk", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("place", "chunk").orderBy("doc_id", "version")
    laid = chunked.withColumn("stop", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    laid = laid.join(chunks, ["place", "chunk"])
    laid = laid.withColumn("stop", F.col("stop") + F.col("offset")).withColumn("start", F.col("stop") - F.col("size"))
    index = lambda word: F.floor(word / block).cast("long")
    cut = laid.withColumn("block", F.explode(F.sequence(index(F.col("start")), index(F.col("stop") - 1))))
    opens = F.greatest("start", F.col("block") * block)
    closes = F.least("stop", (F.col("block") + 1) * block)
    return cut.select(
        "place", "block", "doc_id", "version", (opens - F.col("start")).alias("from_word"), (closes - opens).alias("words")
    )


def _permuted(index: np.ndarray, blocks: int, key: np.uint64) -> np.ndarray:
    """A pseudorandom permutation of 0..blocks-1: a small Feistel network on a square table of places.

    A place beyond the last block goes through again until it is inside.
    """
    width = np.uint64(int(np.ceil(np.sqrt(blocks))))
    out = index.astype(np.uint64)
    keys = mix(key + np.arange(4, dtype=np.uint64))
    outside = np.ones(len(out), bool)
    while outside.any():
        row, column = np.divmod(out[outside], width)
        for k in range(4):
            row, column = column, (row + mix(column + keys[k]) % width) % width
        out[outside] = row * width + column
        outside = out >= blocks
    return out.astype(np.int64)


def _slots(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """``place, shard, slot, block``: the blocks that each output shard takes from each source."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, blocks, here, shard in zip(*(c.to_pylist() for c in batch.columns)):
                low, high, first = 0, shards, 0
                while high - low > 1 and here:
                    middle = (low + high) // 2
                    luck = np.random.default_rng([seed, place, low, high])
                    lower = int(luck.binomial(here, (middle - low) / (high - low)))
                    if shard < middle:
                        high, here = middle, lower
                    else:
                        low, first, here = middle, first + lower, here - lower
                turn, rank = np.divmod(np.arange(first, first + here), blocks)
                block = np.zeros(here, np.int64)
                for k in np.unique(turn):
                    key = mix(np.array([seed * 1_000_003 + place * 8 + int(k)], np.uint64))[0]
                    block[turn == k] = _permuted(rank[turn == k], blocks, key)
                columns = [np.full(here, place), np.full(here, shard), np.arange(here), block]
                columns = [pa.array(c, pa.int64()) for c in columns]
                yield pa.RecordBatch.from_arrays(columns, ["place", "shard", "slot", "block"])

    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    spread = sources.where("slots > 0").select(
        F.col("place").cast("long"), F.col("blocks").cast("long"), F.col("slots").cast("long"), every
    )
    tasks = min(10_000, -(-shards // SHARDS_PER_TASK))
    return spread.repartition(tasks, "place", "shard").mapInArrow(draw, "place long, shard long, slot long, block long")


class Mix:
    """A mix of ``docs`` by source.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored, and rows without an id take no part. Sources without words have
    the target 0. The same input and ``seed`` give the same mix, however the
    rows are spread.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: tuple[float, ...] = WEIGHTS,
        most: int = MOST_PASSES,
        block: int = BLOCK_WORDS,
        seed: int = 1,
    ):
        self.docs = docs
        sizes = stored(word_counts(docs), "sizes")
        targets = stored(source_targets(sizes, weights, most), "targets")
        self.sizes = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        blocks = F.ceil(F.col("source_size") / block)
        share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        self.sources = targets.withColumn("blocks", blocks).withColumn("slots", F.round(share * blocks).cast("long"))
        total = self.sources.agg(F.sum("slots")).first()[0] or 0
        # joins with the slots are hinted: Spark estimates them by the short table they are drawn from, and would broadcast them
        self.slots = _slots(self.sources, max(1, -(-total // SHARD_BLOCKS)), seed)
        self.pieces = _pieces(self.sizes, block)

    def taken(self) -> DataFrame:
        """Per document: its size, its source's size and target, and ``taken``, the words that the mix takes of it."""
        times = self.slots.groupBy("place", "block").agg(F.count("*").alias("times")).hint("merge")
        taken = self.pieces.join(times, ["place", "block"]).groupBy("place", "doc_id", "version")
        taken = taken.agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
        return self.sizes.join(taken, ["place", "doc_id", "version"], "left").select(
            "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
        )

    def blocks(self) -> DataFrame:
        """The mixed text itself, a row for each block: ``shard, slot, source, doc_ids, text``.

        Words are joined by single spaces where a block runs into another document.
        """

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                starts = batch.column("cuts").to_pylist()
                for part in slices(batch.column("text")):
                    rows = []
                    for i in range(len(part)):
                        first = part.first_word[i]
                        for place, block, from_word, words in (c.values() for c in starts[part.row + i]):
                            a, b = part.starts[first + from_word], part.ends[first + from_word + words - 1]
                            text = part.data[a:b].tobytes().decode("utf-8", "replace")
                            rows.append((place, block, from_word, batch.column("doc_id")[part.row + i].as_py(), text))
                    kinds = [pa.int64()] * 4 + [pa.string()]
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)]
                    yield pa.RecordBatch.from_arrays(columns, ["place", "block", "from_word", "doc_id", "text"])

        cuts = self.pieces.groupBy("doc_id", "version")
        cuts = cuts.agg(F.collect_list(F.struct("place", "block", "from_word", "words")).alias("cuts"))
        texts = self.docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
        texts = texts.join(cuts, ["doc_id", "version"]).select("doc_id", "text", "cuts")
        texts = texts.mapInArrow(cut, "place long, block long, from_word long, doc_id long, text string")
        whole = texts.groupBy("place", "block").agg(
            F.sort_array(F.collect_set(F.struct("doc_id", "from_word", "text"))).alias("parts")
        )
        names = self.sources.select(F.col("place").cast("long"), "source")
        return (
            self.slots.hint("merge").join(whole, ["place", "block"])
            .join(names, "place")
            .select("shard", "slot", "source", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", " ").alias("text"))
        )
