"""Packing documents into training sequences of a fixed length with hardly a gap: best-two-fit.

Only the lengths matter for where a document goes, and there are no more
lengths than tokens in a sequence. So sequences are planned on the number of
pieces of each length: the longest piece left opens a sequence, which is filled
greedily with the longest pieces that still fit; then its smallest piece gives
way to two others if these fill the room better. The plan repeats such a sequence
as often as the pieces last, so it is short for any number of documents.

Pieces are numbered by length, and their numbers tell their places in the plan.
Each task numbers its own pieces as it cuts them; the sums of earlier tasks are
added afterwards. No text and no token is shuffled, and a length that most
documents have needs no task of its own.

Tokens come from the ranks of a public byte-level vocabulary.
"""

from __future__ import annotations

import base64
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import map_rows, stored

END = 2
# How a text falls apart before its bytes are merged; the vocabulary was made with this pattern.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoding(ranks: str) -> tiktoken.Encoding:
    """The vocabulary given as lines of a token in base 64 and its id; strings of control tokens are plain text."""
    pairs = (line.split() for line in ranks.splitlines())
    table = {base64.b64decode(token): int(number) for token, number in pairs}
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=table, special_tokens={})


def _two_fit(room: int, left: np.ndarray) -> tuple[int, int] | None:
    """The two lengths left that fill ``room`` best; of equals, those with the longest piece."""
    lengths = np.flatnonzero(left[:room])
    if not len(lengths):
        return None
    at_most = np.maximum.accumulate(np.where(left[:room] > 0, np.arange(room), 0))
    other = at_most[room - lengths]
    single = (other == lengths) & (left[lengths] < 2)
    other[single] = at_most[lengths[single] - 1]
    sums = np.where(other > 0, lengths + other, 0)
    best = len(sums) - 1 - int(np.argmax(sums[::-1]))
    return (int(lengths[best]), int(other[best])) if sums[best] else None


def plan_sequences(pieces: dict[int, int], length: int) -> list[tuple[int, list[int]]]:
    """Sequences for ``pieces`` (how many there are of each length): how often to repeat each, and its lengths."""
    left = np.zeros(length + 1, np.int64)
    for size, count in pieces.items():
        left[size] = count
    plan = []
    while left.any():
        own, room = [], length
        while room and (fitting := np.flatnonzero(left[: room + 1])).size:
            size = int(fitting[-1])
            times = min(room // size, int(left[size]))
            own += [size] * times
            left[size] -= times
            room -= size * times
        if room and len(own) > 1 and (pair := _two_fit(room + own[-1], left)) and sum(pair) > own[-1]:
            left[own.pop()] += 1
            own += pair
            left[list(pair)] -= 1 if pair[0] != pair[1] else 2
        need = Counter(own)
        more = min(int(left[size]) // count for size, count in need.items())
        for size, count in need.items():
            left[size] -= more * count
        plan.append((1 + more, sorted(own, reverse=True)))
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> Iterator[tuple]:
    """Which pieces of a length lie in which sequences: number of the first, of the last, and where they lie."""
    used, sequence = Counter(), 0
    for times, own in plan:
        offset = 0
        for size in own:
            yield size, used[size], used[size] + times - 1, sequence, offset
            used[size] += times
            offset += size
        sequence += times


def _cut(docs: DataFrame, ranks: str, length: int, keep_ids: bool) -> DataFrame:
    """Pieces of every document, numbered within their length and task."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokens, task = encoding(sent.value), TaskContext.get().partitionId()
        seen = [0] * (length + 1)
        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*tokens.encode_ordinary(text.as_py() or ""), END], "<u4")
                start = 0
                for piece in range(-(-len(ids) // length)):
                    end = start + ((len(ids) - 1) % length + 1 if piece == 0 else length)
                    own = ids[start:end]
                    number, seen[len(own)] = seen[len(own)], seen[len(own)] + 1
                    yield name, piece, start, len(own), zlib.crc32(own), task, number, own if keep_ids else None
                    start = end

    return map_rows(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        cut,
        "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long, ids array<long>",
    )


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``length`` tokens, as few as best-two-fit needs.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document is its text's tokens and an end token, so a null or empty text has
    one token. A longer one than ``length`` is cut into whole sequences, after
    a first piece with the rest. Repeated and null ids are packed row by row.
    ``ranks_file`` is a public vocabulary's file of ranks.

    Returns one row per piece: ``doc_id, piece`` (from 0), ``start`` (tokens of
    the document before it), ``length, ids_crc32`` (of the ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset`` (its place there), and with
    ``keep_ids`` the ``ids``, which ``sequences`` puts together.
    """
    with open(ranks_file, encoding="ascii") as file:
        pieces = stored(_cut(docs, file.read(), length, keep_ids), "pieces")
    held = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("held")), "lengths")
    counts = {r.length: r.held for r in held.groupBy("length").agg(F.sum("held").alias("held")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = held.select("length", "task", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier"))
    places = docs.sparkSession.createDataFrame(
        list(_places(plan_sequences(counts, length))),
        "length long, first long, last long, first_sequence long, offset long",
    )
    number = F.col("number") + F.col("earlier")
    placed = pieces.join(earlier, ["length", "task"]).withColumn("number", number)
    placed = placed.join(F.broadcast(places), "length").where("number between first and last")
    return placed.select(
        *["doc_id", "piece", "start", "length", "ids_crc32"],
        (F.col("first_sequence") + F.col("number") - F.col("first")).alias("sequence_id"),
        "offset",
        *["ids"] * keep_ids,
    )


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the tokens of each sequence, for pieces packed with ``keep_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
