"""Chat formatting: turn-aligned training windows within a token budget, with a loss mask.

A conversation's turns are laid out in order. Prefix sums of their tokens choose
the turns of each window: as many new ones as fit, after the system turn and as
much repeated history as ``history`` tokens allow. Every turn is new in exactly
one window, and only new assistant texts are under the loss mask, so a repeated
target is never learned twice.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``, and a line break. Where a text has ``<|``, a backslash goes
between the two characters, and one more where some are there already; taking
one out restores the text.

Long conversations are cut into segments of many windows by token offset, so
that no task needs a whole one. Each segment gets the system turn; history does
not reach back over its start.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
MARK_TOKENS = 8
SEGMENT_WINDOWS = 32
_CHUNK = 1024
_RAW = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")

WINDOWS = (
    "conv_id long, segment long, window int, first_new int, text string, "
    "loss array<struct<start:long, end:long>>, n_tokens long"
)


def escape(text: str) -> str:
    return _RAW.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def write_turn(role: str, text: str) -> str:
    role = escape(role).replace("%", "%25").replace("\n", "%0A")
    return f"{OPEN}{role}\n{escape(text)}{CLOSE}\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    turns = []
    for part in formatted.split(OPEN)[1:]:
        role, _, text = part[: -len(CLOSE) - 1].partition("\n")
        turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)))
    return turns


def _counted(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``tokens``: those of the text, and eight for the marks around it."""
    with open(vocabulary, encoding="utf-8") as file:
        sent = turns.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(sent.value)
        tokenizer.encode_special_tokens = True
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sizes = []
            for k in range(0, len(texts), 256):
                sizes += [len(e.ids) for e in tokenizer.encode_batch(texts[k : k + 256], add_special_tokens=False)]
            tokens = pa.array(np.array(sizes, np.int64) + MARK_TOKENS)
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], [*batch.schema.names, "tokens"])

    return turns.mapInArrow(count, "conv_id long, turn long, role string, text string, tokens long")


def _placed(turns: DataFrame) -> DataFrame:
    """Adds ``start``, the tokens before the turn: sums over chunks of 1,024 turn numbers, then within them."""
    chunk = F.floor(F.coalesce("turn", F.lit(-1)) / _CHUNK)
    turns = turns.withColumn("chunk", chunk)
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    sums = turns.groupBy("conv_id", "chunk").agg(F.sum("tokens").alias("held"))
    offset = F.coalesce(F.sum("held").over(before("conv_id").orderBy("chunk")), F.lit(0))
    sums = sums.select("conv_id", "chunk", offset.alias("offset"))
    inner = F.coalesce(F.sum("tokens").over(before("conv_id", "chunk").orderBy("turn", "role", "text")), F.lit(0))
    placed = turns.withColumn("inner", inner).join(sums, ["conv_id", "chunk"])
    return placed.withColumn("start", F.col("inner") + F.col("offset")).drop("inner", "offset", "chunk")


def _windows(rows: pd.DataFrame, budget: int, history: int) -> Iterator[tuple[int, int, str, list, int]]:
    """Windows of one segment: number, turns repeated at the start, text, loss spans and tokens."""
    roles, texts, tokens = (rows[c].tolist() for c in ("role", "text", "tokens"))
    sums = np.concatenate([[0], np.cumsum(tokens)])
    lead = int(rows["start"].iat[0] == 0 and roles[0] == "system")
    new, number = int(rows["repeated"].iat[0]), 0
    while new < len(roles):
        pinned = min(lead, new)
        room = max(0, min(history, budget - sums[pinned] - tokens[new]))
        old = max(pinned, int(np.searchsorted(sums, sums[new] - room)))
        end = int(np.searchsorted(sums, sums[old] + budget - sums[pinned], "right")) - 1
        end = max(end, new + 1)
        parts, loss, length = [], [], 0
        for i in [*range(pinned), *range(old, end)]:
            parts.append(write_turn(roles[i], texts[i]))
            length += len(parts[-1])
            if i >= new and roles[i] == "assistant":
                stop = length - len(CLOSE) - 1
                loss.append({"start": stop - len(escape(texts[i])), "end": stop})
        yield number, len(parts) - (end - new), "".join(parts), loss, int(sums[pinned] + sums[end] - sums[old])
        new, number = end, number + 1


def format_chats(turns: DataFrame, vocabulary: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """Training windows of every conversation, at most ``budget`` tokens each.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; turns go by
    ``turn`` (null first), ties by role and text, and repeated rows are kept.
    Null texts and roles count as empty; rows without ``conv_id`` belong to no
    conversation and are left out. A turn that is longer than the budget is never
    cut: it gets a window of its own, after the system turn. ``vocabulary`` is the file of a
    public tokenizer.

    Returns ``conv_id, segment, window`` (their order), ``first_new`` (how many
    turns at the start are repeated), ``text``, ``loss`` (spans of characters to
    learn) and ``n_tokens``.
    """
    ready = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    placed = _placed(_counted(ready, vocabulary))
    placed = placed.withColumn("segment", F.floor(F.col("start") / (budget * SEGMENT_WINDOWS)))
    later = placed.where("segment > 0").select("conv_id", "segment").distinct()
    system = placed.where("start = 0 and role = 'system'").drop("segment").join(later, "conv_id")
    every = placed.withColumn("repeated", F.lit(False)).unionByName(system.withColumn("repeated", F.lit(True)))

    def form(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = [(*key, *w) for w in _windows(rows.sort_values("start"), budget, history)]
        names = ["conv_id", "segment", "window", "first_new", "text", "loss", "n_tokens"]
        return pd.DataFrame(found, columns=names)

    return every.groupBy("conv_id", "segment").applyInPandas(form, WINDOWS)


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read from their text alone.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line break, text, line
    break for each turn), ``loss_chars, loss_sha256`` (all text under the loss
    mask) and ``formatted_chars``. Windows stream by in order, so a
    conversation of any length needs no more memory than a window.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, count, turns, loss = None, [0, 0, 0], hashlib.sha256(), hashlib.sha256()

        def row() -> pa.RecordBatch:
            values = [name, count[0], turns.hexdigest(), count[1], loss.hexdigest(), count[2]]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names)

        for batch in batches:
            for window in batch.to_pylist():
                if window["conv_id"] != name:
                    if name is not None:
                        yield row()
                    name, count, turns, loss = window["conv_id"], [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                for role, text in read_turns(window["text"])[window["first_new"] :]:
                    turns.update(f"{role}\n{text}\n".encode())
                    count[0] += 1
                for span in window["loss"]:
                    text = unescape(window["text"][span["start"] : span["end"]])
                    loss.update(text.encode())
                    count[1] += len(text)
                count[2] += len(window["text"])
        if name is not None:
            yield row()

    ordered = windows.select("conv_id", "segment", "window", "first_new", "text", "loss").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "segment", "window").mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
