"""Passages repeated across documents, found as runs of consecutive sentences.

A sentence ends after ``. ! ?`` or a line break; a clause mark (``, ; :``) ends
one too, so that a passage pasted into the middle of a sentence still has
whole sentences of its own. A long stretch without marks is cut after words chosen
by their hashes, so that its copies are cut alike. The shortest run of at least
``run`` sentences and ``min_words`` words that begins at each sentence, and the one
that ends there, are hashed over their words, A-Z lowered. A text of fewer
sentences than ``run`` is a run of its own, if it has ``min_words`` words.
A run that occurred before, in a document with a smaller id or earlier in the
same document, is repeated, and all of its sentences go. ``min_words`` leaves
the short lines that many documents share in their place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tillroll.llm.frames import stored
from tillroll.llm.wordscan import Slice, joined_hashes, mix, slices

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?,;:")] = True
_BREAKS = np.zeros(256, bool)
_BREAKS[10] = True
# From this many words without a mark on, a sentence ends at about one word in _STRIDE, chosen by its hash.
_UNMARKED = 20
_STRIDE = np.uint64(8)


def _sentences(part: Slice, words: np.ndarray) -> np.ndarray:
    """Index of the first word of every sentence of the slice, and the number of words at the end."""
    closing = _ENDS[part.data[part.ends - 1]]
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[part.data])])
    closing[:-1] |= breaks[part.starts[1:]] > breaks[part.ends[:-1]]
    first = np.zeros(len(part.starts) + 1, bool)
    first[1:] = closing
    first[part.first_word] = True
    first[-1] = True
    place = np.arange(len(words))
    since = place - np.maximum.accumulate(np.where(first[:-1], place, 0))
    chosen = mix(words[1:] + words[:-1] * np.uint64(3)) % _STRIDE == 0
    first[2:] |= chosen & (since[1:] >= _UNMARKED)
    return np.flatnonzero(first)


def _runs(part: Slice, words: np.ndarray, firsts: np.ndarray, run: int, min_words: int) -> tuple[np.ndarray, ...]:
    """Every run of sentences: its text's place in the slice, its first sentence and the one after it, its hash."""
    count = len(firsts) - 1
    number = np.arange(count + 1)
    opening = np.searchsorted(firsts, part.first_word)
    after = np.maximum(np.searchsorted(firsts, firsts[:-1] + min_words), number[:-1] + run)
    before = np.minimum(np.searchsorted(firsts, firsts[1:] - min_words, "right") - 1, number[1:] - run)
    single = opening[:-1][(np.diff(opening) < run) & (np.diff(part.first_word) >= min_words)]
    index = np.concatenate([number[:-1], before, single])
    after = np.concatenate([after, number[1:], opening[np.searchsorted(opening, single, "right")]])
    inside = (index >= 0) & (after <= count)
    index, after = np.divmod(np.unique(index[inside] * (count + 1) + after[inside]), count + 1)
    text = np.searchsorted(opening, index, "right") - 1
    inside = after <= opening[text + 1]
    text, index, after = text[inside], index[inside], after[inside]
    return text, index, after, joined_hashes(words, firsts[index], firsts[after])


def _first_in_text(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Marks the runs whose like has not occurred earlier in the same text."""
    first = np.zeros(len(value), bool)
    first[np.unique(mix(value + mix(text.astype(np.uint64))), return_index=True)[1]] = True
    return first


def _run_table(docs: DataFrame, run: int, min_words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text")):
                words = part.word_hashes()
                text, _, _, value = _runs(part, words, _sentences(part, words), run, min_words)
                first = _first_in_text(text, value)
                columns = [pa.array(ids[part.row + text[first]]), pa.array(value[first].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "run"])

    return docs.mapInArrow(read, "doc_id long, run long")


def drop_repeated_sentences(docs: DataFrame, run: int = 2, min_words: int = 15) -> DataFrame:
    """``docs`` without the sentences of repeated passages; all rows stay.

    Returns the columns of ``docs`` with the shortened ``text``, and
    ``removed_sentences``. The first document with a passage, by ``doc_id``,
    keeps it. A null text stays null. Rows that share an id count as one
    document, and a row without an id only loses what it repeats itself. A column
    ``removed_sentences`` of an earlier pass is replaced.
    """
    docs = docs.drop("removed_sentences")
    runs = _run_table(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text"), run, min_words)
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    first = first.where("last_id > first_id").select("run", "first_id")
    repeated = runs.join(first, "run").where("doc_id > first_id")
    repeated = stored(repeated.groupBy("doc_id").agg(F.collect_set("run").alias("__runs")), "repeated")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            marked, given = batch.column("__runs"), batch.column(place)
            texts: list[str | None] = []
            removed: list[int] = []
            for part in slices(given):
                words = part.word_hashes()
                firsts = _sentences(part, words)
                text, index, after, value = _runs(part, words, firsts, run, min_words)
                own = marked.slice(part.row, len(part))
                lengths = pc.fill_null(pc.list_value_length(own), 0).to_numpy()
                known = own.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                of_text = np.repeat(np.arange(len(part), dtype=np.uint64), lengths)
                gone = np.isin(mix(value + mix(text.astype(np.uint64))), mix(known + mix(of_text)))
                gone |= ~_first_in_text(text, value)
                edge = np.bincount(index[gone], minlength=len(firsts)) - np.bincount(after[gone], minlength=len(firsts))
                drop = np.cumsum(edge) > 0
                begins = np.append(part.starts, len(part.data))[firsts]
                sentence = np.searchsorted(firsts, part.first_word)
                for i in range(len(part)):
                    here = slice(sentence[i], sentence[i + 1])
                    low, high = part.bounds[i], part.bounds[i + 1]
                    removed.append(int(drop[here].sum()))
                    if removed[-1]:
                        edges = np.append(begins[here], high)
                        kept = [part.data[low : edges[0]].tobytes()]
                        kept += [
                            part.data[a:b].tobytes() for a, b, d in zip(edges[:-1], edges[1:], drop[here]) if not d
                        ]
                        texts.append(b"".join(kept).decode("utf-8", "replace"))
                    else:
                        texts.append(given[part.row + i].as_py())
            columns = [*batch.columns[:-1], pa.array(removed, pa.int32())]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "removed_sentences"])

    joined = docs.join(repeated.withColumnRenamed("doc_id", "__id"), F.col("doc_id") == F.col("__id"), "left")
    result = StructType([*docs.schema.fields]).add("removed_sentences", IntegerType())
    return joined.select(*docs.columns, "__runs").mapInArrow(cut, result)
