"""Benchmark items that stand in documents, with up to a share of their characters edited.

An item with an error budget of ``k`` edits is split into ``k + 1`` pieces: at
least one of them must stand unedited in any text that holds the item. Pieces
are looked up at every position of every document; where one is found, Myers'
bit-parallel distance decides on the stretch around it. A short item must stand
word for word, from one word border to another. Both sides are compared with
letters lowered and every run of white space as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEMS_AT_ONCE = 20_000


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def closest(item: str, text: str) -> tuple[int, int]:
    """The fewest edits between ``item`` and any stretch of ``text``, and where the first such stretch ends."""
    full = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    plus, minus, edits, best = full, 0, len(item), (len(item), 0)
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        vertical = same | minus
        same = (((same & plus) + plus) ^ plus) | same
        up = minus | ~(same | plus) & full
        down = plus & same
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(vertical | up) & full
        minus = up & vertical
        if edits < best[0]:
            best = (edits, end)
    return best


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` pieces of nearly equal length, with their places in the item."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether a stretch of ``text`` neither begins nor ends inside a word."""
    inside = lambda i: 0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum()
    return not inside(start) and not inside(end)


class _Finder:
    def __init__(self, items: list[tuple[int, str]], error: float, min_chars: int):
        self.min_chars = min_chars
        self.items = [(i, t, int(len(t) * error) if len(t) >= min_chars else 0) for i, t in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            for at, piece in pieces(text, budget):
                found.setdefault(piece, []).append((n, at))
        self.machine = ahocorasick.Automaton()
        for piece, places in found.items():
            self.machine.add_word(piece, (len(piece), places))
        self.machine.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int]]:
        """Each item that ``text`` holds, with its fewest edits."""
        starts: dict[int, set[int]] = {}
        for last, (length, places) in self.machine.iter(text):
            for n, at in places:
                starts.setdefault(n, set()).add(last + 1 - length - at)
        for n, found in starts.items():
            ident, item, budget = self.items[n]
            if len(item) < self.min_chars:
                if any(_whole_words(text, start, start + len(item)) for start in found):
                    yield ident, 0
                continue
            best, checked = budget + 1, -1
            for start in sorted(found):
                if start + len(item) + budget <= checked:
                    continue
                checked = start + len(item) + 2 * budget
                low = max(0, start - budget)
                best = min(best, closest(item, text[low : checked + budget])[0])
                if not best:
                    break
            if best <= budget:
                yield ident, best


def contaminated(docs: DataFrame, benchmark: DataFrame, error: float = 0.07, min_chars: int = 50) -> DataFrame:
    """``doc_id, item_id, edits, item_chars``: the benchmark items that documents hold.

    An item is held if ``error`` times its length, rounded down, is enough edits
    to turn it into a stretch of the document. One under ``min_chars`` characters
    must stand there unedited and in whole words. A null or empty item is held
    by nothing, and a null text holds nothing. The benchmark is sent out in blocks of 20,000
    items, so that its size is no limit.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    ready = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    found = None
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    for block in range(max(1, blocks)):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(max(1, blocks))) == block)
        rows = [(r.item_id, text) for r in part.toLocalIterator() if (text := plain(r.text))]
        sent = docs.sparkSession.sparkContext.broadcast(rows)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            finder = _Finder(sent.value, error, min_chars) if sent.value else None
            lengths = {i: len(t) for i, t in sent.value}
            for batch in batches if finder else ():
                rows = []
                for ident, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    rows += [(ident, i, edits, lengths[i]) for i, edits in finder.matches(plain(text.as_py()))]
                columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "item_chars"])

        hits = ready.mapInArrow(search, "doc_id long, item_id long, edits long, item_chars long")
        found = hits if found is None else found.union(hits)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"), F.max("item_chars").alias("item_chars"))
