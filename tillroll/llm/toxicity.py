"""Toxicity by a support vector machine on a subsequence string kernel, with Nyström landmarks.

The kernel counts the letter triples that two words have in common, gaps
allowed, each gap letter costing a factor ``DECAY``. An insult with letters
inserted or left out, or with another ending, so stays close to the insult.
A kernel row against the landmark words, weighed by the fitted machine, scores
a word. As the kernel is a product of triple counts, the weighed landmarks add
up to one weight per triple, which gives the same score without visiting each
landmark. A sentence is as toxic as its worst word, and a text as its worst
sentence.

Labels say which texts are toxic, not where. The fit looks for letter groups and
word beginnings that toxic texts have far more often than clean ones, as a stem
of an insult may turn up in a clean text too; words holding one are the toxic
examples, and the other words of clean texts the clean ones.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import settled
from tillroll.llm.wordscan import mix, slices, word_table

DECAY = 0.7
LANDMARKS = 256
LONGEST_WORD = 24
TOXIC_SAMPLE = 1500
CLEAN_SAMPLE = 2500
GROUP = 4
# How many times as often toxic texts have a telling letter group.
ODDS = 10
# Clean landmarks that are the clean words most like insults.
NEAREST = 48
# Words handled at once: by letter triples, and against all landmarks, which keeps a table per pair of letters.
_BATCH = 1024
_ROWS = 64
_SLOTS = 1 << 20


def letter_codes(words: list[str]) -> np.ndarray:
    """A row of code points for each word, lowered and without what is neither letter nor digit; -1 fills up."""
    plain = ["".join(filter(str.isalnum, w.lower()))[:LONGEST_WORD] for w in words]
    out = np.full((len(plain), max(1, max(map(len, plain), default=1))), -1, np.int32)
    lengths = np.array([len(p) for p in plain])
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.frombuffer("".join(plain).encode("utf-32-le"), np.int32)
    return out


def _common_triples(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The subsequence kernel of length 3 between words given as code points that broadcast against each other."""
    shape = np.broadcast_shapes(a.shape[:-1], b.shape[:-1])
    across = b.shape[-1]
    same = [[(a[..., i] == b[..., j]) & (a[..., i] >= 0) for j in range(across)] for i in range(a.shape[-1])]
    before = [[np.float32(1)] * (across + 1) for _ in range(a.shape[-1] + 1)]
    for _ in range(2):
        rows = [[np.zeros(shape, np.float32)] * (across + 1)]
        for i in range(a.shape[-1]):
            run, row = np.zeros(shape, np.float32), [np.zeros(shape, np.float32)]
            for j in range(across):
                run = DECAY * run + DECAY**2 * same[i][j] * before[i][j]
                row.append(DECAY * rows[-1][j + 1] + run)
            rows.append(row)
        before = rows
    total = np.zeros(shape, np.float32)
    for i in range(a.shape[-1]):
        for j in range(across):
            total += DECAY**2 * same[i][j] * before[i][j]
    return total


def kernel(words: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Normalised kernel of every word (rows) and landmark (columns), from 0 to 1."""
    parts = [words[k : k + _ROWS, None, :] for k in range(0, len(words), _ROWS)]
    between = np.concatenate([_common_triples(part, landmarks[None, :, :]) for part in parts])
    own, others = _common_triples(words, words), _common_triples(landmarks, landmarks)
    return between / np.sqrt(np.maximum(own[:, None] * others[None, :], 1e-12))


def _triples(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letter triples of each word as numbers (-1 beyond its end), and the weight of each triple of places."""
    places = np.array(list(combinations(range(words.shape[1]), 3)), np.int64).reshape(-1, 3)
    a, b, c = (words[:, p].astype(np.int64) for p in places.T)
    return np.where(c >= 0, a << 42 | b << 21 | c, -1), DECAY ** (places[:, 2] - places[:, 0] + 1)


def _marked(words: list[str]) -> np.ndarray:
    """Letter codes with a mark before and after each word, so that a stem differs from the words made of it."""
    codes = letter_codes(words)
    out = np.pad(codes, ((0, 0), (1, 1)), constant_values=-1)
    out[:, 0] = 1
    out[np.arange(len(codes)), 1 + (codes >= 0).sum(axis=1)] = 2
    return out


class WordMachine:
    """The fitted machine: a weight per letter triple, and the scale that makes scores probabilities."""

    def __init__(self, toxic: dict[str, int], clean: dict[str, int], texts: list[list[str]], clean_texts: int):
        """Fit on words with the number of texts that have them; ``texts`` are the toxic ones."""
        self._fit(toxic, clean, [])
        names = list(clean)
        self._fit(toxic, clean, [names[i] for i in np.argsort(-self.margins(names), kind="stable")[:NEAREST]])

        found = dict(zip(toxic, self.margins(list(toxic))))
        worst = np.sort([max((found[w] for w in words if w in found), default=-np.inf) for words in texts])
        margins, held = self.margins(names), np.array(list(clean.values()))
        order = np.argsort(margins)
        alarms = np.append(np.cumsum(held[order][::-1])[::-1], 0) / clean_texts
        limits = np.unique(worst[worst > -np.inf])
        caught = 1 - np.searchsorted(worst, limits) / len(worst)
        best = limits[np.argmax(caught - alarms[np.searchsorted(margins[order], limits)])]
        # Lower by a tenth, or more if no clean word is near, so that an insult with a letter too many still counts.
        low = margins[margins < best].max(initial=-abs(best))
        self.middle, self.scale = min(0.9 * best, low + 0.4 * (best - low)), 20 / max(abs(best), 0.1)

    def _fit(self, toxic: dict[str, int], clean: dict[str, int], nearest: list[str]) -> None:
        spread = lambda words, n: [words[i] for i in np.linspace(0, len(words) - 1, min(n, len(words))).astype(int)]
        names, others = sorted(toxic, key=lambda w: (-toxic[w], w)), list(clean)
        short = [w for w in others if 3 <= len(w) <= 12]
        chosen = names[: LANDMARKS // 2] + nearest
        chosen += spread(short, LANDMARKS - len(chosen)) if short else []
        landmarks = _marked(chosen)
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(float))
        whiten = vectors / np.sqrt(np.maximum(values, 1e-2))
        names = names[:2000]
        examples = names + nearest + others[:2000] + spread(others[2000:], 4000) if others[2000:] else names + others
        rows = np.zeros((len(examples), len(chosen)))
        for part in _by_length(examples, 1024):
            rows[part] = kernel(_marked([examples[i] for i in part]), landmarks)
        signs = np.where(np.arange(len(examples)) < len(names), 1.0, -1.0)
        held = np.array([toxic[w] for w in names] + [clean[w] for w in examples[len(names) :]], float)
        weights = whiten @ _support(rows @ whiten, signs, held)

        keys, decay = _triples(landmarks)
        norms = np.sqrt(np.maximum(_common_triples(landmarks, landmarks), 1e-12))
        each = (weights / norms)[:, None] * decay
        self.keys, place = np.unique(keys[keys >= 0], return_inverse=True)
        self.weights = np.bincount(place, each[keys >= 0], len(self.keys))
        self.known = np.zeros(_SLOTS, bool)
        self.known[self._slot(self.keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return mix(keys.view(np.uint64)) % np.uint64(_SLOTS)

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's value for each word, before it is made a probability."""
        out = np.zeros(len(words))
        for part in _by_length(words, _BATCH):
            codes = _marked([words[i] for i in part])
            keys, decay = _triples(codes)
            word, triple = np.nonzero(self.known[self._slot(keys)] & (keys >= 0))
            found = keys[word, triple]
            at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            value = np.where(self.keys[at] == found, self.weights[at] * decay[triple], 0.0)
            held = np.unique(word)
            norms = np.ones(len(part))
            norms[held] = np.sqrt(np.maximum(_common_triples(codes[held], codes[held]), 1e-12))
            out[part] = np.bincount(word, value, len(part)) / norms
        return out

    def score_words(self, words: list[str]) -> np.ndarray:
        """The probability that a word is toxic; one of more than 24 characters counts as its worst part."""
        step = LONGEST_WORD // 2
        parts = [[w[a : a + LONGEST_WORD] for a in range(0, max(1, len(w) - step), step)] for w in words]
        margins = self.margins([p for own in parts for p in own])
        worst = np.maximum.reduceat(margins, np.cumsum([0, *map(len, parts[:-1])]))
        return 1 / (1 + np.exp(-self.scale * (worst - self.middle)))[:, None]


def _by_length(words: list[str], batch: int) -> Iterator[np.ndarray]:
    """Places of the words in batches of words of like length."""
    order = np.argsort([len(w) for w in words], kind="stable")
    return (order[k : k + batch] for k in range(0, len(order), batch))


def _support(rows: np.ndarray, signs: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Weights of the machine: squared hinge loss by Newton steps.

    Examples count by the texts that have them, and both classes alike.
    """
    cost = 5000 * held / np.where(signs > 0, held[signs > 0].sum(), max(1, held[signs < 0].sum()))
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    solution = np.zeros(rows.shape[1])
    for _ in range(30):
        inside = signs * (rows @ solution) < 1
        near, weight = rows[inside], cost[inside]
        system = near.T @ (near * weight[:, None]) + np.eye(rows.shape[1])
        new = np.linalg.solve(system, near.T @ (weight * signs[inside]))
        if np.allclose(new, solution, atol=1e-6):
            break
        solution = new
    return solution[:-1]


def _groups(word: str) -> set[str]:
    """Letter groups anywhere in the word, and its beginnings, which are marked by ``^``."""
    inner = {word[i : i + GROUP] for i in range(len(word) - GROUP + 1)}
    return inner | {"^" + word[:n] for n in range(GROUP, len(word) + 1)}


def _telling(toxic: int, clean: int, toxic_texts: int, clean_texts: int, tried: int) -> bool:
    """Whether a group's counts of texts mark it as toxic, and none of ``tried`` groups would have them by chance."""
    if toxic < 3 or toxic * clean_texts <= ODDS * clean * toxic_texts:
        return False
    both, share = toxic + clean, toxic_texts / (toxic_texts + clean_texts)
    surprise = toxic * log(toxic / both / share)
    if clean:
        surprise += clean * log(clean / both / (1 - share))
    return surprise > log(tried)


def _toxic_words(texts: list[list[str]], clean: dict[str, int], clean_texts: int) -> tuple[dict[str, int], set[str]]:
    """Words of toxic texts with a telling letter group, by number of texts, and such words of clean texts.

    Near copies would share everything, so a text is passed over if an earlier
    one had the same three least hashes of its words, in one of two tries.
    """
    seen: set[tuple[int, ...]] = set()
    holding: Counter[str] = Counter()
    used = 0
    for words in texts:
        hashes = [min(zlib.crc32(f"{k}{w}".encode()) for w in words) for k in range(6)]
        least = {(0, *hashes[:3]), (1, *hashes[3:])}
        if not least & seen:
            used += 1
            holding.update(set().union(*map(_groups, words)))
        seen |= least
    known: Counter[str] = Counter()
    for word, n in clean.items():
        for group in _groups(word) & holding.keys():
            known[group] += n
    chosen = {g for g, n in holding.items() if _telling(n, known[g], used, clean_texts, len(holding))}
    found = Counter(w for words in texts for w in words if _groups(w) & chosen)
    return dict(found), {w for w in clean if _groups(w) & chosen}


def labelled_sample(
    docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE
) -> DataFrame:
    """``text, label`` of the documents that ``learn_toxicity`` would choose, found without shuffling texts.

    Ids and text hashes meet the labels (``doc_id, label``); only the chosen
    rows, as many as the two samples at most, are sent to the texts.
    """
    hashed = docs.select("doc_id", F.xxhash64("text").alias("pick")).join(labels, "doc_id")
    first = lambda label, n: hashed.where(F.col("label") == label).orderBy("pick", "doc_id").limit(n)
    chosen = settled(first(1, toxic_sample).unionByName(first(0, clean_sample)).distinct())
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("pick"))
    return texts.join(F.broadcast(chosen), ["doc_id", "pick"]).select("text", "label")


def learn_toxicity(
    labelled: DataFrame, toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE
) -> WordMachine | None:
    """Fit on a bounded sample of whole texts with ``label`` 1 (toxic) and 0, chosen by a hash of the text.

    None if no letter group tells toxic texts from clean ones.
    """
    letters = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))
    sample = lambda label, n: (
        labelled.where(F.col("label") == label).select("text", F.xxhash64("text").alias("pick")).orderBy("pick").limit(n)
    )
    texts = [r.words for r in sample(1, toxic_sample).select(letters.alias("words")).collect() if r.words]
    # The empty word, which no text has, counts the texts.
    words = sample(0, clean_sample).select(F.explode(F.array_append(letters, F.lit(""))).alias("word"))
    clean = {r["word"]: r["count"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").collect()}
    clean_texts = clean.pop("", 0)
    toxic, doubtful = _toxic_words(texts, clean, clean_texts)
    clean = {w: n for w, n in clean.items() if w not in doubtful}
    return WordMachine(toxic, clean, texts, clean_texts) if toxic and clean else None


def score_toxicity(docs: DataFrame, machine: WordMachine | None) -> DataFrame:
    """``doc_id, score`` for every row: the probability of the text's worst word. Texts without words score 0."""
    sent, name = docs.sparkSession.sparkContext.broadcast(machine), uuid.uuid4().hex

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(name, sent.value.score_words, 1) if sent.value else None
        for batch in batches:
            found = []
            for part in slices(batch.column("text")):
                worst = np.zeros(len(part))
                filled = np.flatnonzero(np.diff(part.first_word))
                if table and len(filled):
                    worst[filled] = np.maximum.reduceat(table.look_up(part)[:, 0], part.first_word[filled])
                found.append(worst)
            found = pa.array(np.concatenate(found) if found else [], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
