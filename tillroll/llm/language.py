"""Language identification by unigram pieces, summed over every segmentation.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a stretch of letters is the sum over all ways of cutting it
into pieces, worked out by the forward algorithm; that of a text is the product
over its stretches. The piece probabilities are fitted by expectation
maximisation on a bounded sample of labelled texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import stored
from tillroll.llm.wordscan import mix, slices, word_table

LETTERS = regex.compile(r"\p{L}+")
LONGEST_PIECE = 8
LONGEST_STRETCH = 24
SAMPLE_PER_LANGUAGE = 400
ROUNDS = 3
_UNKNOWN = 1e-7
_BATCH = 4096
_SLOTS = np.uint64(1 << 20)


def _letter_codes(texts: list[str]) -> np.ndarray:
    """A row of code points for each text, filled up with zeros."""
    lengths = np.array([len(t) for t in texts])
    out = np.zeros((len(texts), lengths.max(initial=0)), np.uint64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return out


def letter_pieces(model_file: str) -> list[str]:
    """The pieces of a sentencepiece vocabulary that hold letters only, lowered."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lstrip("\u2581").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if LETTERS.fullmatch(p) and len(p) <= LONGEST_PIECE)


class PieceModel:
    """Piece probabilities per language, and the sums over segmentations.

    Longer stretches of letters than ``LONGEST_STRETCH`` are cut there, which
    bounds the work on texts without spaces. A letter outside the vocabulary
    has the same small probability in every language.
    """

    def __init__(self, pieces: list[str], languages: list[str]):
        codes = _letter_codes(pieces)
        self.hashes = np.zeros(len(pieces) + 2, np.uint64)
        for k in range(codes.shape[1]):
            live = codes[:, k] > 0
            self.hashes[2:][live] = mix(self.hashes[2:][live] + codes[live, k])
        self.rows = np.zeros((2, _SLOTS), np.int32)
        self.rows[0, self.hashes[2:] % _SLOTS] = np.arange(2, len(self.hashes))
        lost = np.flatnonzero(self.rows[0, self.hashes % _SLOTS] != np.arange(len(self.hashes)))
        self.rows[1, (self.hashes[lost] >> np.uint64(32)) % _SLOTS] = lost
        self.languages = languages
        lengths = np.array([0, 0, *map(len, pieces)])
        self.chance = np.repeat(np.exp(-2.0 * lengths)[:, None], len(languages), axis=1)
        self.chance[:2] = [[0.0], [_UNKNOWN]]
        self.chance[2:] /= self.chance[2:].sum(axis=0)

    def _places(self, stretches: list[str]) -> np.ndarray:
        """Per stretch, start and length: the row of that piece, 0 if there is none."""
        codes = _letter_codes(stretches)
        n, width = codes.shape
        found = np.zeros((n, width, LONGEST_PIECE), np.int32)
        value = np.zeros((n, width), np.uint64)
        for k in range(min(width, LONGEST_PIECE)):
            value = mix(value[:, : width - k] + codes[:, k:])
            row = self.rows[0, value % _SLOTS]
            other = self.rows[1, (value >> np.uint64(32)) % _SLOTS]
            row = np.where(self.hashes[row] == value, row, np.where(self.hashes[other] == value, other, 0))
            found[:, : width - k, k] = np.where(codes[:, k:] > 0, row, 0)
        found[:, :, 0] = np.where((found[:, :, 0] == 0) & (codes > 0), 1, found[:, :, 0])
        return found

    def _forward(self, found: np.ndarray) -> np.ndarray:
        n, width, _ = found.shape
        ahead = np.zeros((width + 1, n, len(self.languages)))
        ahead[0] = 1
        for end in range(1, width + 1):
            for size in range(1, min(end, LONGEST_PIECE) + 1):
                ahead[end] += ahead[end - size] * self.chance[found[:, end - size, size - 1]]
        return ahead

    def log_chance(self, stretches: list[str]) -> np.ndarray:
        """Per stretch and language, the logarithm of its probability."""
        out = np.zeros((len(stretches), len(self.languages)))
        order = np.argsort([len(s) for s in stretches], kind="stable")
        for k in range(0, len(order), _BATCH):
            part = order[k : k + _BATCH]
            own = [stretches[i] for i in part]
            ahead = self._forward(self._places(own))
            out[part] = np.log(ahead[[len(s) for s in own], np.arange(len(own))])
        return out

    def fit(self, stretches: list[str], counts: np.ndarray) -> None:
        """One round of expectation maximisation; ``counts`` has a row per stretch and a column per language."""
        expected = np.full(self.chance.shape, 0.01)
        order = np.argsort([len(s) for s in stretches], kind="stable")
        for k in range(0, len(order), _BATCH):
            part = order[k : k + _BATCH]
            own = [stretches[i] for i in part]
            found = self._places(own)
            ahead = self._forward(found)
            lengths, here = np.array([len(s) for s in own]), np.arange(len(own))
            behind = np.zeros_like(ahead)
            behind[lengths, here] = counts[part] / ahead[lengths, here]
            for start in range(found.shape[1] - 1, -1, -1):
                for size in range(1, min(LONGEST_PIECE, found.shape[1] - start) + 1):
                    piece = found[:, start, size - 1]
                    through = self.chance[piece] * behind[start + size]
                    behind[start] += through
                    np.add.at(expected, piece, through * ahead[start])
        self.chance[2:] = expected[2:] / expected[2:].sum(axis=0)

    def score_words(self, words: list[str]) -> np.ndarray:
        """Per word: its log probability in each language, and its number of letters."""
        out = np.zeros((len(words), len(self.languages) + 1))
        owner, stretches = [], []
        for i, word in enumerate(words):
            for letters in LETTERS.findall(word.lower()):
                for a in range(0, len(letters), LONGEST_STRETCH):
                    owner.append(i)
                    stretches.append(letters[a : a + LONGEST_STRETCH])
        if stretches:
            np.add.at(out[:, :-1], owner, self.log_chance(stretches))
            np.add.at(out[:, -1], owner, [len(s) for s in stretches])
        return out


def learn_languages(labelled: DataFrame, model_file: str, sample: int = SAMPLE_PER_LANGUAGE) -> PieceModel:
    """Fit a model on at most ``sample`` whole texts of each value of ``lang``, chosen by a hash of the text."""
    labelled = labelled.where("lang is not null and text is not null")
    chosen = labelled.select("lang", F.xxhash64("text").alias("pick")).distinct()
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    # stored, Spark knows how few rows these are, and sends them to the texts rather than the texts to them
    chosen = stored(chosen.withColumn("turn", turn).where(F.col("turn") <= sample).select("lang", "pick"), "sample")
    texts = labelled.withColumn("pick", F.xxhash64("text")).join(chosen, ["lang", "pick"])
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word")
    rows = texts.dropDuplicates(["lang", "pick"]).select("lang", word).groupBy("lang", "word").count().collect()
    languages = sorted({r["lang"] for r in rows})
    model = PieceModel(letter_pieces(model_file), languages)
    counts: dict[str, np.ndarray] = {}
    for r in rows:
        for stretch in LETTERS.findall(r["word"]):
            for a in range(0, len(stretch), LONGEST_STRETCH):
                row = counts.setdefault(stretch[a : a + LONGEST_STRETCH], np.zeros(len(languages)))
                row[languages.index(r["lang"])] += r["count"]
    for _ in range(ROUNDS if counts else 0):
        model.fit(list(counts), np.array(list(counts.values())))
    return model


def predict_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row: the likeliest language of the whole text and its probability.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language.
    """
    languages = np.array([*model.languages, "und"], object)
    sent, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(name, sent.value.score_words, len(languages)) if len(languages) > 1 else None
        for batch in batches:
            best, score = [], []
            for part in slices(batch.column("text")):
                if table is None:
                    best += [0] * len(part)
                    score += [0.0] * len(part)
                    continue
                totals = part.per_text(table.look_up(part))
                logs, letters = totals[:, :-1], np.rint(totals[:, -1])
                top = logs.argmax(axis=1)
                share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                best += np.where(letters > 0, top, len(languages) - 1).tolist()
                score += np.where(letters > 0, share, 0.0).tolist()
            columns = [batch.column("doc_id"), pa.array(languages[best], pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    ready = docs.select(F.col("doc_id").cast("long"), "text")
    return ready.mapInArrow(predict, "doc_id long, lang_pred string, score double")
