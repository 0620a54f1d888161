"""Grade documents with an ordinal regression on hashed text.

One set of weights over hashed features gives each document a score; ordered
thresholds cut the scores into grades (a cumulative logit model). From the score
follow the expected grade and the chance of each grade or better.

Features are the stems of the words that occur (their first letters), all short
pieces of words too long for a stem, such as lines of text without spaces, and steps
of some shares, such as capital letters. All are hashed into one weight table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uvlake.llm.tables import free_name, text_bytes

BUCKETS = 1 << 18
# Labelled documents used for fitting; more of them are left out by hash of doc_id.
FIT_ROWS = 20_000
STEMS = (4, 6)
# Longer words count by all their pieces of PIECE_LETTERS letters.
LONG_WORD = 20
PIECE_LETTERS = 3

SCORES = ("score", "expected_grade", "tail_probability")


class _Stems(dict):
    """Buckets of a word's stems, for the words seen lately."""

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        letters = word.decode("utf-8", "replace").strip(".,;:!?\"'()[]").lower()
        if len(letters) > LONG_WORD:
            return tuple({zlib.crc32(letters[at:at + PIECE_LETTERS].encode()) % BUCKETS
                          for at in range(len(letters) - PIECE_LETTERS + 1)})
        found = tuple({zlib.crc32(letters[:size].encode()) % BUCKETS for size in STEMS})
        if len(self) >= 300_000:
            self.clear()
        self[word] = found
        return found


_STEMS = _Stems()


def _shares(text: bytes, words: list[bytes]) -> list[int]:
    """Buckets for how large some shares of the text are, in steps."""
    n_chars, n_words = max(1, len(text)), max(1, len(words))
    capitals = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    symbols = len(text) - len(text.translate(None, b"#*$%&|<>{}=_~^@\\"))
    marks = text.count(b"!") + text.count(b"?")
    repeats = sum(map(eq, words, words[1:]))
    found = []
    for name, share in (("capitals", capitals / n_chars), ("symbols", 3 * symbols / n_chars),
                        ("marks", 3 * marks / n_chars), ("repeats", repeats / n_words)):
        step = min(10, int(20 * share))
        found += [zlib.crc32(f"\0{name} {k}".encode()) % BUCKETS for k in range(1, step + 1)]
    return found


def features(text: bytes) -> np.ndarray:
    """The distinct buckets of a UTF-8 text, ascending. None for an empty text."""
    words = text.split()
    found = set(_shares(text, words))
    found.update(*map(_STEMS.__getitem__, set(words)))
    return np.array(sorted(found), dtype=np.int32)


@dataclass
class OrdinalModel:
    """``weights`` by bucket and one ascending threshold between each pair of grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Chance of grade 1 or better, 2 or better and so on, one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -40, 40)))


def fit(buckets: list[np.ndarray], grades: np.ndarray, n_grades: int, rounds: int = 200,
        rate: float = 0.3, sparsity: float = 3e-3) -> OrdinalModel:
    """Maximum likelihood with a penalty that sets weights without use to zero.

    Without any rated document, every text reaches the highest grade.
    """
    if not len(grades):
        return OrdinalModel(np.zeros(BUCKETS), np.full(n_grades - 1, -20.0))
    sizes = np.array([len(found) for found in buckets])
    flat = np.concatenate(buckets)
    used, flat = np.unique(flat, return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    weights, steps = np.zeros(len(used)), np.full(len(used), 1e-8)
    shares = np.array([np.clip((grades >= k).mean(), 0.01, 0.99) for k in range(1, n_grades)])
    thresholds = -np.log(shares / (1 - shares))
    thresholds = np.maximum.accumulate(thresholds + 1e-3 * np.arange(len(thresholds)))
    cut_steps = np.full(len(thresholds), 1e-8)
    reached = grades[:, None] >= np.arange(1, n_grades)
    # Each threshold is a yes-or-no question; all share the weights.
    for _ in range(rounds):
        scores = np.bincount(row, weights[flat], len(sizes))
        wrong = (reached - OrdinalModel(weights, thresholds).at_least(scores)) / len(grades)
        slope = np.bincount(flat, wrong.sum(axis=1)[row], len(used))
        steps += slope ** 2
        scale = rate / np.sqrt(steps)
        weights = weights + scale * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - scale * sparsity, 0)
        cut = -wrong.sum(axis=0)
        cut_steps += cut ** 2
        thresholds = np.maximum.accumulate(thresholds + rate * cut / np.sqrt(cut_steps))
    table = np.zeros(BUCKETS)
    table[used] = weights
    return OrdinalModel(table, thresholds)


def fit_on(docs: DataFrame, ratings: DataFrame, n_grades: int, limit: int = FIT_ROWS) -> OrdinalModel:
    """Fit on rated documents: ``ratings`` has ``doc_id`` and ``grade`` from 0 up.

    At most ``limit`` ratings are used, chosen by a hash of ``doc_id``; ratings
    without a grade or a document do not count.
    """
    chosen = (ratings.where("doc_id is not null and grade is not null").select("doc_id", "grade")
              .orderBy(F.xxhash64("doc_id"), "grade").limit(limit))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py() or b"").tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(found, pa.binary())],
                                             ["grade", "buckets"])

    rated = (text_bytes(docs).join(F.broadcast(chosen), "doc_id")
             .select(F.col("grade").cast("int"), "text")
             .mapInArrow(extract, "grade int, buckets binary").toArrow())
    grades = rated.column("grade").to_numpy()
    buckets = [np.frombuffer(found.as_py(), dtype=np.int32) for found in rated.column("buckets")]
    return fit(buckets, grades, n_grades)


def grade_documents(docs: DataFrame, model: OrdinalModel, grade: int) -> DataFrame:
    """``docs`` with ``score``, ``expected_grade`` and ``tail_probability`` added.

    The last is the chance of ``grade`` or better. Null texts count as empty; an
    empty text has score 0. All other columns stay, but for earlier ones of these
    three names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            scores = np.array([found.weights[features(text.as_py() or b"")].sum() for text in texts],
                              dtype=np.float64)
            chances = found.at_least(scores)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(scores), pa.array(chances.sum(axis=1)),
                 pa.array(chances[:, grade - 1])], [*batch.schema.names[:-1], *SCORES])

    docs = docs.drop(*SCORES)
    schema = docs.schema
    for name in SCORES:
        schema = schema.add(name, "double")
    return docs.withColumn(free_name(docs, "bytes"), F.col("text").cast("binary")).mapInArrow(score, schema)
