"""Shingle sets of documents, and the exact links between those that may be similar.

Operators that look for near duplicates differ in how they find documents worth
comparing. What they share is here: the shingle sets, classes of equal sets, and
the comparison of full sets within neighbourhoods of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uvlake.llm.components import components
from uvlake.llm.tables import text_bytes, written

SHINGLE_WORDS = 5
# Groups that shingles are hashed into; a set's counts per group are its point.
GROUPS = 64
# Points, or boxes, that one box of the tree encloses.
FAN = 32
# Shingles on one side of a comparison; a short document counts as one of 100.
PIECE = 400_000
# Parts in which the texts to compare are looked up, one after the other.
TEXT_PARTS = 4

_LOWER = bytes(byte + 32 if 0x41 <= byte <= 0x5A else byte for byte in range(256))
_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(SHINGLE_WORDS)], dtype=np.uint64)


class _WordHashes(dict):
    """64-bit hashes of words, for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingles(text: bytes) -> np.ndarray:
    """Distinct hashes of the five-word shingles of a UTF-8 text, ascending.

    A text of fewer words is one shingle; one without words has none.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total += hashes[k:len(words) - size + 1 + k] * _POWERS[k]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    total ^= total >> np.uint64(29)
    return np.unique(total)


def set_key(found: np.ndarray) -> bytes | None:
    """Equal for equal sets; null for the empty one."""
    return xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None


def group_counts(found: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall into each group."""
    return np.bincount((found & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS).astype(np.uint32)


def _packed(points: np.ndarray) -> np.ndarray:
    """The rows of ``points`` in an order that puts close ones side by side."""
    ready, waiting = [], [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= FAN:
            ready.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        # Whole boxes on the one side, so that later ones stay aligned.
        half = -(-len(rows) // (2 * FAN)) * FAN
        rows = rows[np.argsort(points[rows, widest], kind="stable")]
        waiting += [rows[half:], rows[:half]]
    return np.concatenate(ready)


class CountTree:
    """An R-tree over group counts that finds the sets similar enough to a given one.

    Two sets share at most the sum of the smaller count of each group. A box keeps
    the largest count of each group and the smallest set size below it, so the same
    sum also bounds what any set in the box can share.
    """

    def __init__(self, points: np.ndarray, least: float):
        self.least, self.order = least, _packed(points)
        self.levels = [points[self.order]]
        self.sizes = [self.levels[0].sum(axis=1, dtype=np.int64).astype(float)]
        while len(self.levels[-1]) > FAN:
            starts = np.arange(0, len(self.levels[-1]), FAN)
            self.levels.append(np.maximum.reduceat(self.levels[-1], starts))
            self.sizes.append(np.minimum.reduceat(self.sizes[-1], starts))

    def near(self, point: np.ndarray) -> np.ndarray:
        """Rows of all points that may reach the least similarity with ``point``."""
        size, at = int(point.sum(dtype=np.int64)), np.arange(len(self.levels[-1]))
        for level in range(len(self.levels) - 1, -1, -1):
            shared = np.minimum(self.levels[level][at], point).sum(axis=1, dtype=np.int64)
            at = at[shared * (1 + self.least) >= self.least * (size + self.sizes[level][at]) - 1e-6]
            if level:
                at = (at[:, None] * FAN + np.arange(FAN)).ravel()
                at = at[at < len(self.levels[level - 1])]
        return self.order[at]


def _similar(one: np.ndarray, others: list[np.ndarray], least: float) -> np.ndarray:
    """Which of the ``others`` have at least that Jaccard similarity with ``one``."""
    flat = np.concatenate(others)
    sizes = np.array([len(found) for found in others])
    hit = one[np.minimum(np.searchsorted(one, flat), len(one) - 1)] == flat
    common = np.add.reduceat(hit, np.cumsum(sizes) - sizes, dtype=np.int64)
    return common >= least * (len(one) + sizes - common) - 1e-9


def spanning_links(points: np.ndarray, least: float, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Pairs of rows that connect just what all similar pairs would connect.

    With ``sets``, similar means similar in full; without, as far as the counts tell.
    There is one pair fewer than rows in each connected part.
    """
    links, left = [], np.ones(len(points), dtype=bool)
    rows, tree = np.arange(len(points)), CountTree(points, least)
    for start in range(len(points)):
        if not left[start]:
            continue
        left[start] = False
        reached = [start]
        while reached:
            at = reached.pop()
            near = rows[tree.near(points[at])]
            near = near[left[near]]
            if sets is not None:
                near = np.concatenate([near[:0], *(
                    part[_similar(sets[at], [sets[k] for k in part], least)]
                    for part in (near[k:k + 256] for k in range(0, len(near), 256)))])
            left[near] = False
            reached += near.tolist()
            links += [(at, k) for k in near.tolist()]
            if len(near) and 2 * np.count_nonzero(left) < len(rows):
                rows = np.flatnonzero(left)
                if not len(rows):
                    return links
                tree = CountTree(points[rows], least)
    return links


def in_blocks(members: DataFrame) -> DataFrame:
    """``block`` and ``doc_id``: blocks in which any two members of a ``place`` meet.

    ``members`` has ``place``, ``doc_id`` and ``n_shingles``. Places with one member
    go. A large place is cut into pieces, and every two of them make a block, so no
    task holds more than two pieces.
    """
    weight = F.greatest("n_shingles", F.lit(100))
    sizes = (members.groupBy("place").agg(F.ceil(F.sum(weight) / PIECE).alias("pieces"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    others = F.expr("filter(sequence(0, pieces - 1), other -> other != piece or pieces = 1)")
    return (members.join(sizes, "place").withColumn("piece", F.expr("pmod(xxhash64(doc_id), pieces)"))
            .select("place", "doc_id", "piece", F.explode(others).alias("other"))
            .select(F.xxhash64("place", F.least("piece", "other"), F.greatest("piece", "other")).alias("block"),
                    "doc_id"))


def block_links(compare: Callable[[list], list[tuple[int, int]]]):
    """A task that finds links in each block of sorted rows (``block``, ``doc_id``, a value).

    ``compare`` gets the values of a block and returns pairs of their places.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, ids, values, links = None, [], [], []

        def finish() -> None:
            if len(ids) > 1:
                links.extend((ids[a], ids[b]) for a, b in compare(values))
            ids.clear()
            values.clear()

        def found() -> pa.RecordBatch:
            columns = [pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)]
            links.clear()
            return pa.RecordBatch.from_arrays(columns, ["a", "b"])

        for batch in batches:
            for block, doc, value in zip(*batch.columns, strict=True):
                if block.as_py() != name:
                    finish()
                    name = block.as_py()
                ids.append(doc.as_py())
                values.append(value.as_py())
            yield found()
        finish()
        yield found()

    return search


def links_within(docs: DataFrame, proposed: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Links of documents with a Jaccard similarity of at least ``least``.

    The links ``proposed`` (``a``, ``b``) make neighbourhoods. In each of them all
    documents are compared on their full sets, and as many links are returned as
    it takes to connect what is connected.
    """
    members = components(proposed).select(F.col("node").alias("doc_id"), F.col("component").alias("place"))
    blocks = in_blocks(members.join(classes.select("doc_id", "n_shingles"), "doc_id"))
    blocks, texts = written(blocks, "blocks"), text_bytes(docs)

    def wanted(part: int) -> DataFrame:
        # Sorted merges on every input: how much is shuffled follows the corpus.
        return (texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(TEXT_PARTS)) == part)
                .join(blocks.hint("merge"), "doc_id").select("block", "doc_id", "text"))

    compared = (written(wanted(0), "wanted", map(wanted, range(1, TEXT_PARTS)))
                .repartition("block").sortWithinPartitions("block"))

    def compare(texts: list[bytes | None]) -> list[tuple[int, int]]:
        sets = [shingles(text or b"") for text in texts]
        return spanning_links(np.stack([group_counts(found) for found in sets]), least, sets)

    return compared.mapInArrow(block_links(compare), "a long, b long")


def set_classes(signed: DataFrame) -> DataFrame:
    """One row for each set in ``signed``: its ``set_key``, smallest ``doc_id`` and size."""
    return written(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")), "classes")


def named_groups(signed: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of all documents, copies included."""
    groups = components(links).select(F.col("node").alias("first"), F.col("component").alias("group"))
    group: Column = F.coalesce("group", "first").alias("group")
    named = classes.select("set_key", F.col("doc_id").alias("first")).join(groups, "first", "left").select("set_key", group)
    return (signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id")))
