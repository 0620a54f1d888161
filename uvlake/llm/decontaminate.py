"""Find and remove passages of evaluation benchmarks in training documents.

The normalised word windows of the benchmark go to every worker as a hash set.
A worker scans all windows of its documents against it and compares the words
of each match, so a clash of hashes never counts. A benchmark too large for one
broadcast is scanned in blocks of items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uvlake.llm.tables import text_bytes, written

WINDOW_WORDS = 10
# Windows in one broadcast: about 100 MB in each worker.
BROADCAST_WINDOWS = 200_000

HITS = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"

# Letters A-Z become lower case; other ASCII characters except digits separate words.
_WORD_BYTES = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A
    else byte if byte >= 0x80 or 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A
    else 0x20 for byte in range(256))
_WORD = re.compile(rb"[^ ]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """Normalised words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


class WindowSet:
    """The windows of some benchmark items, found by hash and confirmed by word."""

    def __init__(self, items: list[tuple[str, bytes]], size: int = WINDOW_WORDS):
        self._words: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self._words.setdefault(word, len(self._words) + 1) for word in words_of(text)]
            length = min(size, len(ids))
            for at in range(len(ids) - length + 1 if ids else 0):
                found.setdefault(tuple(ids[at:at + length]), set()).add(item)
        self._items = found
        self._hashes = {
            length: np.unique(self._hash(np.array([w for w in found if len(w) == length]).T))
            for length in {len(window) for window in found}}

    @staticmethod
    def _hash(columns) -> np.ndarray:
        total = np.zeros(len(columns[0]), dtype=np.uint64)
        for column in columns:
            total = (total ^ column.astype(np.uint64)) * _MIX
            total ^= total >> np.uint64(29)
        return total

    def scan(self, texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """Per text: number of words, which of them are hit (or nothing), items found."""
        known = self._words.get
        ids, sizes = [], []
        for text in texts:
            words = words_of(text)
            ids += [known(word, 0) for word in words]
            ids.append(0)
            sizes.append(len(words))
        ids = np.array(ids, dtype=np.int64)
        ends = np.cumsum(np.array(sizes) + 1)
        # How many known words follow each other up to each place.
        unknown = np.where(ids == 0, np.arange(len(ids)), 0)
        run = np.arange(len(ids)) - np.maximum.accumulate(unknown)
        run[: ids.argmin()] += 1
        hits: dict[int, list[tuple[int, int, set[str]]]] = {}
        for length, hashes in self._hashes.items():
            starts = np.flatnonzero(run >= length) - length + 1
            if not len(starts):
                continue
            match = np.isin(self._hash([ids[starts + k] for k in range(length)]), hashes)
            for start in starts[match].tolist():
                items = self._items.get(tuple(ids[start:start + length].tolist()))
                if items:
                    text = int(np.searchsorted(ends, start, side="right"))
                    hits.setdefault(text, []).append((start, length, items))
        for text, size in enumerate(sizes):
            hit, items = np.zeros(size if text in hits else 0, dtype=bool), set()
            first = int(ends[text]) - size - 1
            for start, length, names in hits.get(text, ()):
                hit[start - first:start - first + length] = True
                items |= names
            yield size, hit, items


def _stretches(hit: np.ndarray) -> list[dict[str, int]]:
    """Word ranges of consecutive hits, end exclusive."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    return [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]


def _scan_block(docs: DataFrame, items: list[tuple[str, bytes]], size: int) -> DataFrame:
    spark = docs.sparkSession
    windows = spark.sparkContext.broadcast(WindowSet(items, size))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = spans_type()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [text.as_py() or b"" for text in batch.column(1)]
                rows = [(n, int(hit.sum()), sorted(found), _stretches(hit))
                        for n, hit, found in windows.value.scan(texts)]
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(column, kind)
                                        for column, kind in zip(columns, kinds, strict=True))],
                    ["doc_id", "n_words", "n_hit", "items", "spans"])

    return text_bytes(docs).mapInArrow(scan, HITS)


def spans_type() -> tuple[pa.DataType, ...]:
    return (pa.int64(), pa.int64(), pa.list_(pa.string()),
            pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def _merge(blocks: DataFrame) -> DataFrame:
    """One row per document from the rows of several blocks."""
    joined = blocks.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    # Overlapping spans of different blocks become one.
    empty = F.array().cast("array<struct<start:int,end:int>>")
    merged = F.aggregate("spans", empty, lambda done, span: F.when(
        (F.size(done) > 0) & (span["start"] <= F.element_at(done, -1)["end"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"),
            F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(span))))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return (joined.withColumn("spans", merged)
            .select("doc_id", "n_words", hit.alias("n_hit"), "items", "spans"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                       limit: int = BROADCAST_WINDOWS) -> DataFrame:
    """Per document: words, words hit, benchmark items found, and hit word ranges.

    A word is hit if it lies in an occurrence of ``size`` consecutive words of an
    item; an item with fewer words is one window. Null texts have no words, and
    items without an id or words are never found. Each row of ``docs`` gives one row.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    # A text of n bytes has at most (n + 1) / 2 words, and no more windows.
    most = items.agg(F.sum((F.length("text") + 1) / 2)).first()[0] or 0
    n_blocks = max(1, int(-(-most // limit)))
    if n_blocks == 1:
        return _scan_block(docs, [(row.item, bytes(row.text)) for row in items.collect()], size)
    # Rows may share a doc_id, so each gets a number of its own until all blocks are scanned.
    rows = written(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "documents")
    numbered = rows.select(F.col("row").alias("doc_id"), "text")
    blocks = None
    for block in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        found = _scan_block(numbered, [(row.item, bytes(row.text)) for row in own], size)
        blocks = found if blocks is None else blocks.unionByName(found)
    return rows.select("row", "doc_id").join(_merge(blocks).withColumnRenamed("doc_id", "row"), "row").drop("row")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    found = find_contamination(docs, benchmark, size).where("n_hit > 0").select("doc_id")
    return docs.join(found, "doc_id", "left_anti")


def cut_spans(text: bytes | None, spans: list[tuple[int, int]]) -> str | None:
    """The text without the words in ``spans`` and what separates them."""
    if text is None or not spans:
        return None if text is None else text.decode("utf-8", "replace")
    words = list(_WORD.finditer(text.translate(_WORD_BYTES)))
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:words[start].start()])
        at = words[end - 1].end()
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")
