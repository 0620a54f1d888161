"""Token files in Simple-8b: each 64-bit word says how many ids it holds.

The top four bits of a word select how many ids share its other 60 bits and how
wide each one is. Ids come in blocks; a block starts a new word, and the index
of its first word is kept, so blocks decode independently and with whole-array
operations. An id of more than 60 bits is an escape: selector 0, followed by a
word that holds the id itself.

The files are a Parquet table with one row per document: the number of the file,
the ids before the document in that file, the number of its ids, the packed words
and the index of each block's first word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uvlake.llm.tables import decoded, text_bytes
from uvlake.llm.vocabulary import token_ids

BLOCK = 256
ESCAPE = 0
# How many ids a word holds and how many bits each has, by selector from 1 on.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS

TOKENS = "doc_id long, part int, start long, n_tokens long, words binary, blocks binary"


def _bit_lengths(ids: np.ndarray) -> np.ndarray:
    """Bits that each id needs, at least 1; 64 stands for more than 60."""
    # The exponent of the upper 32 bits, or of the lower ones where those are zero.
    high = ids >> np.uint64(32)
    lengths = np.frexp((ids & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]
    if high.any():
        lengths = np.where(high > 0, 32 + np.frexp(high.astype(np.float64))[1], lengths)
    lengths = np.maximum(lengths, 1).astype(np.uint8)
    lengths[lengths > 60] = 64
    return lengths


def _selectors(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The selector that packs most ids from each position on, within its block."""
    lengths = _bit_lengths(ids)
    best = np.full(len(ids), len(COUNTS), dtype=np.uint8)
    best[lengths == 64] = ESCAPE
    room = np.minimum(ends - np.arange(len(ids)), 255).astype(np.uint8)
    widest, reach = lengths, 1
    for selector in range(len(COUNTS) - 1, 0, -1):
        count, width = int(COUNTS[selector - 1]), int(WIDTHS[selector - 1])
        if count > len(ids):
            break
        # Widest id among the next ``count``, from two overlapping shorter stretches.
        while reach < count:
            step = min(reach, count - reach)
            longer = np.full(len(ids), 255, dtype=np.uint8)
            longer[:-step] = np.maximum(widest[:-step], widest[step:])
            widest, reach = longer, reach + step
        fits = (widest <= width) & (room >= count)
        if not fits.any():
            break
        best[fits] = selector
    return best


def encode(ids: np.ndarray, sizes: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the ids of several documents, ``sizes`` giving how many each has.

    Returns the words, the first word of every block, and the number of blocks of
    each document.
    """
    ids = ids.astype(np.uint64)
    blocks = -(-sizes // block)
    document = np.repeat(np.arange(len(sizes)), blocks)
    nth = np.arange(len(document)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    first = np.repeat(np.cumsum(sizes) - sizes, blocks) + nth * block
    last = np.minimum(first + block, np.cumsum(sizes)[document])
    selector = _selectors(ids, np.repeat(last, last - first))
    steps = np.concatenate(([1], COUNTS))[selector]
    # All blocks advance together, one word each at a time.
    starts, owner, at, active = [], [], first, np.arange(len(first))
    while len(active):
        starts.append(at)
        owner.append(active)
        at = at + steps[at]
        going = at < last[active]
        at, active = at[going], active[going]
    starts = np.concatenate(starts) if starts else np.zeros(0, dtype=np.int64)
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    owner = np.concatenate(owner)[order] if owner else starts
    kinds = selector[starts]
    taken = 1 + (kinds == ESCAPE)
    place = np.cumsum(taken) - taken
    words = np.zeros(int(taken.sum()), dtype=np.uint64)
    for kind in np.unique(kinds):
        rows = np.flatnonzero(kinds == kind)
        if kind == ESCAPE:
            words[place[rows] + 1] = ids[starts[rows]]
            continue
        count, width = int(COUNTS[kind - 1]), int(WIDTHS[kind - 1])
        packed = np.full(len(rows), int(kind) << 60, dtype=np.uint64)
        for k in range(count):
            packed |= ids[starts[rows] + k] << np.uint64(k * width)
        words[place[rows]] = packed
    opens = np.searchsorted(owner, np.arange(len(first)))
    return words, place[opens] if len(first) else place, blocks


def decode(words: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks, as unsigned 64-bit integers."""
    kinds = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(0, dtype=np.int64)
    if (kinds == ESCAPE).any():
        # The word after an escape is data, whatever its top bits are.
        raw, skip = [], -1
        for at in np.flatnonzero(kinds == ESCAPE):
            if at != skip:
                raw.append(at)
                skip = at + 1
        raw = np.array(raw)
        kinds[raw + 1] = -1
    counts = np.concatenate(([1], COUNTS, [0]))[kinds]
    place = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), dtype=np.uint64)
    ids[place[raw]] = words[raw + 1]
    for kind in np.unique(kinds[kinds > 0]):
        rows = np.flatnonzero(kinds == kind)
        count, width = int(COUNTS[kind - 1]), int(WIDTHS[kind - 1])
        mask = np.uint64((1 << width) - 1)
        for k in range(count):
            ids[place[rows] + k] = (words[rows] >> np.uint64(k * width)) & mask
    return ids


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode every text and write token files to the new folder ``path``.

    Documents are written in ascending ``doc_id`` order, within and across
    files. A null text counts as empty; each document ends with ``end_id``.
    Columns other than ``doc_id`` and ``text`` are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = token_ids(tokenizer).encode_all
        part, total = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids, sizes = encode_all(decoded(batch.column(1)), end_id)
                words, opens, blocks = encode(ids, sizes)
                bounds = np.concatenate(([0], np.cumsum(blocks)))
                edges = np.append(opens, len(words))[bounds]
                starts = total + np.cumsum(sizes) - sizes
                total += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(sizes), part, dtype=np.int32)),
                     pa.array(starts), pa.array(sizes),
                     pa.array([words[a:b].astype("<u8").tobytes()
                               for a, b in zip(edges, edges[1:], strict=False)]),
                     pa.array([(opens[a:b] - opens[a]).astype("<u4").tobytes()
                               for a, b in zip(bounds, bounds[1:], strict=False)])],
                    ["doc_id", "part", "start", "n_tokens", "words", "blocks"])

    ordered = text_bytes(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, TOKENS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(TOKENS).parquet(path)
    # One row per file says how many ids all files before it hold.
    files = (stored.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens")).alias("total"))
             .select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total"))
                     .alias("before")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sizes = batch.column("n_tokens").to_numpy()
                packed = b"".join(batch.column("words").to_pylist())
                ids = decode(np.frombuffer(packed, dtype="<u8")).astype("<u4")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in ("doc_id", "part", "start", "n_tokens")),
                     pa.array([ids[end - size:end].tobytes()
                               for size, end in zip(sizes, ends, strict=True)])],
                    ["doc_id", "part", "start", "n_tokens", "ids"])

    ids = stored.drop("blocks").mapInArrow(
        unpack, "doc_id long, part int, start long, n_tokens long, ids binary")
    return (ids.join(F.broadcast(files), "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"))
