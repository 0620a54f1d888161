"""Join of documents on the Jaccard similarity of their word n-grams.

Shingles are hashed into groups, and a document's counts per group are a point.
What two documents can share is bounded by the sum of the smaller count of each
group, for points as well as for the boxes of an R-tree over them. Pairs that pass
the bound are compared on their full sets.

One tree over the whole corpus would have to be searched everywhere, so the
documents are dealt out first, without losing a pair. Each set is hashed into more
slices than two similar sets can have differences. Some slices are then equal in
both, and it is enough to look at the few that hold the most shingles. Documents
that share one of those make a bucket, and each bucket has a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uvlake.llm.similar_sets import (
    GROUPS,
    block_links,
    group_counts,
    in_blocks,
    links_within,
    named_groups,
    set_classes,
    set_key,
    shingles,
    spanning_links,
)
from uvlake.llm.tables import text_bytes, written

PERCENT = 80
# Sets below this size have one slice for each shingle.
SMALL = 32
# Parts in which documents are dealt out by their keys, one after the other.
KEY_PARTS = 4

_ODD = np.uint64(0xD6E8FEB86659FD93)


def slice_keys(found: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of which two sets share at least one if they are similar enough.

    A set of n shingles differs from a similar one in at most d = n (1 - t) / t
    places, so all but d of its slices are equal in both. Of the slices in any
    order that depends on their content alone, the first d + 1 of both sets then
    have one in common. The number of slices is fixed for sizes between two powers
    of two; a set whose partner may belong to the next range is sliced for both.
    """
    differences = len(found) * (100 - percent) // percent
    top = max(SMALL, 1 << len(found).bit_length())
    tops = [top, 2 * top] if len(found) * 100 >= top * percent else [top]
    keys = []
    for top in tops:
        if top == SMALL:
            sums, loads = found * _ODD, np.ones(len(found), dtype=np.uint64)
        else:
            place = (found >> np.uint64(24)) % np.uint64(top * 2 // 5)
            order = np.argsort(place)
            starts = np.flatnonzero(np.diff(place[order], prepend=np.uint64(top)))
            sums = np.add.reduceat(found[order] * _ODD, starts) * _ODD
            loads = np.diff(starts, append=len(found)).astype(np.uint64)
        rank = (np.minimum(loads, np.uint64(255)) << np.uint64(56)) | ((sums + np.uint64(top)) * _ODD >> np.uint64(8))
        keys.append(np.sort(rank)[-differences - 1:])
    return np.concatenate(keys).view(np.int64)


def _sign(percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 250):
                batch = whole.slice(at, 250)
                sets = [shingles(text.as_py() or b"") for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(found) for found in sets], pa.int64()),
                     pa.array(map(set_key, sets), pa.binary()),
                     pa.array([group_counts(found).tobytes() for found in sets], pa.binary()),
                     pa.array([slice_keys(found, percent) if len(found) else None for found in sets],
                              pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "counts", "slices"])

    return sign


def _crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (``place``, ``doc_id``) of the keys that several documents share.

    Input rows (``key``, ``doc_id``) are sorted. Keys shared by the same documents
    get the same ``place``.
    """
    keys, docs = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def shared(keys: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        sizes = np.diff(starts, append=len(keys))
        mixed = docs.astype(np.uint64) * _ODD
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
        place = np.add.reduceat(mixed, starts) if len(keys) else mixed
        often = np.repeat(sizes > 1, sizes)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(place.view(np.int64), sizes)[often]), pa.array(docs[often])], ["place", "doc_id"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        docs = np.concatenate([docs, batch.column(1).to_numpy()])
        # The last key may go on in the next batch.
        end = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        yield shared(keys[:end], docs[:end])
        keys, docs = keys[end:], docs[end:]
    yield shared(keys, docs)


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` in a hundred. A text of fewer words is one
    shingle. ``component_id`` is the smallest ``doc_id`` that links lead to.
    Null and empty texts, or texts without words, are linked with nothing. Copies
    are linked like any others. ``doc_id`` must be unique and not null. Other
    columns are left out, whatever their names.
    """
    signed = written(text_bytes(docs).mapInArrow(
        _sign(percent),
        "doc_id long, n_shingles long, set_key binary, counts binary, slices array<long>"), "points")
    classes = set_classes(signed)

    def shared(part: int) -> DataFrame:
        keys = F.filter("slices", lambda key: F.pmod(key, F.lit(KEY_PARTS)) == part).alias("keys")
        first = signed.select("doc_id", keys).join(classes.select("doc_id").hint("merge"), "doc_id", "left_semi")
        return (first.select(F.explode("keys").alias("key"), "doc_id")
                .repartition("key").sortWithinPartitions("key")
                .mapInArrow(_crowded, "place long, doc_id long").distinct())

    # Keys take more room than the texts, so they are dealt out in several parts.
    crowded = written(shared(0), "crowded", map(shared, range(1, KEY_PARTS)))
    members = written(crowded.distinct().join(classes.select("doc_id", "n_shingles"), "doc_id"), "buckets")
    points = (in_blocks(members).join(signed.select("doc_id", "counts"), "doc_id")
              .repartition("block").sortWithinPartitions("block").select("block", "doc_id", "counts"))

    def compare(counts: list[bytes]) -> list[tuple[int, int]]:
        return spanning_links(np.frombuffer(b"".join(counts), dtype=np.uint32).reshape(-1, GROUPS), percent / 100)

    proposed = written(points.mapInArrow(block_links(compare), "a long, b long").distinct(), "proposed")
    links = written(links_within(docs, proposed, classes, percent / 100), "links")
    return named_groups(signed, classes, links)
