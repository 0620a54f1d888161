"""Groups of near-duplicate documents by way of an LSH forest.

Documents are compared by their sets of word shingles. Equal sets fall into one
class first, and only one document of a class goes on. A signature of minimum
hashes stands for its set. Each tree of the forest sorts the documents by the
signature, starting at another place, so similar documents share a long prefix
and lie side by side. Documents that share at least the first few values form a
region. A small region is compared as it is; a large one is cut along its sorted
order, which puts documents with longer common prefixes together, so the depth
follows the density. Its most central documents go along from block to block.

Signatures only propose neighbourhoods: a block returns as many links as connect
its close documents, one fewer than it has documents at most. Within each
neighbourhood all documents are then compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uvlake.llm.similar_sets import links_within, named_groups, set_classes, set_key, shingles
from uvlake.llm.tables import text_bytes, written

SIMILARITY = 0.75
VALUES = 128
TREES = 16
# Signature values that the documents of a region share at least.
DEPTH = 3
BLOCK = 256
CENTRES = 16
# Signatures of two sets with a similarity of 0.75 agree in fewer places than
# this about once in a hundred thousand times.
PROPOSED = 0.58

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``signature``.

    Both are null for documents without shingles.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 250):
                batch = whole.slice(at, 250)
                sets = [shingles(text.as_py() or b"") for text in batch.column(1)]
                sizes = np.array([len(found) for found in sets])
                full = np.flatnonzero(sizes)
                values = np.zeros((VALUES, len(sets)), dtype=np.uint16)
                if len(full):
                    flat = np.concatenate([sets[k] for k in full])
                    starts = np.cumsum(sizes[full]) - sizes[full]
                    for k, factor in enumerate(_FACTORS):
                        least = np.minimum.reduceat(flat * factor, starts)
                        # The smallest hash has few high bits set; its low ones tell it apart.
                        values[k, full] = (least >> np.uint64(8)).astype(np.uint16)
                rows = np.ascontiguousarray(values.T)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()),
                     pa.array(map(set_key, sets), pa.binary()),
                     pa.array([row.tobytes() if size else None
                               for row, size in zip(rows, sizes, strict=True)], pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "signature"])

    return text_bytes(docs).mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, signature binary")


def _connected(shares: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect all rows which pairs of close ones connect."""
    links, left = [], np.ones(len(shares), dtype=bool)
    for start in range(len(shares)):
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            at = reached.pop()
            near = np.flatnonzero(left & (shares[at] >= PROPOSED))
            left[near] = False
            reached += near.tolist()
            links += [(at, k) for k in near.tolist()]
    return links


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the regions of sorted rows (``region``, ``doc_id``, ``signature``)."""
    region, rows, found = None, [], []

    def block(last: bool) -> None:
        """Compare what is gathered and keep the central rows if the region goes on."""
        nonlocal rows
        if len(rows) > 1:
            values = np.frombuffer(b"".join([row[1] for row in rows]), dtype=np.uint16).reshape(-1, VALUES)
            shares = np.stack([(values == row).mean(axis=1) for row in values])
            found.extend((rows[a][0], rows[b][0]) for a, b in _connected(shares))
            if not last:
                centres = np.argsort(-shares.sum(axis=1), kind="stable")[:CENTRES]
                rows = [rows[k] for k in centres]
        if last:
            rows = []

    def links() -> pa.RecordBatch:
        columns = [pa.array([pick(link) for link in found], pa.int64()) for pick in (min, max)]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, ["a", "b"])

    for batch in batches:
        for key, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if key != region:
                block(last=True)
                region = key
            elif len(rows) >= BLOCK:
                block(last=False)
            rows.append(row)
        yield links()
    block(last=True)
    yield links()


def proposed_links(signed: DataFrame) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of documents that lie close in some tree."""
    width = 2 * DEPTH
    regions = signed.select("doc_id", F.posexplode(F.array(*(
        F.xxhash64(F.lit(tree), F.substring("signature", 1 + tree * width, width))
        for tree in range(TREES)))).alias("tree", "region"))
    crowded = regions.groupBy("region").count().where("count > 1").select("region")
    near = regions.join(crowded, "region").join(signed, "doc_id")
    # From the tree's own place on, so that deeper values follow the shared ones.
    after = F.concat(F.expr(f"substring(signature, 1 + (tree + 1) * {width}, 12)"),
                     F.substring("signature", 1, 12))
    ordered = (near.withColumn("deeper", after).repartitionByRange("region", "deeper")
               .sortWithinPartitions("region", "deeper").select("region", "doc_id", "signature"))
    return ordered.mapInArrow(_propose, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least ``least``; a component is named after its smallest ``doc_id``. Documents
    without words are linked with nothing. ``doc_id`` must be unique and not null.
    Other columns are left out.
    """
    signed = written(signatures(docs), "signatures")
    classes = set_classes(signed)
    first = signed.select("doc_id", "signature").join(classes.select("doc_id").hint("merge"), "doc_id", "left_semi")
    proposed = written(proposed_links(first), "proposed")
    links = written(links_within(docs, proposed, classes, least), "links")
    return named_groups(signed, classes, links)
