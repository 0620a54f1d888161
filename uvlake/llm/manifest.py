"""A Merkle manifest of a table: one hash for all rows, and a proof for each row.

Rows are hashed to leaves. The leaves of each tree (one for each language, say)
are appended in order. An append leaves a few open subtrees, each complete and
smaller than the one before it. Every leaf has a witness: the siblings met on its
way up so far. When two subtrees close into one, each side's root extends the
witnesses of the other side.

Appending goes on in blocks of aligned leaves, side by side. The roots of the
blocks are then appended in the same way, and so on, until one root is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uvlake.llm.tables import written

# A block holds 2 ** LEVELS leaves.
LEVELS = 12


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of a row: each value with its length in bytes in front, ``-`` for a null."""

    def stated(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(stated, values)), 256)


def joined_digest(*digests: str) -> str:
    """SHA-256 of digests given, and joined, as lower-case hexadecimal text."""
    return sha256("".join(digests).encode()).hexdigest()


class Appender:
    """Witnesses and root of leaves that are appended one by one."""

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        # Level, root, first leaf and end of each open subtree.
        self.open: list[tuple[int, str, int, int]] = []

    def _close(self) -> None:
        """Join the last two open subtrees."""
        _, right, middle, end = self.open.pop()
        level, left, first, _ = self.open.pop()
        for witness in self.witnesses[first:middle]:
            witness.append(right)
        for witness in self.witnesses[middle:end]:
            witness.append(left)
        self.open.append((level + 1, joined_digest(left, right), first, end))

    def append(self, leaf: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self.open.append((0, leaf, at, at + 1))
        while len(self.open) > 1 and self.open[-2][0] == self.open[-1][0]:
            self._close()

    def root(self, levels: int) -> str:
        """The root ``levels`` above the leaves; a node without a sibling is hashed alone."""
        while len(self.open) > 1 or self.open[0][0] < levels:
            if len(self.open) > 1 and self.open[-2][0] == self.open[-1][0]:
                self._close()
            else:
                level, digest, first, end = self.open[-1]
                self.open[-1] = (level + 1, joined_digest(digest), first, end)
        return self.open[0][1]


def fold(leaf: str, witness: bytes, places: list[tuple[int, int]]) -> str:
    """The root that a leaf and its witness lead to.

    ``places`` has the place of the leaf in its tree and the size of that tree,
    then the same for the tree's root among the roots, and so on.
    """
    siblings = (witness[at:at + 32].hex() for at in range(0, len(witness), 32))
    for place, size in places:
        while size > 1:
            if place % 2:
                leaf = joined_digest(next(siblings), leaf)
            elif place + 1 < size:
                leaf = joined_digest(leaf, next(siblings))
            else:
                leaf = joined_digest(leaf)
            place, size = place // 2, (size + 1) // 2
    return leaf


def _append_blocks(levels: int):
    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append the leaves of sorted rows (``tree``, ``size``, ``place``, ``digest``) block by block."""
        name, first, size, block = None, 0, 0, Appender()

        def finish() -> pa.RecordBatch:
            count = len(block.witnesses)
            root = block.root(min(levels, (size - 1).bit_length())) if count else None
            return pa.RecordBatch.from_arrays(
                [pa.array([name[0] if count else 0] * count, pa.int64()), pa.array([size] * count, pa.int64()),
                 pa.array(range(first, first + count), pa.int64()),
                 pa.array([bytes.fromhex("".join(witness)) for witness in block.witnesses], pa.binary()),
                 pa.array([root] * count, pa.string())],
                ["tree", "size", "place", "witness", "root"])

        for batch in batches:
            for tree, leaves, place, digest in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (tree, place >> levels) != name:
                    yield finish()
                    name, first, size, block = (tree, place >> levels), place, leaves, Appender()
                block.append(digest)
        yield finish()

    return append


def _witnesses(leaves: DataFrame, largest: int, levels: int) -> DataFrame:
    """``tree``, ``size``, ``place``, ``witness`` and ``root`` of each leaf.

    ``leaves`` has ``tree``, ``size`` (of the tree), ``place`` and ``digest``.
    """
    size, block = 1 << levels, F.shiftright("place", levels).alias("block")
    appended = written(leaves.repartition("tree", block).sortWithinPartitions("tree", "place")
                       .select("tree", "size", "place", "digest").mapInArrow(
                           _append_blocks(levels), "tree long, size long, place long, witness binary, root string"), "appended")
    if largest <= size:
        return appended
    roots = appended.where(F.col("place") % size == 0).select(
        "tree", F.ceil(F.col("size") / size).alias("size"), block.alias("place"), F.col("root").alias("digest"))
    above = _witnesses(roots, -(-largest // size), levels).select(
        "tree", F.col("place").alias("block"), F.col("witness").alias("above"), F.col("root").alias("top"))
    return appended.withColumn("block", block).join(above, ["tree", "block"]).select(
        "tree", "size", "place", F.concat("witness", "above").alias("witness"), F.col("top").alias("root"))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place (from 0) in the given order, nulls first."""
    # The identifier counts on within a partition and has the partition in its high bits.
    ranged = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy(part.alias("part")).count()
              .select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    return (ranged.withColumn("part", part).join(F.broadcast(before), "part")
            .withColumn("at", F.col("before") + F.col("at") - F.shiftleft("part", 33)).drop("part", "before"))


def build_manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The proof of each row of ``leaves`` (``tree``, ``key``, ``leaf`` and any others).

    The leaves of a tree ascend by ``key``, rows with equal keys by ``leaf``. The
    roots of the trees (``subroot``), in ascending order of ``tree``, are the leaves
    of one more tree with the ``root``. Nulls come first and are a tree, or a key,
    like any other. Added are ``subroot``, ``root``, ``witness`` (the siblings of 32
    bytes each, from the leaf up) and ``places`` for checking it. An empty table
    has no rows. Names of the added columns are taken over from equal ones.
    """
    added = ("subroot", "root", "witness", "places", "at", "first", "size")
    leaves = leaves.drop(*added)
    rows = written(_numbered(written(leaves, "leaves"), "tree", "key", "leaf"), "numbered")
    trees = written(rows.groupBy(F.col("tree").alias("name")).agg(F.min("at").alias("first"), F.count("*").alias("size")), "trees")
    largest, count = trees.agg(F.max("size"), F.count("*")).first()
    placed = rows.join(trees, F.col("tree").eqNullSafe(F.col("name"))).select(
        F.col("first").alias("tree"), "size", (F.col("at") - F.col("first")).alias("place"), F.col("leaf").alias("digest"))
    low = _witnesses(placed, largest or 0, levels)
    roots = _numbered(low.where("place = 0").select(F.col("tree").alias("first"), F.col("root").alias("digest")), "first")
    roots = written(roots, "subroots")
    high = _witnesses(roots.select(F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"),
                                   F.col("at").alias("place"), "digest"), count, levels)
    tops = (roots.join(high.select(F.col("place").alias("at"), F.col("witness").alias("above"),
                                   F.col("root").alias("top")), "at")
            .select(F.col("first").alias("tree"), F.col("at").alias("nth"), "above", "top"))
    long = F.lit(count).cast("long")
    proofs = low.join(tops, "tree").select(
        (F.col("tree") + F.col("place")).alias("at"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("witness", "above").alias("witness"), F.array("place", "size", "nth", long).alias("places"))
    return rows.join(proofs, "at").drop("at")


def folded_root(manifest: DataFrame, leaf: str) -> DataFrame:
    """``manifest`` with ``folded_root``: where each row's proof leads from the column ``leaf``."""
    others = [name for name in manifest.columns if name not in ("witness", "places", "folded_root")]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fold(start, witness, list(zip(places[::2], places[1::2], strict=True)))
                     for start, witness, places in zip(*(batch.column(name).to_pylist()
                                                         for name in (leaf, "witness", "places")), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), pa.array(found, pa.string())],
                                             [*others, "folded_root"])

    schema = reduce(lambda made, name: made.add(manifest.schema[name]), others, type(manifest.schema)())
    return manifest.mapInArrow(check, schema.add("folded_root", "string"))
