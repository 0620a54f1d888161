"""Merkle manifests against a plain tree built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest

from uvlake.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[at:at + 2]) for at in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [2, 12])
def test_every_row_proves_its_place(spark, levels):
    rows = [(k, f"text {k}", lang, None) for k in range(150) for lang in [None, "é", "en", "en", "de"][k % 5:k % 5 + 1]]
    rows += [(7, "text 7", "en", None), (7, "again", "en", None), (None, None, "en", None), (200, "alone", "zz", None)]
    leaves = spark.createDataFrame(rows, "key long, text string, tree string, root string").select(
        "key", "tree", "root", manifest.leaf_digest("key", "text").alias("leaf"))
    found = manifest.folded_root(manifest.build_manifest(leaves, levels), "leaf").collect()
    assert len(found) == len(rows)

    def stated(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees: dict = {}
    for key, text, tree, _ in rows:
        trees.setdefault(tree, []).append((key is not None, key, digest(stated(key), stated(text))))
    order = sorted(trees, key=lambda tree: (tree is not None, (tree or "").encode()))
    roots = {tree: plain_root([leaf for *_, leaf in sorted(trees[tree])]) for tree in order}
    root = plain_root([roots[tree] for tree in order])
    assert {(row.tree, row.subroot) for row in found} == set(roots.items())
    assert {row.root for row in found} == {row.folded_root for row in found} == {root}


def test_an_altered_row_is_found(spark):
    rows = spark.range(10).selectExpr("id key", "'a' tree").withColumn("leaf", manifest.leaf_digest("key"))
    proofs = manifest.build_manifest(rows)
    altered = proofs.selectExpr("*", "if(key = 3, sha2('other', 256), leaf) presented")
    wrong = manifest.folded_root(altered, "presented").where("folded_root != root")
    assert [row.key for row in wrong.collect()] == [3]
    assert manifest.folded_root(manifest.build_manifest(rows.limit(0)), "leaf").count() == 0
