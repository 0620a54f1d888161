"""Similarity joins on made-up texts, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from uvlake.llm.count_tree_join import similar_documents, slice_keys
from uvlake.llm.near_duplicates import near_duplicate_groups
from uvlake.llm.similar_sets import CountTree, group_counts, in_blocks, spanning_links

SCHEMA = "doc_id long, text string"


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = "".join(char.lower() if char.isascii() else char for char in text or "").split()
    size = min(5, len(words))
    return {tuple(words[at:at + size]) for at in range(len(words) - size + 1)} if words else set()


def all_pairs(texts: list[str | None], percent: int) -> list[tuple[int, int]]:
    """Set size and smallest linked document of each text."""
    sets, up = [shingle_set(text) for text in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and up[a] != up[b] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(up[a], up[b]), min(up[a], up[b])
                up = [new if k == old else k for k in up]
    return list(zip(map(len, sets), up, strict=True))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Families of near copies of many lengths, with ties, nulls and odd white space."""
    rng, found = random.Random(3), [None, "", " \t", "a b c", "A  b\nC", "É b c", "one"]
    for _ in range(60):
        base = [str(rng.randrange(5000)) for _ in range(rng.choice([3, 6, 8, 12, 20, 30, 36, 45, 70, 150, 400]))]
        found.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(max(2, len(base) // 25 + 1))):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randrange(2)] = [f"new{rng.randrange(999)}"]
            found.append(" ".join(copy))
    rng.shuffle(found)
    return found


@pytest.mark.parametrize("join, percent", [(similar_documents, 80), (near_duplicate_groups, 75)])
def test_groups_equal_those_of_all_pairs(spark, texts, join, percent):
    docs = spark.createDataFrame([(k, text, 1, "x") for k, text in enumerate(texts)],
                                 f"{SCHEMA}, n_shingles int, place string")
    rows = join(docs).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in rows] == all_pairs(texts, percent)
    assert join(docs.limit(0)).count() == 0


def test_a_large_family_is_compared_in_blocks(spark, monkeypatch):
    from uvlake.llm import similar_sets
    monkeypatch.setattr(similar_sets, "PIECE", 5_000)
    rng, base = random.Random(7), [str(k) for k in range(200)]
    texts = [" ".join(f"new{k}x{at}" if at in changed else word for at, word in enumerate(base))
             for k in range(300) for changed in [set(rng.sample(range(200), 4))]]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    rows = similar_documents(docs, 75).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in rows] == all_pairs(texts, 75)
    members = docs.selectExpr("1L place", "doc_id", "196L n_shingles")
    sizes = [row["count"] for row in in_blocks(members).groupBy("block").count().collect()]
    assert len(sizes) > 3 and max(sizes) < 120


def test_similar_sets_share_a_slice():
    rng = np.random.default_rng(1)
    for size in (4, 9, 26, 31, 33, 60, 64, 130, 1000):
        for _ in range(40):
            one = np.unique(rng.integers(1, 1 << 63, size, dtype=np.uint64))
            changed = size * 20 // 80 if size < 20 else size // 9
            other = np.unique(np.concatenate([one[changed:], rng.integers(1, 1 << 63, changed * (changed < size // 9 + 1) // 2, dtype=np.uint64)]))
            common = len(np.intersect1d(one, other))
            if 100 * common >= 80 * (len(one) + len(other) - common):
                assert len(np.intersect1d(slice_keys(one), slice_keys(other)))


def test_the_tree_finds_what_a_scan_finds():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 1 << 12, rng.integers(1, 60), dtype=np.uint64)) for _ in range(500)]
    points = np.stack([group_counts(found) for found in sets])
    tree = CountTree(points, 0.4)
    for point in points[:50]:
        shared = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(1.4 * shared >= 0.4 * (points.sum(axis=1) + point.sum()) - 1e-6)
        assert sorted(tree.near(point)) == expected.tolist()
    # One link fewer than sets in each connected part.
    links = spanning_links(points, 0.1, sets)
    assert len({frozenset(link) for link in links}) == len(links) < len(sets)
