"""The Merkle manifest against brute force.  All rows are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tidemark.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf the steps to it."""
    steps, own = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(own):
            run = leaves[place // 3 * 3 :][:3]
            run[place % 3] = "*"
            steps[i].append("".join(run))
            own[i] = place // 3
        leaves = [sha("".join(leaves[i : i + 3])) for i in range(0, len(leaves), 3)]
    return leaves[0], steps


@pytest.mark.parametrize("levels", range(1, 8))
def test_addresses_fill_the_storage_and_keep_subtrees_together(levels):
    found = [manifest.address(d, np.arange(3**d), levels) for d in range(levels)]
    assert sorted(np.concatenate(found).tolist()) == list(range(manifest.tree_size(levels)))
    if levels > 1:
        top = levels // 2
        below = np.concatenate([manifest.address(d, np.arange(3 ** (d - top)), levels) for d in range(top, levels)])
        assert sorted(below.tolist()) == list(range(manifest.tree_size(top), manifest.tree_size(top) + manifest.tree_size(levels - top)))


def test_proofs_equal_brute_force(spark):
    sizes = {None: 5, "": 1, "b": 1500, "z": 28, "é": 3}
    rows = [(s, i if i else None, sha(f"{s}{i}"), sha(f"{s}{i if i % 4 else 'lost'}"), "x", "y") for s, n in sizes.items() for i in range(n)]
    rows.append(rows[-1])
    by_source = {s: sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] or -1, r[2])) for s in sizes}
    trees = {s: plain_tree([r[2] for r in found]) for s, found in by_source.items()}
    root, above = plain_tree([tree[0] for tree in trees.values()])
    want = []
    for (source, found), upper in zip(by_source.items(), above, strict=True):
        for row, steps in zip(found, trees[source][1], strict=True):
            folded = row[3]
            for step in (path := steps + upper):
                folded = sha(step.replace("*", folded))
            want.append((row[1] or -1, row[2], trees[source][0], root, "/".join(path), folded, folded == root))
    df = spark.createDataFrame(rows, "source string, doc_id long, leaf string, copy string, path string, row string")
    got = [(r[0] or -1, *r[1:]) for r in manifest.prove(df).collect()]
    assert sorted(got) == sorted(want)
    assert manifest.prove(df.limit(0)).collect() == []


def test_one_row_is_the_root(spark):
    own, copy = sha("own"), sha("copy")
    df = spark.createDataFrame([("s", 1, own, copy)], "source string, doc_id long, leaf string, copy string")
    assert [tuple(r) for r in manifest.prove(df).collect()] == [(1, own, own, own, "", copy, False)]


def test_leaf_digests(spark):
    df = spark.sql("SELECT 12 AS a, CAST(NULL AS STRING) AS b, 'é\n' AS c")
    assert df.select(manifest.leaf(["a", "b", "c"])).first()[0] == sha("2:12-3:é\n")
