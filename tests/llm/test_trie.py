"""The conversation trie against brute force.  All turns are made up."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from tidemark.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, row string, words string"


def plain_trie(said: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes = collections.defaultdict(list)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    children, leaves, saved = (collections.Counter(n[:-1] for n in nodes if n), collections.Counter(), collections.Counter())
    for node, members in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members) - 1) * len(node[-1][1].split()) if node else 0
    ends = {n: ",".join(str(c) for c in sorted(m) if len(said[c]) == len(n)) for n, m in nodes.items()}
    return sorted(
        (min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in nodes.items()
    )


@pytest.mark.parametrize("short", [trie.SHORT, 10])
def test_trie_equals_brute_force(spark, short):
    chance = random.Random(2)
    said = {c: [(chance.choice(["user", "assistant"]), chance.choice(["yes", "no no", "", "a b  c"])) for _ in range(c % 5)] for c in range(90)}
    said |= {c: said[7] for c in range(100, 140)} | {200: [("user", "yes")] * 60}
    rows = [(c, t, role or None, text or None, "d", "r", "w") for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    # A turn without a number comes first, and a repeated row is a repeated turn.
    rows += [(300, None, "user", "first", "d", "r", "w"), *[(300, 5, "user", "again", "d", "r", "w")] * 2, (None, 0, "user", "nobody's", "d", "r", "w")]
    said[300] = [("user", "first"), ("user", "again"), ("user", "again")]
    listed = spark.createDataFrame([(c, "x") for c in said], "conv_id long, turn string")
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), listed, short).collect()
    assert sorted(map(tuple, found)) == plain_trie(said)


def test_no_conversations_have_no_node(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 500])
def test_list_ranks(spark, n):
    order = random.Random(n).sample(range(1000), n)
    links = [(x, order[i - 1] if i else None, order[i + 1] if i + 1 < n else None) for i, x in enumerate(order)]
    found = trie.rank_list(spark.createDataFrame(links, "id long, before long, after long"), short=20).collect()
    assert [r["id"] for r in sorted(found, key=lambda r: r["position"])] == order
    assert sorted(r["position"] for r in found) == list(range(n))
