"""The prefix tree against one built directly in memory. All conversations are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerflow.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, node long"


def direct(turns, conversations):
    """Nodes of the tree by their openings."""
    convs = {c: [] for c in conversations if c is not None}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            convs.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in convs.items()}
    members: dict = {}
    for conv_id, path in convs.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode().split()) for p in below if p)
        leaves = sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in members) for p in below)
        ends = ",".join(str(c) for c in sorted(own) if convs[c] == path)
        parent = min(members[path[:-1]]) if path else None
        children = sum(len(p) == len(path) + 1 for p in below)
        rows.append((min(own), len(path), parent, len(own), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def turns():
    pick, rows = random.Random(7), []
    for conv_id in range(3, 200):
        if conv_id % 3 == 0:  # a third are equal
            rows += [(conv_id, n, "user", f"the same {n}") for n in range(4)]
        else:
            rows += [(conv_id, n, pick.choice(["user", "assistant"]), pick.choice(["a", "b c", ""])) for n in range(pick.randrange(1, 7))]
    rows += [(500, n, "user", "the same 0" if n == 0 else f"long {n}") for n in range(300)]
    return rows + [(501, None, None, None), (501, 1, "user", None), (501, 1, "user", None), (None, 1, "user", "nobody's"), (502, 2, "", "user"), (503, 2, "user", "")]


@pytest.mark.parametrize("piece", [50_000, 3])
def test_nodes_equal_those_of_a_direct_tree(spark, turns, piece, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PIECE", piece)
    further = spark.createDataFrame([(1,), (900,), (None,), (3,), (1,)], "conv_id long")
    table = spark.createDataFrame([(*turn, "x", 1) for turn in turns], SCHEMA)
    found = conversation_trie.prefix_tree(table, further).collect()
    assert sorted(map(tuple, found), key=str) == direct(turns, [1, 900])


def test_small_tables(spark, turns):
    table = spark.createDataFrame([(*turn, "x", 1) for turn in turns], SCHEMA)
    assert conversation_trie.prefix_tree(table.limit(0)).count() == 0
    lone = conversation_trie.prefix_tree(table.filter("conv_id = 503")).collect()
    assert sorted(map(tuple, lone), key=str) == direct([(503, 2, "user", "")], [])
    root = conversation_trie.prefix_tree(table.limit(0), spark.createDataFrame([(7,), (12,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == direct([], [7, 12])
