"""The conversation trie against a plain version that lists every beginning."""

from __future__ import annotations

import hashlib
import random

import pytest

from feedloom.llm import prefix_trie

TURN = "conv_id long, turn long, role string, text string, node string"


def plain(turns: list[tuple], ids: set) -> list[tuple]:
    """All nodes, by collecting the members of each distinct beginning."""
    own: dict = {conv: [] for conv in ids}
    for conv, *turn in turns:
        own[conv].append(tuple(turn))
    place = lambda x: (x[0] is not None, x[0] or 0, x[1] or "", x[2] or "")
    order = {conv: [(r or "", t or "") for _, r, t in sorted(rows, key=place)] for conv, rows in own.items()}
    members: dict = {}
    for conv, rows in order.items():
        for d in range(len(rows) + 1):
            members.setdefault(tuple(rows[:d]), []).append(conv)
    least = {node: min((c for c in convs if c is not None), default=None) for node, convs in members.items()}
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if c is not None and len(order[c]) == len(node))))
        found.append((least[node], len(node), least[node[:-1]] if node else None, len(convs), len(children), len(leaves),
                      saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("levels", [0, 2, 16])
def test_trie_equals_a_plain_version(spark, levels):
    rng = random.Random(levels)
    # Made-up conversations of few different turns, with copies, missing values and one without turns.
    turns = []
    for conv in range(70):
        for i in range(rng.choice([0, 1, 2, 3, 6])):
            turns.append((conv or None, rng.choice([i] * 12 + [None]), rng.choice(["user", "user", None]),
                          rng.choice(["a", "a", "é", None])))
    turns += [(conv, i, "user", "hot") for conv in (5000, 5001, 9000) for i in range(4)]
    ids = {t[0] for t in turns} | {777}
    rows = spark.createDataFrame([(*t, "x") for t in turns], TURN)
    names = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = prefix_trie.prefix_trie(rows, names, levels).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain(turns, ids)))


def test_long_conversations_and_empty_tables(spark):
    # Two made-up conversations of 3,000 turns that part at the last one.
    rows = spark.range(6000).selectExpr("id % 2 AS conv_id", "id div 2 AS turn", "'user' AS role",
                                        "if(id = 5999, 'other', 'same') AS text")
    nodes = prefix_trie.prefix_trie(rows).collect()
    root = next(r for r in nodes if r.depth == 0)
    assert len(nodes) == 3002 and (root.n_leaves, root.saved_bytes) == (2, 2999 * 4)
    assert {r.n_convs for r in nodes if r.depth < 3000} == {2}
    assert prefix_trie.prefix_trie(rows.limit(0)).count() == 0
