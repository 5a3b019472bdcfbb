"""The conversation tree against a plain version with one dictionary entry per beginning.

All chat turns are invented for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from bursar.llm import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, a string, depth int"


def chats():
    draw = random.Random(9)
    lines = ["hello there", "Hello there", "", None, "a\x0bb c", "yes", "no no no"]
    rows = []
    for conv in range(60):
        start = draw.choice([0, 5, -3000, 1020])
        rows += [(conv * 7, start + i * draw.choice([1, 600]), draw.choice(["user", None]), draw.choice(lines[:4])) for i in range(draw.randint(1, 6))]
    rows += [(1000, i, "user", draw.choice(lines)) for i in range(40)]
    rows += [(c, i, "user", "same") for c in (3, 500, 501) for i in range(3)]
    return rows + [(2, None, "user", "first"), (2, 0, "", "x"), (2, 0, "", "x"), (None, 1, "user", "nowhere")]


def brute_force(rows, more=()):
    turns = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        said = tuple(x[2:] for x in sorted(turns[conv], key=lambda x: x[:2]))
        for d in range(len(said) + 1):
            members[said[:d]].append(conv)
        ends[said].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in children[node])
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        found.add((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return found


def tree(spark, rows, more=None):
    turns = conversation_tree.turn_digests(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3))
    found = [tuple(r) for r in conversation_tree.prefix_tree(turns, more).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize(("arcs", "part"), [(conversation_tree.BUCKET_ARCS, conversation_tree.PART_TURNS), (120, 4)])
def test_tree_equals_the_plain_version(spark, monkeypatch, arcs, part):
    # Turns of equal number may come in any order; here such rows are equal.
    rows = list({(c, t): (c, t, r, x) for c, t, r, x in chats() if c != 2}.values()) + [r for r in chats() if r[0] == 2]
    monkeypatch.setattr(conversation_tree, "BUCKET_ARCS", arcs)
    monkeypatch.setattr(conversation_tree, "PART_TURNS", part)
    more = spark.createDataFrame([(1,), (7,), (None,), (9999,)], "conv_id long")
    assert tree(spark, rows, more) == brute_force(rows, [1, 9999])


def test_no_conversations(spark):
    assert tree(spark, []) == set()
    empty = hashlib.sha256(b"4").hexdigest()
    turns = conversation_tree.turn_digests(spark.createDataFrame([], SCHEMA))
    only = conversation_tree.prefix_tree(turns, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(4, 0, None, 1, 0, 1, 0, empty)]
