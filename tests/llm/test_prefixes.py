"""The prefix tree against a plain dictionary of prefixes.  The conversations are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from rotolake.llm import jobs, prefixes


def plain_tree(turns, ids):
    """Every node by (smallest member, depth), from lists of (role, text)."""
    members = {}
    for c in ids:
        for d in range(len(turns.get(c, [])) + 1):
            members.setdefault(tuple(turns.get(c, [])[:d]), []).append(c)
    found = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if len(turns.get(c, [])) == len(node))
        found[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return found


def compared(spark, rows, ids):
    turns = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            turns.setdefault(c, []).append((role or "", text or ""))
    given = spark.createDataFrame([(*r, 5, "x") for r in rows],
                                  "conv_id long, turn long, role string, text string, depth int, node string")
    found = jobs.shared_beginnings(given, spark.createDataFrame([(i, 1) for i in ids], "conv_id long, place int")).collect()
    want = plain_tree(turns, {*turns, *(i for i in ids if i is not None)})
    assert len(found) == len(want)
    assert {(r.conv_id, r.depth): tuple(r[2:]) for r in found} == want


def test_tree_matches_plain_prefixes(spark):
    draw = random.Random(3)
    rows = []
    for c in range(60):
        for t in range(draw.choice([0, 1, 2, 3, 5, 9])):
            rows.append((c, t * draw.randint(1, 2), draw.choice(["user", "assistant"]), draw.choice(["a", "é", "long text"])))
    copied = [r[1:] for r in rows if r[0] == 7]
    rows += [(c, *r) for c in range(100, 140) for r in copied]
    rows += [(200, None, "user", "a"), (200, 0, None, None), (200, 0, None, None), (None, 0, "user", "a"), (201, 3, "", "")]
    compared(spark, rows, [*range(60), 300, 301, None, 301])


def test_long_conversations_span_rows(spark, monkeypatch):
    """Conversations longer than a row of the matrix and than a numbered stretch, in tiny shards."""
    monkeypatch.setattr(prefixes, "SHARD_ROWS", 3)
    rows = [(c, t, "user", "t" if t < 70 or t % 7 < c else f"{c}") for c in range(6) for t in range(90 + c)]
    compared(spark, rows, [])


@pytest.mark.parametrize("ids", [[], [4, 9]])
def test_without_turns(spark, ids):
    """No conversations give no nodes; conversations without turns give the root alone."""
    compared(spark, [], ids)
