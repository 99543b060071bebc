"""The prefix trie against one built in plain Python. All turns are made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from reelhouse.llm import prefix_trie
from reelhouse.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def plain(talks: dict[int, list[tuple[str, str]]]):
    """Rows of nodes, and the conversations that end at each."""
    members = defaultdict(list)
    for c in sorted(talks):
        for k in range(len(talks[c]) + 1):
            members[tuple(talks[c][:k])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p, found in members.items():
        for k in range(len(p) + 1):
            leaves[p[:k]] += not children[p]
            saved[p[:k]] += (len(found) - 1) * (len(p[-1][1]) if p else 0)
    rows = {(found[0], len(p), members[p[:-1]][0] if p else None, len(found), children[p], leaves[p], saved[p])
            for p, found in members.items()}
    ends = {(found[0], len(p)): [c for c in found if len(talks[c]) == len(p)] for p, found in members.items()}
    return rows, {key: ids for key, ids in ends.items() if ids}


@pytest.mark.parametrize("block", [4096, 3])
def test_trie_equals_a_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_CONVERSATIONS", block)
    rng = random.Random(4)
    talks = {c: [(rng.choice("ua"), "word " * rng.randrange(3)) for _ in range(rng.randrange(5))] for c in range(60)}
    talks |= {c: [("u", "the same"), ("a", "answer é")] for c in range(100, 160)}
    talks[200] = [("u", str(i)) for i in range(500)]
    # Empty values may be null, and the turns arrive in any order.
    rows = [(c, i, r or None, t or None, "x", "y") for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    rng.shuffle(rows)
    trie = build_trie(spark.createDataFrame(rows + [(None, 1, "u", "of no conversation", "x", "y")], SCHEMA),
                      spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    found = trie.nodes.collect()
    want, ends = plain(talks)
    assert {tuple(r[c] for c in COLUMNS) for r in found} == want and len(found) == len(want)
    lists = defaultdict(list)
    for r in trie.ends.collect():
        lists[bytes(r["node"])].append(r["ends"])
    joined = {(r["conv_id"], r["depth"]): sum(sorted(lists[bytes(r["node"])]), []) for r in found}
    assert {key: ids for key, ids in joined.items() if ids} == ends


def test_no_conversations_no_nodes(spark):
    trie = build_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, None, "u", "again", "x", "y")] * 2 + [(2, 5, "u", "again", "x", "y")]
    nodes = {(r.conv_id, r.depth): r.n_convs for r in build_trie(spark.createDataFrame(rows, SCHEMA)).nodes.collect()}
    assert nodes == {(1, 0): 2, (1, 1): 2, (1, 2): 1}
