"""The tree of shared beginnings against one built turn by turn, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from hitweave.llm import prefix_tree


def plain_tree(conversations):
    """One tuple per beginning, as the operator returns it."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    below = {node: [n for n in members if n[: len(node)] == node] for node in members}
    children = {node: [n for n in below[node] if len(n) == len(node) + 1] for node in members}
    rows = []
    for node, own in members.items():
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        rows.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
            sum(not children[n] for n in below[node]), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below[node] if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats over three different turns, so that they part everywhere; long ones and many equal ones."""
    draw = random.Random(7)
    turns = [("user", "hé"), ("assistant", "hé"), ("user", "")]
    made = {i: draw.choices(turns, weights=(6, 1, 1), k=draw.randint(0, 12)) for i in range(150)}
    made |= {i: made[3] for i in range(5000, 5040)} | {i: [turns[0]] * (i - 9000) for i in range(9000, 9100, 9)}
    return made


@pytest.mark.parametrize("held", [prefix_tree.TRIE_TURNS, 40])
def test_tree_equals_one_built_turn_by_turn(spark, conversations, held, monkeypatch):
    monkeypatch.setattr(prefix_tree, "TRIE_TURNS", held)
    rows = [(c, t, "x", 1) for c, t in conversations.items()]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, key string, depth int")
    found = prefix_tree.prefix_tree(table.repartition(5)).collect()
    assert sorted(map(tuple, found), key=str) == plain_tree(conversations)


def test_missing_values(spark):
    rows = [(1, [(None, "a"), ("user", None)]), (2, None), (3, [("", "a")]), (3, [("", "a")]), (None, [("user", "b")])]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>")
    want = plain_tree({1: [("", "a"), ("user", "")], 2: [], 3: [("", "a")]})
    assert sorted(map(tuple, prefix_tree.prefix_tree(table).collect()), key=str) == want
    assert prefix_tree.prefix_tree(table.limit(0)).collect() == []


def test_exit_is_where_a_walk_down_the_trie_ends():
    draw = random.Random(2)
    trie, known = prefix_tree.ZFastTrie(), [prefix_tree.ROOT]
    for _ in range(400):
        letters = "".join(draw.choices("ab", weights=(9, 1), k=draw.randint(0, 40)))
        path = [letters[:d].encode() for d in range(len(letters) + 1)]
        node, depth = trie.exit(path)
        assert depth == max(d for d in range(len(path)) if path[d] in known)
        assert node.path[depth] == path[depth] and node.start < max(depth, 1) <= max(node.end, 1)
        trie.insert(path, [0] * len(path), 1, 1)
        known += path
