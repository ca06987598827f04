from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm import conversation_trie, list_ranking

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _expected(conversations: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for key in members:
        if key:
            children[key[:-1]].append(key)
    leaves, saved = {}, {}
    for key in sorted(members, key=len, reverse=True):
        own = (len(members[key]) - 1) * len(key[-1][1].split()) if key else 0
        leaves[key] = sum(leaves[c] for c in children[key]) or 1
        saved[key] = own + sum(saved[c] for c in children[key])
    return sorted((min(m), len(key), min(members[key[:-1]]) if key else -1, len(m), len(children[key]), leaves[key], saved[key],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(key)).encode()).hexdigest())
                  for key, m in members.items())


@pytest.mark.parametrize("size", [40, 1 << 20])
def test_nodes_equal_those_of_a_trie_in_memory(spark, size):
    # Made-up turns. One conversation is long, one has many copies, and one first turn is very common.
    rng = random.Random(2)
    said = [("user", "a b"), ("user", "a b c"), ("bot", "a b"), ("", ""), ("user", "x\ty\nz")]
    talks = {c: [rng.choice(said) for _ in range(rng.randint(1, 5))] for c in range(0, 400, 2)}
    talks |= {c: [said[0], *talks[c - 1]] for c in range(1, 200, 2)} | {c: talks[0] for c in range(1000, 1300)}
    talks[77] = [rng.choice(said) for _ in range(900)]
    talks[78] = talks[77][:600] + [said[0], said[4]]
    rows = [(c, i or None, role or None, text or None, "clash") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    talks |= {5000: [], -3: []}
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], SCHEMA).repartition(6)
    silent = spark.createDataFrame([(5000,), (-3,), (-3,), (None,), (0,)], "conv_id long")
    found = conversation_trie.build(turns, silent, size).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == _expected(talks)


def test_repeated_and_tied_turns_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (2, 0, "user", "a", ""), (2, 0, "user", "b", ""), (3, 0, "user", "b", ""), (3, 0, "user", "a", "")]
    found = {(r.conv_id, r.depth): r for r in conversation_trie.build(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1, 0].n_convs == 3 and found[1, 2].n_convs == 1 and found[2, 2].n_convs == 2


def test_no_conversations_give_no_rows(spark):
    assert conversation_trie.build(spark.createDataFrame([], SCHEMA)).collect() == []


def test_lists_in_random_order_are_ranked(spark):
    rng = np.random.default_rng(1)
    ids = rng.permutation(3000) * 7
    rows = [(int(i), int(j), int(i) % 5, 1) for i, j in zip(ids, [*ids[1:], -1])]
    elements = spark.createDataFrame(rows, "id long, after long, a long, b long").repartition(4)
    found = {r.id: (r.before_a, r.before_b) for r in list_ranking.sums_before(elements, ["id"], size=500).collect()}
    total = 0
    for n, i in enumerate(ids.tolist()):
        assert found[i] == (total, n)
        total += i % 5
