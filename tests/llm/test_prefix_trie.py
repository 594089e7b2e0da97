"""The trie of conversation beginnings, against one built from plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from loomhouse.llm.prefix_trie import NodeTable, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def plain_trie(rows, ids=()):
    convs = {i: [] for i in ids}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            convs.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(convs.items()):
        path = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
        ends[path].append(conv_id)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
                  for node, own in members.items())


@pytest.mark.parametrize("shard_nodes", [4, 60, 500_000])
def test_equals_plain_trie(spark, shard_nodes):
    # Made-up turns: few texts, so that many conversations share beginnings.
    draw = random.Random(3)
    rows = [(conv_id, turn, draw.choice(["user", None]), draw.choice(["yes", "é", ""]), "x")
            for conv_id in range(-3, 150) for turn in range(draw.randint(1, 6))]
    rows += [(conv_id, turn, "user", "same" * (turn + 1), "x") for conv_id in range(9000, 9030) for turn in range(12)]
    rows += [(500, None, "user", "first", None), (500, 0, "user", "later", None), (500, 7, None, None, None),
             (501, None, "user", "first", None), (501, 3, "user", "later", None), (None, 1, "user", "nobody's", None)]
    rows += rows[:5]
    ids = [(i, "x") for i in (500, 700, 701, None)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(ids, "conv_id long, turn string"), shard_nodes)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == plain_trie(rows, [700, 701])


def test_empty_tables(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(turns).count() == 0
    assert [r[:6] for r in prefix_trie(turns, spark.createDataFrame([(4,)], "conv_id long")).collect()] == [(4, 0, None, 1, 0, 1)]


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2), np.uint64)
    table = NodeTable(keys[:4000])
    assert sorted(table.slots) == list(range(4000))
    assert (table.find(keys[:4000]) == table.slots).all() and (table.find(keys[4000:]) == -1).all()
    assert NodeTable(keys[:0]).find(keys[:3]).tolist() == [-1] * 3
