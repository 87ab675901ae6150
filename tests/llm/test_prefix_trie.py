"""The trie of conversation beginnings against a plain one; the conversations are made up."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from lakehop.llm import prefix_trie


def plain(conversations):
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        saved[node] += (len(members[node]) - 1) * (len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0)
        leaves[node] += not children[node]
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(p)).encode()).hexdigest())
                  for p, m in members.items())


def test_subtree_sums():
    rng = random.Random(7)
    parent = [-1] + [rng.choice([-1, i - 1, i - 1, rng.randrange(i)]) for i in range(1, 600)]
    depth, sums = [0] * 600, [[i, 1] for i in range(600)]
    for i, p in enumerate(parent):
        depth[i] = depth[p] + 1 if p >= 0 else 0
    for i in reversed(range(600)):
        if parent[i] >= 0:
            sums[parent[i]] = [a + b for a, b in zip(sums[parent[i]], sums[i])]
    values = np.column_stack([np.arange(600), np.ones(600, int)])
    assert prefix_trie.subtree_sums(np.array(parent), np.array(depth), values).tolist() == sums


def test_prefix_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "DIGITS", 1)
    rng = random.Random(8)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["a b", "\x85", "", " c\n"])) for _ in range(rng.randrange(5))]
                     for c in range(-40, 300)}
    conversations[400] = [("user", "same again")] * 150
    conversations[401] = [("user", "same again")] * 149
    rows = [(c, t if t else None, role or None, text or None, "clash")
            for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns, ids).collect()), key=lambda r: r[:2]) == plain(conversations)


def test_empty_and_missing(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    only = prefix_trie.prefix_trie(spark.createDataFrame([(None, 1, "user", "x"), (5, 1, None, None)], schema)).collect()
    assert sorted((r["conv_id"], r["depth"], r["n_convs"]) for r in only) == [(5, 0, 1), (5, 1, 1)]
