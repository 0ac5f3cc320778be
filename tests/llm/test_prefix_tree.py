"""The tree of shared openings against plain dictionaries. All turns are made up for the tests."""

import collections
import hashlib
import random

import numpy as np
import pytest

from kpi_ledger.llm import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, chars string"


def plain(rows, also=()):
    conversations = collections.defaultdict(list)
    for conversation in also:
        conversations[conversation] = []
    for conversation, turn, role, text, _ in rows:
        if conversation is not None:
            conversations[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(turns)] for c, turns in conversations.items()}
    members = collections.defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(c)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    return sorted((min(inside), len(node), min(members[node[:-1]]) if node else -1, len(inside), children[node],
                   leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(inside) if len(paths[c]) == len(node)).encode()).hexdigest())
                  for node, inside in members.items())


def found(frame):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in frame.collect())


def talks(seed, n):
    rng = random.Random(seed)
    rows = [(c, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "é" * 9, None, ""]), "clash")
            for c in range(n) for turn in range(rng.randint(1, 7))]
    rows += [(n + c, turn, "user", "same for a third", "") for c in range(n // 2) for turn in range(3)]
    rows += [(5, None, None, None, None), (None, 1, "user", "nobody's", ""), (7000, 3, "user", "late", "")]
    rows += [(8000, turn, "user", f"long {turn}", "") for turn in range(300)]
    return rows


@pytest.mark.parametrize("block", [1000, 3])
def test_all_figures(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_tree, "IDS_PER_BLOCK", block)
    rows = talks(block, 150)
    frame = spark.createDataFrame(rows, SCHEMA)
    also = spark.createDataFrame([(c,) for c in (1, 9000, 9001)], "conv_id long")     # two without turns
    assert found(prefix_tree.prefix_nodes(frame, also)) == plain(rows, (1, 9000, 9001))


def test_no_conversations_and_none_with_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree.prefix_nodes(none).count() == 0
    only = prefix_tree.prefix_nodes(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(3, 0, None, 2, 0, 1, 0)]


def test_double_array_finds_every_child_and_no_other():
    rng = np.random.default_rng(2)
    tree, nodes = prefix_tree.DoubleArray(4), np.zeros(1, np.int64)
    for _ in range(4):
        pairs = np.unique(np.stack([rng.choice(nodes, 80), rng.integers(0, 40, 80)], 1), axis=0)
        tree.add(pairs[:, 0], pairs[:, 1])
        every = np.repeat(np.unique(pairs[:, 0]), 40)
        reached = tree.step(every, np.tile(np.arange(40), len(every) // 40))
        assert {(n, t % 40) for t, (n, to) in enumerate(zip(every.tolist(), reached.tolist())) if to >= 0} == set(
            map(tuple, pairs.tolist()))
        nodes = reached[reached >= 0]
        assert len(set(nodes.tolist())) == len(pairs)
