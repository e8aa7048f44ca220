"""The trie of conversations against plain dictionaries of all beginnings."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from pulpline.llm import prefix_trie as module
from pulpline.llm.prefix_trie import DoubleArray, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path_key string, `a.b` int"


def build_turns() -> list[tuple]:
    """Made-up chat turns: common beginnings, copies, a long conversation, nulls, ties and gaps."""
    rng = random.Random(6)
    said = [None, "", "hello", "é", "a longer answer", "bye"]
    talks = [[(rng.choice(["user", "bot", None]), rng.choice(said)) for _ in range(rng.randint(1, 6))] for _ in range(60)]
    talks += [talks[0]] * 40 + [talks[1] + [("user", f"more {i}")] for i in range(30)] + [[("user", "hello")] * 300, [("user", "hello")] * 299]
    rng.shuffle(talks)
    rows = [(7 * i - 50, t if t != 2 else None, role, text, "x", 1) for i, talk in enumerate(talks) for t, (role, text) in enumerate(talk)]
    return rows + [(None, 0, "user", "hello", None, None), (5, 1, "user", "again", None, None), (5, 1, "user", "again", None, None)]


def plain(rows: list[tuple], others: list[int]) -> dict:
    """Each beginning's (conv_id, depth, parent, n_convs, n_children, n_leaves, saved) and its endings."""
    talks = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks[conv].append((-1 if turn is None else turn, role or "", text or ""))
    talks = {c: [t[1:] for t in sorted(talk, key=lambda t: t[0])] for c, talk in talks.items()} | {c: [] for c in others}
    members, ends = collections.defaultdict(set), collections.defaultdict(list)
    for c, talk in talks.items():
        ends[tuple(talk)].append(c)
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].add(c)
    sums = {p: [0, 0, 0] for p in members}
    for p in sorted(members, key=len, reverse=True):
        own = sums[p]
        own[1] += own[0] == 0
        own[2] += (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        if p:
            above = sums[p[:-1]]
            above[0] += 1
            above[1] += own[1]
            above[2] += own[2]
    return {(min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), *sums[p], sorted(ends.get(p, []))) for p, m in members.items()}


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_nodes_equal_plain_beginnings(spark, shards):
    rows, others = build_turns(), [-999, 10_000]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(i,) for i in others], "conv_id long"))
        nodes, ends = nodes.collect(), ends.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ended = collections.defaultdict(list)
    for conv, key in ends:
        ended[key].append(conv)
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, sorted(ended[r.path_key]) if r.path_key is not None else [])
           for r in nodes}
    assert len(nodes) == len(got)
    assert got == plain(rows, others)


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([(None, 1, "user", "hello", None, None)], SCHEMA))
    assert nodes.count() == ends.count() == 0


def test_double_array_finds_every_child_and_no_other():
    rng = np.random.default_rng(2)
    trie, nodes, held = DoubleArray(), np.zeros(1, np.int64), {}
    for _ in range(6):
        pairs = [(n, c) for n in nodes.tolist() for c in np.unique(rng.integers(0, 50, rng.integers(1, 6))).tolist()]
        parents, codes = np.array(pairs).T
        trie.add(parents, codes)
        nodes = trie.step(parents, codes)
        held |= {pair: n for pair, n in zip(pairs, nodes.tolist())}
        nodes = nodes[:300]
    assert len(set(held.values())) == len(held) and 0 not in held.values() and -1 not in held.values()
    for (n, _), c in zip(list(held)[:500], rng.integers(0, 60, 500)):
        assert trie.step(np.array([n]), np.array([c]))[0] == held.get((n, int(c)), -1)
    assert module.common(np.array([1, 2, 3]), np.array([1, 2])) == 2
