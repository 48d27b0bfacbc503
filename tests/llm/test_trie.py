"""The conversation trie against a plain dictionary of prefixes. All chat turns are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.llm import trie

TURNS = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """Every node as a tuple, from ``{conv_id: [(role, text), ...]}``."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(str(conv_id))
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(ids) - 1) * (len(node[-1][1]) if node else 0)
    return sorted(((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node],
                    saved[node], hashlib.sha256(",".join(ends[node]).encode()).hexdigest())
                   for node, ids in members.items()), key=repr)


def turns_of(spark, conversations):
    rows = [(c, t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, TURNS).withColumns({c: F.lit("x") for c in ("path", "node", "depth")})


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    said = ["", "a", "é😀", "hello there", "a" * 50]
    made = {c: [(rng.choice(["user", "assistant"]), rng.choice(said)) for _ in range(rng.randrange(5))]
            for c in range(0, 9000, 7)}
    made |= {c: [("user", "hot"), ("assistant", "reply")] for c in range(20_000, 26_000)}
    made |= {30_000: [("user", "long")] * 300, 30_001: [("user", "long")] * 280 + [("user", "x")], -5: [("", "")]}
    return made


@pytest.mark.parametrize("shard_turns", [1, 40, 1 << 20])
def test_nodes_equal_a_dictionary_of_prefixes(spark, conversations, shard_turns):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7" if shard_turns < 100 else "10000")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.trie_digests(turns_of(spark, conversations), ids, shard_turns).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=repr) == expected(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 5, "user", "b"), (1, 5, "user", "b"), (2, 0, "", ""), (None, 0, "user", "c"), (3, 1, "a", "bc"),
            (4, 1, "ab", "c")]
    found = trie.trie_digests(spark.createDataFrame(rows, TURNS)).collect()
    wanted = {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")], 3: [("a", "bc")], 4: [("ab", "c")]}
    assert sorted(map(tuple, found), key=repr) == expected(wanted)
    assert trie.trie_digests(spark.createDataFrame([], TURNS)).count() == 0


def test_closing_parentheses_equal_a_stack():
    rng = random.Random(6)
    for _ in range(60):
        step, depth = [1], 1
        while depth:
            step.append(1 if len(step) < 4000 and rng.random() < rng.choice([0.4, 0.6, 0.9]) else -1)
            depth += step[-1]
        opened, close = [], {}
        for at, s in enumerate(step):
            if s > 0:
                opened.append(at)
            else:
                close[opened.pop()] = at
        opens = np.flatnonzero(np.array(step) > 0)
        assert trie.find_close(np.cumsum(step), opens).tolist() == [close[at] for at in opens.tolist()]
