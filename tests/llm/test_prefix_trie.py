"""The conversation trie against one built turn by turn. The conversations are made up."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from stridecast.llm.prefix_trie import conversation_trie

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def expected(talks):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + ((len(ids) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(map(str, sorted(i for i in ids if len(talks[i]) == len(node))))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), leaves[node],
                     saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.fixture
def talks():
    """Random short talks of few different turns, a third of them alike, some without any turn."""
    rng = np.random.default_rng(11)
    same = (("user", "hello"), ("assistant", "é"), ("user", ""))
    found = {i: same if i % 3 == 0 else tuple((str(rng.choice(["user", ""])), str(rng.choice(["a", "bé", ""])))
                                              for _ in range(rng.integers(0, 6))) for i in range(300)}
    return found | {1000: same * 2000, 1001: same * 2000 + same[:1]}


@pytest.mark.parametrize("block", [3, 64, 10_000])
def test_matches_a_trie_built_turn_by_turn(spark, talks, block):
    rows = [(i, t, role or None, text or None, "x") for i, turns in talks.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(i, "x") for i in [*talks, 0, 0]], "conv_id long, key string")
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, block)
    try:
        found = conversation_trie(ids, turns).fillna(-1, ["parent_conv_id"]).collect()
    finally:
        spark.conf.set(BATCH_ROWS, before)
    assert sorted(map(tuple, found)) == expected(talks)


def test_few_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(turns.select("conv_id"), turns).isEmpty()
    silent = conversation_trie(spark.createDataFrame([(7,), (5,)], "conv_id long"), turns).collect()
    assert [tuple(r) for r in silent] == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,7").hexdigest())]
