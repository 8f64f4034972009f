"""The trie of conversation beginnings against one built in memory; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from areapanel.llm import prefixes
from areapanel.llm.prefixes import NODE, shared_prefixes


def trie(conversations):
    """One tuple for each node, in the order of NODE."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members}


def made_up_conversations():
    rng = random.Random(2)
    said = [("user", "hello"), ("assistant", "é" * 9), ("", ""), ("user", "1:x"), ("user1:", "x")]
    out = {i: tuple(rng.choices(said, k=rng.randrange(6), weights=[9, 3, 2, 1, 1])) for i in range(-5, 400)}
    out |= {1000 + i: (said[0],) * 4 for i in range(300)}  # One conversation, many times over.
    return out | {2000: tuple(said * 30), 2001: tuple(said * 30)[:99]}


@pytest.mark.parametrize("batch,run", [(10_000, 10_000), (9, 30)])
def test_trie(spark, monkeypatch, batch, run):
    monkeypatch.setattr(prefixes, "RUN", run)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        conversations = made_up_conversations()
        rows = [(c, i, role or None, text or None, 7) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
        turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(5)
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        got = shared_prefixes(turns, ids)
        assert got.columns == NODE
        got = [tuple(r) for r in got.collect()]
        assert len(got) == len(set(got)) and set(got) == trie(conversations)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert shared_prefixes(spark.createDataFrame([], schema)).collect() == []
    # A turn without number comes first; rows without conv_id are left out; a repeated row is a turn of its own.
    rows = [(1, 1, "user", "b"), (1, None, "user", "a"), (None, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "b")]
    a, b = ("user", "a"), ("user", "b")
    assert {tuple(r) for r in shared_prefixes(spark.createDataFrame(rows, schema)).collect()} == trie({1: (a, b), 2: (a, b, b)})
