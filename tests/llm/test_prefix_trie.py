"""The trie of conversation beginnings against one built in memory."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import list_ranking, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, salt int"


def _plain(chats):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(chats[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                 len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _chats():
    # Chats made up for these tests: few different turns, so that beginnings are shared, and ids far apart.
    r = random.Random(4)
    turns = [("user", "hi"), ("user", ""), ("", "hi"), ("assistant", "été " * 50), ("userh", "i")]
    chats = {r.choice([k, k * 10**12, -k]): [r.choice(turns) for _ in range(r.randrange(7))] for k in range(1, 300)}
    return chats | {5000 + k: [turns[0]] * 3 for k in range(150)} | {9999: [turns[k % 4] for k in range(40)]}


def _frame(spark, chats):
    rows = [(c, None if k == 0 else k * 3, role or None, text or None, "x", 1)
            for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in chats] + [(None,)], "conv_id long")
    return spark.createDataFrame(rows + [(None, 1, "user", "no conversation", "x", 1)], SCHEMA), ids


@pytest.mark.parametrize("chunk", [7, 250_000])
def test_trie_equals_one_in_memory(spark, monkeypatch, chunk):
    """Small chunks and blocks cut the tour and long conversations into many stretches."""
    monkeypatch.setattr(prefix_trie, "TURN_BLOCK", 10 if chunk == 7 else 4096)
    monkeypatch.setattr(prefix_trie, "subtree_sums", lambda *a: list_ranking.subtree_sums(*a, chunk=chunk))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", min(chunk, 10_000))
    try:
        found = prefix_trie.prefix_trie(spark, *_frame(spark, _chats())).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len({(r["conv_id"], r["depth"]) for r in found})
    assert {tuple(r) for r in found} == _plain(_chats())


def test_repeated_rows_and_no_conversations(spark):
    turns, _ = _frame(spark, {1: [("user", "hi")]})
    twice = {tuple(r) for r in prefix_trie.prefix_trie(spark, turns.union(turns)).collect()}
    assert twice == _plain({1: [("user", "hi")] * 2})
    assert prefix_trie.prefix_trie(spark, turns.where(F.lit(False))).count() == 0
