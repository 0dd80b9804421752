"""Shared beginnings against a plain listing of all of them, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from treeline.llm import conversation_trie
from treeline.llm.conversation_trie import ZFastTrie, handle_depth, shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def listed(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes by listing every beginning of every conversation."""
    members: dict[tuple, list[int]] = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = set()
    for node, ids in members.items():
        inside = [n for n in members if n[:len(node)] == node]
        childless = [n for n in inside if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in inside)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in inside if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in inside),
                 len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations that often start alike, made up for the test; some are equal and a few are long."""
    rng = random.Random(seed)
    out: dict[int, list] = {}
    for i in rng.sample(range(10 * n), n):
        old = rng.choice([*out.values(), []])
        kept = old[:rng.randint(0, len(old))]
        out[i] = kept + [(rng.choice(["user", "bot", ""]), rng.choice(["", "a", "a b", "c  d\te"])) for _ in range(rng.choice([0, 0, 1, 2, 5, 40]))]
    return out


def rows_of(conversations):
    return [(i, t if t else None, r or None, x or None, "own") for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]


def test_handle_is_the_roundest_depth():
    for low in range(40):
        for high in range(low + 1, 41):
            assert handle_depth(low, high) == max(range(low + 1, high + 1), key=lambda d: d & -d)


def test_trie_finds_where_each_conversation_leaves():
    rng = np.random.default_rng(3)
    seen, trie = [], ZFastTrie()
    for i in range(600):
        kept = seen[rng.integers(len(seen))] if seen and rng.random() < 0.9 else np.zeros((0, 3), np.int64)
        rows = np.concatenate([kept[:rng.integers(len(kept) + 1)], rng.integers(1, 1 << 60, (rng.integers(0, 30), 3))])
        if not len(rows):
            continue
        want = max((next((d for d, (a, b) in enumerate(zip(rows, old)) if (a != b).any()), min(len(rows), len(old))) for old in seen), default=0)
        assert trie.leave(rows[:, :2].tobytes())[1] == want
        trie.insert(i, rows)
        seen.append(rows)
    assert trie.expand().num_rows == len({rows[:d].tobytes() for rows in seen for d in range(1, len(rows) + 1)})


@pytest.mark.parametrize("limits", [(1 << 20, 10_000), (30, 1)])
def test_nodes_match_a_plain_listing(spark, monkeypatch, limits):
    monkeypatch.setattr(conversation_trie, "TRIE_TURNS", limits[0])
    monkeypatch.setattr(conversation_trie, "MANY_CHILDREN", limits[1])
    conversations = made_up(4, 120)
    turns = spark.createDataFrame(rows_of(conversations) + [(None, 1, "user", "lost", None)], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in [*conversations, *conversations, None]], "conv_id long")
    got = [tuple(r) for r in shared_beginnings(turns, ids).collect()]
    want = listed(conversations)
    assert len(got) == len(want)
    assert set(got) == want


def test_turns_that_go_over_many_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        conversations = {i: t for i, t in made_up(5, 40).items() if t}
        got = {tuple(r) for r in shared_beginnings(spark.createDataFrame(rows_of(conversations), SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == listed(conversations)


def test_repeated_and_missing_rows(spark):
    rows = [(1, 1, "user", "a b", ""), (1, 1, "user", "a b", ""), (2, 1, "user", "a b", "")]
    got = {(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in shared_beginnings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 0, 2, 2), (1, 1, 2, 2), (1, 2, 1, 0)}
    none = spark.createDataFrame([], SCHEMA)
    assert shared_beginnings(none).count() == 0
    only = shared_beginnings(none, spark.createDataFrame([(7,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())]
