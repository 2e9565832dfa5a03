"""Openings of conversations against brute force. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from periodcast.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, path string, shared string"


def slow_nodes(conversations):
    """The same rows from a plain dictionary of openings. ``conversations``: turns by id."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    results = []
    for opening, convs in members.items():
        below = [o for o in members if o[: len(opening)] == opening]
        ends = sorted(c for c in convs if len(conversations[c]) == len(opening))
        results.append((
            min(convs), len(opening), min(members[opening[:-1]]) if opening else None, len(convs),
            sum(len(o) == len(opening) + 1 for o in below),
            sum(not any(len(p) == len(o) + 1 and p[: len(o)] == o for p in below) for o in below),
            sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return Counter(results)


@pytest.mark.parametrize("shard_turns", [12, 200_000])
def test_matches_brute_force(spark, monkeypatch, shard_turns):
    """With so small shards that most openings are shared, and with a single shard."""
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    draw = random.Random(2)
    texts = ["hello  there", "", "x", "a\tb c", "long " * 900]
    conversations = {}
    for conv_id in [*range(70), 5_000, 9_000_000]:
        turns = [("system", "be brief")] * draw.choice([0, 1, 1, 1]) + [(draw.choice(["user", ""]), draw.choice(texts)) for _ in range(draw.randrange(5))]
        conversations[conv_id] = turns
    conversations |= {200 + i: conversations[3] for i in range(30)} | {300: [("user", "x")] * 60}
    rows = [
        (c, None if i == 0 else 10 * i, role or None, text or None, "taken", "taken", "taken")
        for c, turns in conversations.items() for i, (role, text) in enumerate(turns)
    ]
    draw.shuffle(rows)
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    rows.append((None, 1, "user", "of no conversation", None, None, None))
    found = conversation_trie.opening_nodes(spark.createDataFrame(rows, SCHEMA), named)
    assert Counter(map(tuple, found.collect())) == slow_nodes(conversations)


def test_no_conversations_and_only_empty_ones(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.opening_nodes(nothing).count() == 0
    row = conversation_trie.opening_nodes(nothing, spark.createDataFrame([(7,), (9,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in row] == [(7, 0, None, 2, 0, 1, 0)]


def test_double_array_holds_exactly_its_sequences():
    draw = random.Random(1)
    sequences = sorted({tuple(draw.randrange(1, 60) for _ in range(draw.randrange(6))) for _ in range(2_000)})
    trie = conversation_trie.DoubleArray([list(s) for s in sequences])
    openings = {s[:i] for s in sequences for i in range(len(s) + 1)}
    places = {s: list(trie.walk(list(s)))[-1] for s in openings}
    assert len(set(places.values())) == len(openings)
    for _ in range(2_000):
        tried = [draw.randrange(1, 60) for _ in range(5)]
        known = max(i for i in range(6) if tuple(tried[:i]) in openings)
        assert len(list(trie.walk(tried))) == known + 1
