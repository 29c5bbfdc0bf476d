"""The conversation trie against a plain dictionary of prefixes. All turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from ladderlake.llm import conversation_trie
from ladderlake.llm.conversation_trie import SpillingQueue, build_trie, digest_ids


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    below = defaultdict(lambda: [0, 0, 0])
    out = set()
    for path in sorted(members, key=len, reverse=True):
        children, leaves, saved = below[path]
        leaves = leaves or 1
        saved += (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        if path:
            for i, value in enumerate((1, leaves, saved)):
                below[path[:-1]][i] += value
        ids = ",".join(map(str, sorted(ends[path]))) if path in ends else None
        out.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), children, leaves, saved,
                 ids and sha256(ids.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("upper", [4096, 8])
def test_trie_matches_a_plain_one(spark, monkeypatch, upper):
    monkeypatch.setattr(conversation_trie, "UPPER_NODES", upper)
    monkeypatch.setattr(conversation_trie, "ID_BLOCK", 16)
    rng = random.Random(4)
    made = {i: [(rng.choice(["user", ""]), rng.choice(["a b c", "d e", ""])) for _ in range(rng.randint(0, 7))] for i in range(300)}
    made |= {i: made[5] for i in range(300, 420)} | {500: [("user", "one word")] * 400}
    rows = [(i, t, role or None, text or None, 1) for i, turns in made.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "left out", 1)], "conv_id long, turn int, role string, text string, depth int")
    nodes, ends = build_trie(turns, spark.createDataFrame([(i,) for i in [*made, *made, None]], "conv_id long"))
    found = nodes.join(digest_ids(ends, "node", "conv_id"), "node", "left").drop("node")
    assert found.count() == len({tuple(r) for r in found.collect()})
    assert {tuple(r) for r in found.collect()} == plain_trie(made)
    assert sorted(r["conv_id"] for r in ends.collect()) == sorted(made)


def test_turns_in_order_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, None, "a", "x"), (1, 2, "b", "y"), (1, 2, "b", "y"), (2, 1, "a", "x")], "conv_id long, turn int, role string, text string")
    nodes, _ = build_trie(turns)
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in nodes.collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 1), (1, 3, 1)}
    nodes, ends = build_trie(turns.limit(0))
    assert nodes.count() == ends.count() == digest_ids(ends, "node", "conv_id").count() == 0


def test_queue_gives_all_items_in_order_when_it_spills():
    rng, queue, held = random.Random(1), SpillingQueue(most=20), []
    for _ in range(3000):
        if rng.random() < 0.6 or not held:
            held.append((rng.randint(0, 50), rng.randbytes(2), 1))
            queue.push(held[-1])
        else:
            held.sort()
            assert queue.first() == held[0] == queue.pop()
            held.pop(0)
    assert queue.spilled and [queue.pop() for _ in range(len(held))] == sorted(held) and queue.first() is None
