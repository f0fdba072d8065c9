import random
from hashlib import sha256

import pytest

from orderhouse.llm.conversation_trie import conversation_paths, conversation_trie
from orderhouse.llm.queries import shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string, depth int, path string, first long"


def by_hand(conversations):
    """conv_id to its (role, text) turns; all beginnings looked at one by one."""
    members, below = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    sums, out = {}, set()
    for node in sorted(members, key=len, reverse=True):
        children = below.get(node, [])
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = (sum(sums[c][0] for c in children) or 1, sum(sums[c][1] for c in children) + own)
        if node:
            below.setdefault(node[:-1], []).append(node)
        ends = ",".join(str(c) for c in sorted(members[node]) if tuple(conversations[c]) == node)
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children), *sums[node], sha256(ends.encode()).hexdigest()))
    return out


def rows_of(conversations):
    return [(c, n, role, text, 1, "p", 2) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]


def made_up_conversations(seed):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "bb", "ccc", "🙂"]))
    deep = [turn() for _ in range(40)]
    out = {}
    for c in rng.sample(range(-500, 20_000), 600):
        base = deep[: rng.choice([0, 1, 2, 20, 33, 40])]
        out[c] = [*base, *(turn() for _ in range(rng.randrange(5)))]
    return out


@pytest.mark.parametrize("most", [1, 8, 4096])
def test_same_as_looking_at_every_beginning(spark, monkeypatch, most):
    conversations = made_up_conversations(most)
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(4)
    silent = spark.createDataFrame([(c,) for c, t in conversations.items() if not t], "conv_id long")
    monkeypatch.setattr("orderhouse.llm.queries.conversation_trie", lambda paths: conversation_trie(paths, most))
    rows = [tuple(r) for r in shared_beginnings(turns, silent).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == by_hand(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 1, "user", "x"), (2, 0, "", ""), (2, 5, "user", "x"), (2, 5, "user", "x"), (3, 0, "user", "long " * 50_000)]
    frame = spark.createDataFrame([(*r, 1, "p", 2) for r in rows], SCHEMA)
    said = {1: [("", ""), ("user", "x")], 2: [("", ""), ("user", "x"), ("user", "x")], 3: [("user", "long " * 50_000)]}
    assert {tuple(r) for r in shared_beginnings(frame).collect()} == by_hand(said)
    assert conversation_trie(conversation_paths(frame.limit(0))).count() == 0
    only_silent = conversation_paths(frame.limit(0), frame.select("conv_id").distinct())
    assert [tuple(r)[:7] for r in conversation_trie(only_silent).collect()] == [(1, 0, None, 3, 0, 1, 0)]
