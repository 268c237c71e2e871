"""The prefix trie against a brute-force one. All chat turns are made up for these tests."""

import hashlib
import random

import pytest

from carepulse.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    """One row per sequence of first turns, from every conversation's list of (role, text)."""
    prefixes = {tuple(c[:d]) for c in conversations.values() for d in range(len(c) + 1)}
    members = {p: sorted(i for i, c in conversations.items() if tuple(c[:len(p)]) == p)
               for p in prefixes}
    out = []
    for p, own in members.items():
        under = [q for q in prefixes if q[:len(p)] == p]
        kids = [q for q in under if len(q) == len(p) + 1]
        leaves = [q for q in under if not any(r[:-1] == q for r in under if r)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in under if q)
        ends = ",".join(str(i) for i in own if len(conversations[i]) == len(p))
        out.append((own[0], len(p), members[p[:-1]][0] if p else None, len(own), len(kids),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: (r[1], r[0]))


def result(df):
    assert df.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                          "saved_tokens", "ends_sha256"]
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("limit", [2, 60, 1 << 14])
def test_equals_brute_force(spark, limit):
    """Some conversations share their turns, one is long, and components of every size are split."""
    rng = random.Random(7)
    conversations = {i - 3: [(rng.choice(["user", ""]), rng.choice(["hi", "go on then", ""]))
                             for _ in range(rng.randint(1, 5))] for i in range(60)}
    conversations |= {i: [("user", "same words")] * 3 for i in range(100, 130)}
    conversations[9000] = [("user", f"turn {i}") for i in range(150)]
    rows = [(i, None if t == 0 else t, r or None, x or None, "clash")
            for i, c in conversations.items() for t, (r, x) in enumerate(c)]
    rng.shuffle(rows)
    conversations |= {777: [], 5: conversations[5]}
    ids = spark.createDataFrame([(777,), (5,), (None,)], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", None)], SCHEMA)
    assert result(conversation_trie.prefix_trie(turns, ids, limit)) == brute_force(conversations)


def test_odd_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(empty).count() == 0
    only_ids = conversation_trie.prefix_trie(empty, spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert result(only_ids) == brute_force({3: [], 4: []})
    rows = [(1, 1, "user", "a b", None)] * 2 + [(2, 1, "user", "a b", None), (2, 5, None, "x" * 10**6, "")]
    expected = {1: [("user", "a b")] * 2, 2: [("user", "a b"), ("", "x" * 10**6)]}
    assert result(conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == brute_force(expected)


def test_component_totals_of_a_forest():
    rng = random.Random(1)
    parents = [-1 if i % 40 == 0 else rng.randint(i - i % 40, i - 1) for i in range(400)]
    below, value = [1] * 400, [rng.randint(0, 9) for _ in range(400)]
    total = list(value)
    for i in reversed(range(400)):
        if parents[i] >= 0:
            below[parents[i]] += below[i]
            total[parents[i]] += total[i]
    conversation_trie.component_totals(parents, below, [value])
    assert value == total
