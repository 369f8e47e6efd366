"""The conversation trie and its scans against plain Python versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from specrank.llm import scans
from specrank.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, no long, depth string"


def _trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(m) - 1) * (len(k[-1][1].encode()) if k else 0)
    return {
        (
            m[0], len(k), members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k],
            hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(k)).encode()).hexdigest(),
        )
        for k, m in members.items()
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_trie_equals_brute_force(spark, monkeypatch, partitions):
    monkeypatch.setattr(scans, "WALKED_AT_ONCE", 40)
    rnd = random.Random(5)
    # Chat turns made up for the test: shared beginnings, a hot one, one very long
    # conversation, and null roles, texts and turn numbers.
    rows = [(c, t, rnd.choice(["user", "bot"]), rnd.choice("ab"), 1, "x") for c in range(60) for t in range(rnd.randint(1, 6))]
    rows += [(c, t, "user", "the same ż", 1, "x") for c in range(100, 160) for t in range(4)]
    rows += [(200, t, "user", str(t % 3), 1, "x") for t in range(500)]
    rows += [(300, None, None, None, 1, "x"), (300, 0, "user", None, 1, "x"), (301, 5, None, "", 1, "x"), (None, 1, "user", "a", 1, "x")]
    turns = defaultdict(list)
    for c, t, role, text, *_ in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1])):
        if c is not None:
            turns[c].append((role or "", text or ""))
    turns[400] = []
    extra = spark.createDataFrame([(400,), (0,)], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(partitions), extra).collect()
    assert Counter(map(tuple, got)) == Counter(_trie(turns))


def test_repeated_turns_and_no_conversations(spark):
    twice = spark.createDataFrame([(1, 0, "user", "a", 1, "x")] * 2, SCHEMA)
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in conversation_trie(twice).collect()} == {(1, 0, 1), (1, 1, 1), (1, 2, 1)}
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_running_sums_wrap_and_cross_ranges(spark):
    rnd = random.Random(2)
    rows = [(0 if i % 3 else i, i, rnd.randrange(-(2**63), 2**63)) for i in range(2000)]
    sums, expected = defaultdict(int), set()
    for g, i, v in rows:
        before = sums[g]
        sums[g] = (before + v + 2**63) % 2**64 - 2**63
        expected.add((g, i, sums[g], before))
    table = spark.createDataFrame(rows, "g long, i long, v long")
    assert {tuple(r) for r in scans.running_sums(table, "g", ["i"], ["v"]).collect()} == expected


def test_ranks_of_a_long_list(spark, monkeypatch):
    monkeypatch.setattr(scans, "WALKED_AT_ONCE", 50)
    order = [0, *random.Random(3).sample(range(1, 1500), 1499)]
    links = spark.createDataFrame(list(zip(order, [*order[1:], None], strict=True)), "element long, next long")
    assert {r["element"]: r["rank"] for r in scans.list_ranks(links).collect()} == {e: i for i, e in enumerate(order)}
