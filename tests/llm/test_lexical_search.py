"""Ranked lexical search against a plain Python version."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from specrank.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _ranked(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    found = {i: _terms(t) for i, t in docs}
    length = {i: sum(c.values()) for i, c in found.items()}
    n_docs, n_all = sum(n > 0 for n in length.values()), sum(length.values())
    held = Counter(t for c in found.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in found.items():
            m = 75 + 25 * length[i] * n_docs // n_all
            score = sum(
                k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, k in _terms(text).items() if c[t]
            )
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)}
    return out


def _texts() -> tuple[list[tuple], list[tuple]]:
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdeéłŻ1", k=rnd.randint(1, 4))) for _ in range(80)]
    texts = ["".join(w + rnd.choice([" ", "-", "\n", "?!"]) for w in rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "...", texts[0], texts[0], texts[0].upper(), "a" * 30_000, " ".join(rnd.choices(words, k=20_000))]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randint(1, 12)))) for i in range(25)] + [(25, None), (26, "?"), (27, "nowhere1")]
    return list(enumerate(texts)), items


def test_search_equals_brute_force(spark, monkeypatch):
    docs, items = _texts()
    documents = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, query string")
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    expected = _ranked(docs, items, 5)
    assert Counter(map(tuple, lexical_search.search(documents.repartition(6), queries, 5).collect())) == Counter(expected)
    # The same in several automata, short pieces and few scores at once.
    for name, value in (("TERMS_AT_ONCE", 30), ("PIECE", 50), ("SCORES_AT_ONCE", 60), ("TEXTS_AT_ONCE", 7)):
        monkeypatch.setattr(lexical_search, name, value)
    assert Counter(map(tuple, lexical_search.search(documents, queries, 5).collect())) == Counter(expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    one = spark.createDataFrame([(1, "a b", 1)], "doc_id long, text string, item_id long")
    assert lexical_search.search(none, one).count() == 0
    assert lexical_search.search(one, none).count() == 0
