"""Quality rules against a plain Python version, and against labelled documents."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from specrank.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_counts_equal_brute_force(spark, vocabulary):
    rnd = random.Random(6)
    words = ["".join(rnd.choices("abcé#|", k=rnd.randint(1, 5))) for _ in range(12)]
    texts = ["".join(w + rnd.choice("  \n\t") for w in rnd.choices(words, k=rnd.randint(1, 80))) for _ in range(200)]
    texts += [None, "", "\n\n", "a b c d e", "a b c d e " * 3, "a\n a\na\n\n\n", "x" * 20_000, "a b \x1c c", texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, tokens int")
    got = {r["doc_id"]: r for r in quality_rules.apply_rules(docs, vocabulary).collect()}
    assert {i: tuple(r)[1:7] for i, r in got.items()} == {i: _counts(t) for i, t in enumerate(texts)}
    assert not any(r["kept"] and r["base_failed"] for r in got.values())
    assert quality_rules.apply_rules(docs.drop("lang").limit(0), vocabulary).count() == 0


def test_poor_documents_leave_and_good_ones_stay(spark, sf01, vocabulary):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_rules.apply_rules(docs, vocabulary).join(labels, "doc_id").where("n_words >= 10")
    kept = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg({"kept": "count"}).join(
        judged.where("kept").groupBy("quality").count(), "quality", "left"
    ).selectExpr("quality", "coalesce(count, 0) / `count(kept)` as share").collect()}
    assert kept[1] >= 0.95 and kept[0] <= 0.2
