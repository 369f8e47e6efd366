"""The corpus jobs' own columns, and the pipeline, over small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from specrank.llm import mixing, pii, queries

DOCUMENTS = "doc_id long, text string, source string, _draw long"
LABELS = "doc_id long, toxic int, quality int"

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _plain_spans(text: str) -> list[str]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


def _write(spark, folder, docs, labels=()) -> str:
    rows = [(*d, "web", 7)[:4] for d in docs]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_personal_data_equals_plain_search(spark, tmp_path):
    rnd = random.Random(4)
    parts = ["+", "1", "55", "255", "4111 1111 1111 1111", "4111-1111", ".", ".", " ", "-", "(", "@", "a", "b-c.de", "é"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(1500)]
    got = queries.personal_data(spark, _write(spark, tmp_path, enumerate(texts))).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = _plain_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), texts[r["doc_id"]]
        assert [r[f"n_{k}"] for k in PLAIN] == [sum(s.startswith(k) for s in spans) for k in PLAIN]
        assert set(spans) <= set(r["spans"].split(","))


def test_unusual_forms_of_personal_data_are_added(spark):
    # All made up for the test.
    forms = [
        "Phone: +1 555 010 9999", "Phone: (0555) 010 9999.", "mail: ann (at) example (dot) org, card: 4111.1111.1111.1111",
        "Released on 2024-10-12 10.30, version 3.14, for 1200 300 users.", "call 2024-10-12 10.30",
    ]
    docs = spark.createDataFrame([(i, forms[i % 5]) for i in range(300)], "doc_id long, text string")
    found = {
        r["doc_id"] % 5: {forms[r["doc_id"] % 5][s["start"] : s["end"]] for s in r["added"]}
        for r in pii.personal_data(docs).collect()
    }
    assert found == {
        0: set(), 1: {"(0555) 010 9999"}, 2: {"ann (at) example (dot) org", "4111.1111.1111.1111"}, 3: set(), 4: set(),
    }


def test_repeated_passages_digest(spark, tmp_path):
    words = [f"w{i}" for i in range(25)]
    texts = [" ".join(words), "new " + "  ".join(words) + " end", None]
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.repeated_passages(spark, _write(spark, tmp_path, enumerate(texts))).collect()}
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in (texts[0], "new end", "")]
    assert got == {0: (25, 0, digest[0]), 1: (27, 25, digest[1]), 2: (0, 0, digest[2])}


def test_decisions_by_threshold_and_fold(spark):
    scores = spark.createDataFrame([(1, 0.29), (6, 0.3), (3, 0.5)], "doc_id long, score double")
    got = {r["doc_id"]: (r["held_out"], r["predicted"]) for r in queries.decided(scores, 0.3).collect()}
    # crc32 of "1", "6" and "3", modulo five: 3, 0 and 1, so the second is held out.
    assert got == {1: (False, 0), 6: (True, 1), 3: (False, 1)}


def test_mixing_leaves_columns_with_inner_names_alone(spark):
    names = ["_draw", "_source", "_cdf", "_count", "_copy", "_order"]
    docs = spark.range(200).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.lit("web").alias("source"),
        *(F.concat(F.lit(n), F.col("id")).alias(n) for n in names),
    )
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() > 100
    assert mixed.exceptAll(mixed.join(docs, docs.columns, "left_semi")).count() == 0


@pytest.fixture
def corpus():
    """Clean texts, exact copies, near copies and toxic texts, with their labels."""
    rnd = random.Random(6)
    vocabulary = ["".join(rnd.choices("abcdefghijklmnop", k=6)) for _ in range(500)]
    texts = [rnd.choices(vocabulary, k=80) for _ in range(60)]
    near = [*texts[0][:79], "changed"]
    # The insult is made up for the test.
    toxic = [[*rnd.choices(vocabulary, k=20), *["zzgrob"] * 4, *rnd.choices(vocabulary, k=20)] for _ in range(40)]
    rows = [" ".join(t) for t in [*texts, texts[1], near, *toxic]] + [None, ""]
    labels = [(i, int(62 <= i < 102), 1) for i in range(len(rows))]
    return list(enumerate(rows)), labels


def test_pipeline_keeps_clean_documents(spark, tmp_path, corpus):
    docs, labels = corpus
    folder = _write(spark, tmp_path, docs, labels)
    table = queries.read_table(spark, folder, "documents")
    columns, kept = table.columns, {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        table = corpus_pipeline.stored(stage(spark, table, folder), "stage")
        assert table.columns == columns
        kept[name] = {r["doc_id"] for r in table.collect()}
    clean = {*range(62), 102, 103}
    assert kept["toxicity"] == clean
    assert kept["exact dedup"] == clean - {1, 102}
    gone = kept["exact dedup"] - kept["near dedup"]
    assert len(gone) == 1 and gone <= {0, 61}
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed and packed <= kept["near dedup"]


def test_pipeline_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path, [])).count() == 0
