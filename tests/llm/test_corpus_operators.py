"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from specrank.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    licenses,
    mixing,
    packing,
    pii,
    quality,
    repeated_passages,
    toxicity,
)
from specrank.operators.components import components

RND = random.Random(3)
VOCABULARY = ["".join(RND.choices("abcdefghiklmnoprstu", k=RND.randint(2, 8))) for _ in range(400)]
SCHEMA = "doc_id long, text string, source string, leaf string, _copy long"


def _words(n: int) -> list[str]:
    return RND.choices(VOCABULARY, k=n)


def _texts() -> list[str | None]:
    """Copies, near copies, a shared passage, and odd rows: null, empty, blank, long."""
    base, passage = _words(150), _words(30)
    texts: list[str | None] = [" ".join(base)] * 4 + [" ".join(base).upper()]
    for _ in range(25):
        near = list(base)
        near[RND.randrange(150)] = "edited"
        texts.append(" ".join(near))
    texts += [" ".join(_words(40) + passage + _words(40)) for _ in range(12)]
    texts += [" ".join(_words(RND.randint(1, 200))) for _ in range(40)]
    return texts + [None, "", "", " \n ", "one two", "one two", "é\x1cΣΑΣ <|endoftext|> J̌", " ".join(_words(9000))]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = _texts()
    RND.shuffle(texts)
    # The last two columns clash with names that operators use inside.
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _reach(ids, pairs) -> dict:
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), t or "")].append(i)
    expected = {
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == expected
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_jaccard_join(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    pairs = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])
    ]
    links, reach = Counter(i for p in pairs for i in p), _reach(sets, pairs)
    got = {r["doc_id"]: r for r in jaccard_join.jaccard_join(docs).collect()}
    assert {i: (r["n_links"], r["class_id"]) for i, r in got.items()} == {i: (links[i], reach[i]) for i in sets}


def test_jaccard_join_over_many_tiles(docs, monkeypatch):
    whole = sorted(map(tuple, jaccard_join.jaccard_join(docs).collect()))
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 6)
    assert sorted(map(tuple, jaccard_join.jaccard_join(docs).collect())) == whole


@pytest.mark.parametrize("similarity", [0.8, 0.82])
def test_isolated_pairs_meet_with_the_target_recall(similarity):
    rng = np.random.default_rng(7)
    # Two sets of 900 with 800 in common are alike by 0.8.
    common = round(1800 * similarity / (1 + similarity))
    pairs = 10_000
    tokens = []
    for _ in range(pairs):
        both, *own = np.split(rng.integers(0, 2**63, 1800 - common, dtype=np.uint64), [common, 900])
        tokens.append(jaccard_join.sampled_tokens([np.concatenate([both, x]) for x in own]))
    left, right = (np.stack([t[k] for t in tokens]) for k in (0, 1))
    runs = jaccard_join.runs_needed(jaccard_join.MIN_SIMILARITY, jaccard_join.TARGET_RECALL)
    met = (jaccard_join.paths(left, runs) == jaccard_join.paths(right, runs)).any(axis=1)
    assert met.mean() >= jaccard_join.TARGET_RECALL - 0.001


def test_copies_are_dropped_by_row(spark):
    a, b, c = (" ".join(_words(40)) for _ in range(3))
    # An id repeated with its text, one that stands on two texts, and rows without an id.
    made = [(1, a), (1, a), (2, b), (2, a), (None, a), (None, c), (3, c), (4, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    rest = [(2, b), (3, c), (4, None)]
    assert Counter(map(tuple, exact_dedup.without_duplicates(docs).collect())) == Counter([(2, a), *rest])
    assert Counter(map(tuple, jaccard_join.one_of_each_class(docs).collect())) == Counter([(1, a), *rest])


def test_toxic_texts_are_dropped_by_row(spark):
    clean, toxic = " ".join(VOCABULARY[:50]), " ".join([*VOCABULARY[:50], *["rascal"] * 3])
    made = [(i, toxic if i % 2 else clean) for i in range(100)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in made], "doc_id long, toxic int")
    # One id stands on both texts, and both also come without an id.
    made += [(200, clean), (200, toxic), (None, clean), (None, toxic)]
    left = toxicity.without_toxic(spark.createDataFrame(made, "doc_id long, text string"), labels)
    assert Counter(map(tuple, left.collect())) == Counter(r for r in made if r[1] == clean)


def test_repeated_passages(docs, rows, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_CHARACTERS", 20_000)
    seen, expected = set(), {}
    for i, t, *_ in sorted(rows, key=lambda r: r[0]):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        kept = [True] * len(w)
        for s in range(len(w) - 19):
            window = tuple(w[s : s + 20])
            if window in seen:
                kept[s : s + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(w), len(w) - sum(kept), " ".join(x for x, k in zip(w, kept, strict=True) if k))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in got} == expected


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t, *_ in rows}
    pieces = packing.pack_documents(docs, path).collect()
    covered, sequences = Counter(), defaultdict(list)
    for p in pieces:
        part = ids[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert (len(part), zlib.crc32(part.tobytes())) == (p["length"], p["ids_crc32"])
        covered[p["doc_id"]] += p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert covered == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS


def test_new_words_are_tokenised_together(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    given, tokenised = [], packing.tokenised
    monkeypatch.setattr(packing, "tokenised", lambda t, texts: given.extend(texts) or tokenised(t, texts))
    # Made-up words, with marks and contractions after, within and before them.
    words = [a + b for a in VOCABULARY[:60] for b in VOCABULARY[60:120]]
    odd = "it's It'S, x's. 'tis rock'n'roll (a) b), c... d&&& e_f g7 7g é, ñ'll! ... ' \u01c5a. 漢字。 a\u0301b. ok\u00a0so"
    texts = [" ".join(words), ", ".join(words[::2]), "&&& ".join(words[::3]), odd]
    whole = Tokenizer.from_file(path)
    expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in packing.WordIds(path).encode(texts)] == expected
    assert len(given) < len(words) / 20


def test_packing_plan_wastes_little():
    lengths = Counter(min(4096, int(RND.lognormvariate(6.3, 1)) + 1) for _ in range(20_000))
    plan = packing.plan_sequences(dict(lengths), 4096)
    packed = Counter()
    for pattern, times in plan:
        for n, k in pattern.items():
            packed[n] += k * times
    assert packed == lengths
    tokens = sum(n * k for n, k in lengths.items())
    assert tokens / (4096 * sum(t for _, t in plan)) > 0.99


def test_mixing_meets_target_shares(spark):
    made = [(i, "word " * 20, "big" if i % 10 else "small", "x", i) for i in range(6000)]
    docs = spark.createDataFrame(made, SCHEMA)
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1}, copy_column="_copy")
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 3000) < 250 and abs(counts["small"] - 3000) < 250
    copies = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    # Poisson with mean five: variance equals mean, and e^-5 of the documents are left out.
    copies += [0] * (600 - len(copies))
    assert abs(np.mean(copies) - 5) < 0.4 and abs(np.var(copies) - 5) < 1.2
    again = mixing.mix_sources(docs.repartition(7), {"big": 1, "small": 1}, copy_column="_copy")
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, mixed.collect()))


def test_personal_data_base_spans(spark):
    # All made up for the test.
    texts = [
        "é a.b@c.de, x@y and 1.2.3.4.5.6.7.8 then 256.1.1.1",
        "pay 4111 1111 1111 1111 or 4111 1111 1111 1112 now",
        "call +1 (555) 010-9999 or +12",
        "9" * 30_000 + " " + "a" * 30_000 + "@",
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in pii.personal_data(docs).collect()}
    values = {
        i: [(pii.KINDS[s["kind"]], texts[i][s["start"] : s["end"]]) for s in r["base"]] for i, r in found.items()
    }
    assert values == {
        0: [("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
        1: [("card", "4111 1111 1111 1111")],
        2: [("phone", "+1 (555) 010-9999")],
        3: [], 4: [], 5: [],
    }


def test_embedding_links(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(15, 16))
    near = np.repeat(centres, 8, axis=0) + rng.normal(scale=0.11, size=(120, 16))
    vectors = [list(map(float, v)) for v in [*near, *near[:5]]]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    made = [(i, v, None if i == 3 else i % 2, "x") for i, v in enumerate([*vectors, *odd])]
    docs = spark.createDataFrame(made, "vec_id long, embedding array<float>, label int, block string")
    good = [(i, np.array(v, np.float32).astype(float), k) for i, v, k, _ in made[: len(vectors)] if k is not None]

    def cosine(a, b):
        return a @ b / np.sqrt((a @ a) * (b @ b))

    pairs = [(i, j) for i, a, k in good for j, b, m in good if i < j and k == m and cosine(a, b) >= 0.98]
    links, reach = Counter(i for p in pairs for i in p), _reach([r[0] for r in made], pairs)
    assert pairs
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.near_duplicates(docs).collect()}
    assert got == {r[0]: (links[r[0]], reach[r[0]]) for r in made}


def test_share_of_vector_pairs_compared_falls_with_size():
    def share(n: int) -> float:
        halvings = round(np.log2(n / embedding_dedup.CELL_ROWS))
        space = embedding_dedup.Subspaces(64, halvings, 0.98)
        rotated = space.unit(np.random.default_rng(0).normal(size=(n, 64))) @ space.turn
        compared = 0
        for block in range(len(space.blocks)):
            _, cell, own = space.cells(rotated, block)
            everyone, home = (np.bincount(c, minlength=1 << halvings) for c in (cell, cell[cell == own]))
            compared += (home * (everyone - home / 2)).sum()
        return compared / (n * n / 2)

    assert share(200_000) < 0.25 < share(50_000) < 0.6


def test_components_of_a_long_chain(spark):
    order = RND.sample(range(60), 60)
    pairs = list(zip(order, order[1:], strict=False))
    got = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == dict.fromkeys(range(60), 0)


def test_license_inheritance(spark):
    made = [
        (1, "http://h.example/a/LICENSE.txt", "Released under the MIT License."),
        (2, "http://h.example/a/b/c.html?x=/y", "<p>plain</p>"),
        (3, "http://h.example/a/b/", "<p>Licensed under CC BY-NC 4.0.</p>"),
        (4, "http://h.example/a/d.html", ""),
        (5, "http://h.example/e.html", "This work is licensed under the GNU General Public License, version 3."),
        (6, "http://h.example/f.html", None),
        (7, None, "x"),
    ]
    files = spark.createDataFrame(made, "page_id long, url string, html string")
    got = {r["page_id"]: r["license"] for r in licenses.scan_licenses(files, "page_id", "url", "html").collect()}
    assert got == {1: "MIT", 2: "CC-BY-NC-4.0", 3: "CC-BY-NC-4.0", 4: "MIT", 5: "GPL-3.0", 6: None, 7: None}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Some words before. Copyright 2024 Example Ltd. Licensed under the Apache License, Version 2.0. More.", "Apache-2.0"),
        ("<p>This page is licensed under <a href='x'>CC BY 4.0</a>, its pictures are not.</p>", "CC-BY-4.0"),
        ("The tool is distributed under the terms of\nthe GPLv3; see below.", "GPL-3.0"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
         "associated documentation files (the \"Software\"), to deal\nin the Software without restriction", "MIT"),
        ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted "
         "provided that the following conditions\n# are met:\n# 1. Redistributions of", "BSD-3-Clause"),
        ('<a rel="license" href="https://creativecommons.org/licenses/by-sa/4.0/"><img src="x"></a>', "CC-BY-SA-4.0"),
        ('<link href="https://www.gnu.org/licenses/gpl-3.0.html" rel="license">', "GPL-3.0"),
        ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        ("Version: 2\nLicense: MIT\nAuthor: x", "MIT"),
        ("This project is MIT licensed.", "MIT"),
        ("This project is not MIT licensed.", None),
        ('<a href="https://creativecommons.org/licenses/by-sa/4.0/">About this licence</a>', None),
        ("This is not licensed under the MIT License.", None),
        ("We compare the MIT License with the GPL.", None),
        ("Licensed under the Apache License, Version 1.1.", None),
    ],
)
def test_license_notice_in_running_text(text, expected):
    found = licenses.notice(text, licenses.Templates(licenses.TEMPLATES), licenses.MIN_COSINE)
    assert (found and found["license"]) == expected


def test_license_file_with_only_a_title(spark):
    made = [(1, "h.example/a/LICENSE", "MIT License\n\nCopyright 2024"), (2, "h.example/a/b.html", "MIT License")]
    files = spark.createDataFrame(made, "page_id long, url string, html string")
    got = {r["page_id"]: r["inherited_from"] for r in licenses.scan_licenses(files, "page_id", "url", "html").collect()}
    assert got == {1: None, 2: "h.example/a/"}


def test_fuzzy_lexicon_is_one_edit():
    lexicon = toxicity.FuzzyLexicon(["rascal"])
    assert lexicon.exact("rascals") == "rascal"
    for word in ("rascl", "rasscal", "razcal", "rascan"):
        assert lexicon.misspelled(word) == "rascal"
    assert not any(map(lexicon.misspelled, ("rscl", "razcan", "pascals", "tall")))


def test_misspelled_stem_with_an_ending_counts_like_the_entry():
    hits = toxicity.Hits(toxicity.FuzzyLexicon(["rascal"]), frozenset(["rascaux"]))
    assert all(hits[w] for w in ("rascally", "razcally", "rasclly", "rasccals"))
    assert not hits["rascaux"]
    text = 'You {0}, such {0}s are out! They said "{0}ly" once.'
    assert toxicity.features(text.format("razcal"), hits) == toxicity.features(text.format("rascal"), hits)


def test_lexicon_holds_all_typical_words(spark):
    # Made-up words, no two of which begin with the same three letters.
    typical = [f"{a}{b}{c}uvo" for a in "bdfgklm" for b in "aeiouy" for c in "nprstxz"]
    rows = [(" ".join(typical), 1), (" ".join(VOCABULARY), 0)] * 20
    assert set(toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))) == set(typical)


@pytest.mark.parametrize("model, label, least", [(toxicity, "toxic", 0.95), (quality, "quality", 0.95)])
def test_held_out_accuracy(spark, sf01, model, label, least):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    score = toxicity.score_toxicity if model is toxicity else quality.score_quality
    scores = score(docs, model.fit(docs, labels)).join(labels.where("crc32(string(doc_id)) % 5 = 0"), "doc_id")
    right = scores.agg(F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int"))).first()[0]
    assert right >= least


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        exact_dedup.exact_duplicates(docs),
        jaccard_join.jaccard_join(docs),
        repeated_passages.remove_repeated_passages(docs),
        packing.pack_documents(docs, tokenizer),
        mixing.mix_sources(docs),
        pii.personal_data(docs),
        embedding_dedup.near_duplicates(vectors),
        toxicity.score_toxicity(docs, toxicity.fit(docs, labels)),
        quality.score_quality(docs, quality.fit(docs, labels)),
        licenses.scan_licenses(docs, "doc_id", "source", "text"),
    ):
        assert result.count() == 0
