"""Remove passages that repeat, located with Aho-Corasick automata.

Every window of ``WINDOW_WORDS`` words holds a phrase picked by its content
alone, so equal windows hold equal phrases. Phrases are counted over the whole
corpus. The recurring ones are compiled into automata, one shard for each group
of documents and the phrases that occur in it, and all documents stream through
their shard's automaton, which locates every occurrence. Windows around them
are confirmed: the smallest document id that holds a window owns it, and
everybody else's copy goes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrank.llm.common import whole_text
from specrank.llm.words import Words, rolling, split_words
from specrank.session import ship_package, stored

WINDOW_WORDS = 20
PHRASE_WORDS = 8
# Phrases that fit in a window; one of them is picked.
CHOICES = WINDOW_WORDS - PHRASE_WORDS + 1
LETTERS = 64
# Characters of text that share an automaton.
SHARD_CHARACTERS = 8_000_000
TEXTS_AT_ONCE = 1_000


def picked_phrases(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all phrases of a text, and the start of those some window picks."""
    phrases = rolling(hashes, PHRASE_WORDS)
    if len(phrases) < CHOICES:
        return phrases, np.zeros(0, np.int64)
    picks = sliding_window_view(phrases, CHOICES).argmin(axis=1) + np.arange(len(phrases) - CHOICES + 1)
    return phrases, picks[np.concatenate([[True], picks[1:] != picks[:-1]])]


def phrase_counts(texts: DataFrame) -> DataFrame:
    """``phrase``, ``shard`` and number ``n`` of the picked phrases."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                b = whole.slice(at, TEXTS_AT_ONCE)
                words, found, shards = split_words(b.column("text")), [], []
                for (start, end), shard in zip(words.spans(), b.column("shard").to_pylist(), strict=True):
                    phrases, picks = picked_phrases(words.hashes[start:end])
                    found.append(phrases[picks])
                    shards.append(np.full(len(picks), shard))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(shards), pa.int32())],
                    ["phrase", "shard"],
                )

    return texts.mapInArrow(read, "phrase long, shard int").groupBy("phrase", "shard").agg(
        F.count("*").alias("n")
    )


def spelled(codes: np.ndarray, distinct: int) -> tuple[str, int]:
    """Words as strings of a few letters each, for automata with narrow branches.

    Each of a word's letters has an alphabet of its own, so a match can't begin
    inside a word. Also returns the letters per word.
    """
    letters = max(1, math.ceil(math.log(max(2, distinct), LETTERS)))
    digits = [codes // LETTERS**k % LETTERS + k * LETTERS for k in range(letters)]
    return np.stack(digits, axis=1).astype("<u4").tobytes().decode("utf-32-le"), letters


def locate(words: Words, recurring: np.ndarray) -> list[np.ndarray]:
    """For every text, the starts of windows that hold a recurring phrase.

    Phrases are spelled by the numbers of their words, so the automaton compares
    words, not hashes.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    corpus, letters = spelled(words.codes, len(words.distinct))
    recurring = np.sort(recurring)
    for start, end in words.spans() if len(recurring) else ():
        phrases, picks = picked_phrases(words.hashes[start:end])
        at = np.minimum(np.searchsorted(recurring, phrases[picks]), len(recurring) - 1)
        for p in (start + picks[recurring[at] == phrases[picks]]).tolist():
            automaton.add_word(corpus[letters * p : letters * (p + PHRASE_WORDS)], 1)
    if len(automaton):
        automaton.make_automaton()
    located = []
    for start, end in words.spans():
        n = end - start - WINDOW_WORDS + 1
        if n <= 0 or not len(automaton):
            located.append(np.zeros(0, np.int64))
            continue
        text = corpus[letters * start : letters * end]
        e = np.array([i for i, _ in automaton.iter(text)], np.int64) // letters
        # A phrase that ends with word e lies in the windows from e - 19 to e - 7.
        change = np.zeros(end - start + 2, np.int64)
        np.add.at(change, np.maximum(e - WINDOW_WORDS + 1, 0), 1)
        np.add.at(change, e - PHRASE_WORDS + 2, -1)
        located.append(np.flatnonzero(np.cumsum(change)[:n] > 0))
    return located


def _windows(texts: pa.Table, phrases: pa.Table) -> pa.Table:
    """``window`` hash and ``doc_id`` of every located window, once per document."""
    words = split_words(texts.column("text").combine_chunks())
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    located = locate(words, phrases.column("phrase").to_numpy().view(np.uint64))
    for (start, end), at, doc in zip(words.spans(), located, texts.column("doc_id").to_pylist(), strict=True):
        if len(at):
            found.append(np.unique(rolling(words.hashes[start:end], WINDOW_WORDS)[at]))
            owners.append(np.full(len(found[-1]), doc))
    return pa.table({"window": np.concatenate(found).view(np.int64), "doc_id": np.concatenate(owners)})


def _without_repeats(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Each document without the windows it doesn't own and those it repeats."""
    words = split_words(texts.column("text").combine_chunks())
    value, doc_of = known.column("value").to_numpy().view(np.uint64), known.column("doc_id")
    is_phrase = doc_of.is_null().to_numpy()
    located = locate(words, value[is_phrase])
    owned_by, owned = doc_of.filter(pa.array(~is_phrase)).to_numpy(), value[~is_phrase]
    order = np.argsort(owned_by, kind="stable")
    owned_by, owned = owned_by[order], owned[order]
    ids = texts.column("doc_id").to_numpy()
    first, last = np.searchsorted(owned_by, ids, "left"), np.searchsorted(owned_by, ids, "right")
    rows = []
    for k, ((start, end), at) in enumerate(zip(words.spans(), located, strict=True)):
        n = end - start
        kept = np.ones(n, dtype=bool)
        if len(at):
            windows = rolling(words.hashes[start:end], WINDOW_WORDS)[at]
            original = np.zeros(len(at), dtype=bool)
            original[np.unique(windows, return_index=True)[1]] = True
            gone = at[~(original & np.isin(windows, owned[first[k] : last[k]]))]
            change = np.zeros(n + 1, np.int64)
            change[gone] += 1
            change[gone + WINDOW_WORDS] -= 1
            kept = np.cumsum(change)[:n] == 0
        left = words.codes[start:end][kept].tolist()
        rows.append((n, n - len(left), " ".join(map(words.distinct.__getitem__, left))))
    counts = [pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)]
    columns = [texts.column("doc_id"), *counts, pa.array([r[2] for r in rows])]
    return pa.table(columns, ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word of a 20-word window that also starts earlier in the corpus.

    Earlier is a smaller ``doc_id``, or the same document and an earlier start.
    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Returns one row per document: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text`` (the words left, joined by one space). Null
    texts have no words. Ids must be unique; rows that repeat one keep their words
    as if they stood alone.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = math.ceil(size / SHARD_CHARACTERS) or 1
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        whole_text().alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"),
    )
    phrases = stored(
        phrase_counts(texts)
        .groupBy("phrase")
        .agg(F.sum("n").alias("n"), F.collect_list("shard").alias("shards"))
        .where("n > 1")
        .select("phrase", F.explode("shards").alias("shard")),
        "recurring-phrases",
    )
    by_shard = texts.groupBy("shard")
    windows = by_shard.cogroup(phrases.groupBy("shard")).applyInArrow(_windows, "window long, doc_id long")
    owners = windows.groupBy("window").agg(F.min("doc_id").alias("doc_id"))
    known = phrases.select("shard", F.col("phrase").alias("value"), F.lit(None).cast("long").alias("doc_id"))
    known = known.unionByName(
        owners.select(
            F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"),
            F.col("window").alias("value"),
            "doc_id",
        )
    )
    return by_shard.cogroup(known.groupBy("shard")).applyInArrow(
        _without_repeats, "doc_id long, n_words long, n_removed long, kept_text string"
    )
