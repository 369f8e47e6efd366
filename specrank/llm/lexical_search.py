"""Ranked lexical search by scanning the documents, without an index.

The terms of all queries form one Aho-Corasick automaton, each between two
spaces so that only whole terms match. One scan of the documents counts how many
hold each term, a second one scores every document for every query and keeps each
task's best. Only those are moved.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specrank.llm.common import whole_text
from specrank.session import ship_package

TOP = 20
# Pairs of a query and one of its terms in an automaton; more take further scans.
TERMS_AT_ONCE = 200_000
TEXTS_AT_ONCE = 500
# Characters and scores that are worked on at once.
PIECE, SCORES_AT_ONCE = 4_000_000, 2_000_000
# Weight of a document's length, in hundredths.
LENGTH_SHARE = 25
BUCKETS = 256

TERM = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Letters, digits and all bytes beyond ASCII are kept, capitals lowered, and
# everything else parts terms. A character beyond ASCII has only such bytes.
_KEPT = (string.ascii_letters + string.digits).encode()
BYTES = bytes(ord(chr(b).lower()) if b in _KEPT else b if b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class Queries:
    """Some queries' terms: ``starts[t]`` to ``starts[t + 1]`` are the places of term t."""

    ids: list
    terms: list[str]
    starts: np.ndarray
    query: np.ndarray
    times: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for k, t in enumerate(self.terms):
            found.add_word(f" {t.encode().decode('latin-1')} ", k)
        found.make_automaton()
        return found


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries with their terms, so many at once that an automaton holds them."""
    lowered = F.translate(whole_text(), string.ascii_uppercase, string.ascii_lowercase)
    found = items.distinct().select("item_id", F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
    counted = found.groupBy("item_id", "term").agg(F.count("*").alias("times"))
    blocks = -(-counted.count() // TERMS_AT_ONCE)
    for block in range(blocks):
        rows = counted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("term").collect()
        ids = {i: k for k, i in enumerate(dict.fromkeys(r["item_id"] for r in rows))}
        terms = {t: k for k, t in enumerate(dict.fromkeys(r["term"] for r in rows))}
        sizes = np.bincount([terms[r["term"]] for r in rows], minlength=len(terms))
        yield Queries(
            list(ids), list(terms), np.concatenate([[0], np.cumsum(sizes)]),
            np.array([ids[r["item_id"]] for r in rows], np.int64), np.array([r["times"] for r in rows], np.int64),
        )


def term_counts(texts: pa.Array, automaton: ahocorasick.Automaton, n_terms: int) -> tuple[np.ndarray, ...]:
    """Each text's length in terms; then text, term and count of all terms found."""
    raw = texts.cast(pa.binary()).to_pylist()
    starts = np.cumsum([1, *(len(t) + 1 for t in raw)])
    joined = b" ".join([b"", *raw, b""]).translate(BYTES)
    gap = np.frombuffer(joined, np.uint8) == 32
    lengths = np.diff(np.searchsorted(np.flatnonzero(gap[:-1] & ~gap[1:]) + 1, starts))
    keys, at = [np.zeros(0, np.int64)], 0
    while at < len(joined) - 1:
        # A piece ends with the space that the next one begins with.
        end = joined.find(b" ", min(at + PIECE, len(joined) - 1))
        matches = automaton.iter(joined[at : end + 1].decode("latin-1"))
        flat = np.fromiter(itertools.chain.from_iterable(matches), np.int64).reshape(-1, 2)
        owner = np.searchsorted(starts, flat[:, 0] + at - 1, side="right") - 1
        keys.append(owner * n_terms + flat[:, 1])
        at = end
    found, counts = np.unique(np.concatenate(keys), return_counts=True)
    return lengths, found // n_terms, found % n_terms, counts


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for at in range(0, b.num_rows, TEXTS_AT_ONCE):
            yield b.slice(at, TEXTS_AT_ONCE)


def corpus_counts(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each query term."""
    n_terms = len(queries.terms)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = queries.automaton()
        # The last two stand for any term: documents with one, and all terms.
        held = np.zeros(n_terms + 2, np.int64)
        for b in _slices(batches):
            lengths, _, terms, _ = term_counts(b.column("text"), automaton, n_terms)
            held[:-2] += np.bincount(terms, minlength=n_terms)
            held[-2:] += [np.count_nonzero(lengths), lengths.sum()]
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "n"])

    counted = docs.select(whole_text().alias("text")).mapInArrow(read, "term long, n long")
    held = np.zeros(n_terms + 2, np.int64)
    for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[r["term"]] = r["n"]
    return int(held[-2]), int(held[-1]), held[:-2]


class Best:
    """The best documents of each query among those seen so far."""

    def __init__(self, n_queries: int, top: int):
        self.top, self.least = top, np.ones(n_queries, np.int64)
        self.rows = np.zeros((3, 0), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each query."""
        doc, query = np.nonzero(scores >= self.least)
        rows = np.concatenate([self.rows, [query, -scores[doc, query], ids[doc]]], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        first = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - first
        full = place == self.top - 1
        self.least[rows[0, full]] = -rows[1, full]
        self.rows = rows[:, place < self.top]


def scored(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """Each task's best documents for every query: ``query``, ``doc_id`` and ``score``."""
    n_docs, n_all, held = corpus_counts(docs, queries)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
    n_terms, n_queries = len(queries.terms), len(queries.ids)
    at_once = max(1, SCORES_AT_ONCE // n_queries)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, best = queries.automaton(), Best(n_queries, top)
        sizes = np.diff(queries.starts)
        for b in _slices(batches):
            lengths, text, term, times = term_counts(b.column("text"), automaton, n_terms)
            # Python's integers, since lengths times documents may exceed 64 bits.
            share = np.array([LENGTH_SHARE * n * n_docs // max(1, n_all) for n in lengths.tolist()], np.int64)
            norm = 100 - LENGTH_SHARE + share
            worth = weights[term] * ((1_000_000_000 * times) // (1000 * times + 12 * norm[text]))
            ids = b.column("doc_id").to_numpy(zero_copy_only=False)
            for first in range(0, b.num_rows, at_once):
                a, z = np.searchsorted(text, [first, first + at_once])
                size = sizes[term[a:z]]
                owner = np.repeat(np.arange(a, z), size)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + queries.starts[term[owner]]
                cell = (text[owner] - first) * n_queries + queries.query[place]
                value = worth[owner] * queries.times[place]
                cells = min(at_once, b.num_rows - first) * n_queries
                # Sums in double precision are exact for each half of the bits.
                high, low = (np.bincount(cell, v, cells).astype(np.int64) for v in (value >> 24, value & 0xFFFFFF))
                best.add(((high << 24) + low).reshape(-1, n_queries), ids[first : first + at_once])
        query, score, doc = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, doc, -score)], ["query", "doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).dropna()
    return texts.mapInArrow(read, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of every query.

    ``docs`` needs ``doc_id`` (an integer) and ``text``, ``items`` needs ``item_id``
    and ``text``; other columns are ignored. Terms are runs of letters, digits and
    characters beyond ASCII; only A to Z are lowered. Returns ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score`` (above 0). Equal scores rank by ``doc_id``.

    Null and empty texts have no term, and a query without terms finds nothing. An
    ``item_id`` on several texts is one query with the terms of all; a repeated row
    counts once. Rows without a ``doc_id`` count in the statistics but aren't found.
    A document row that is repeated is found as often as it stands there.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select("item_id", "text")
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for queries in query_blocks(items):
        rows = scored(docs, queries, top)
        # Many tasks' best are thinned out in buckets before they meet.
        for keys in (["query", F.pmod("doc_id", F.lit(BUCKETS))], ["query"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            rows = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ids = spark.createDataFrame(list(enumerate(queries.ids)), f"query long, item_id {kind}")
        found = found.unionByName(rows.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return found
