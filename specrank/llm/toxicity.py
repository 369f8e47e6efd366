"""Score toxicity with a fuzzy lexicon and the context of its hits.

A lexicon of words and stems is learned from labelled documents. Levenshtein
automata run over the lexicon's trie also catch misspelled entries, save for
ordinary words that merely resemble one. Each hit
is weighed by its surroundings, so that quoted or reported words count apart
from abuse, and a logistic model turns the document's hits into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrank.llm.common import TEXTS_IN_BATCH, first_by_hash, is_held_out, whole_text
from specrank.llm.linear import Logistic, fit_logistic
from specrank.session import ship_package, stored

# Most labelled documents that the lexicon and the model are learned from.
MAX_TRAINING_DOCUMENTS = 10_000
STEM_LENGTHS = range(3, 13)
# An entry must be this much commoner in toxic text, in at least so many documents.
MIN_RATIO, MIN_DOCUMENTS = 6.0, 3
# Texts whose stems are counted together before the counts leave Python.
COUNTED_AT_ONCE = 500
# Counts of one word in one document beyond this say nothing new about the word.
MOST_PER_DOCUMENT = 3
# Log-likelihood gain that an entry needs over being equally common everywhere.
MIN_EVIDENCE = 10.0
# Shorter entries resemble too many words to be looked for with an edit.
MIN_FUZZY_LENGTH = 5
CONTEXT_WORDS = 8
CACHED_WORDS = 400_000

WORD = re.compile(r"[^\W_]+")
QUOTES = re.compile(r"[\"“”„«»‹›]")
REPORTING = frozenset("said says wrote called calls quoted quote reported term word".split())


@dataclass
class Node:
    """A trie node; ``entry`` is the lexicon entry that ends here."""

    entry: str | None = None
    children: dict[str, Node] = field(default_factory=dict)


class FuzzyLexicon:
    """Finds the entry a word starts with, as it is or misspelled by one edit."""

    def __init__(self, entries: list[str]):
        self.root = Node()
        self.halves: set[tuple[int, str]] = set()
        for e in entries:
            node = self.root
            for c in e:
                node = node.children.setdefault(c, Node())
            node.entry = e
            # One edit leaves the first or the last half of an entry as it is, and
            # moves the last one by one letter at most.
            if len(e) >= MIN_FUZZY_LENGTH:
                k = len(e) // 2
                self.halves |= {(0, e[:k]), (k - 1, e[k:]), (k, e[k:]), (k + 1, e[k:])}
        self.places = sorted({(at, at + len(half)) for at, half in self.halves})

    def exact(self, word: str) -> str | None:
        node = self.root
        for c in word:
            node = node.children.get(c)
            if node is None:
                return None
            if node.entry:
                return node.entry
        return None

    def misspelled(self, word: str) -> str | None:
        """Walk the trie and the word's Levenshtein automaton for one edit together.

        An automaton's state is the number of letters read and of edits made.
        After the one edit, the rest of the entry must follow as it is; any
        ending may follow the entry. With an ending, another first letter makes
        another word.
        """
        size, known = len(word), self.halves
        if not any((a, word[a:b]) in known for a, b in self.places):
            return None
        states = [(self.root, 0, 0)]
        while states:
            node, read, edits = states.pop()
            if node.entry and len(node.entry) >= MIN_FUZZY_LENGTH and (read == size or word[0] == node.entry[0]):
                return node.entry
            if read < size:
                if word[read] in node.children:
                    states.append((node.children[word[read]], read + 1, edits))
                if not edits:
                    states.append((node, read + 1, 1))
            if not edits:
                for child in node.children.values():
                    states.append((child, read, 1))
                    if read < size:
                        states.append((child, read + 1, 1))
        return None


class Hits(dict):
    """Word to whether it is an entry, misspelled or not; remembers common words.

    ``ordinary`` words resemble an entry but are no misspellings of it.
    """

    def __init__(self, lexicon: FuzzyLexicon, ordinary: frozenset[str] = frozenset()):
        super().__init__()
        self.lexicon, self.ordinary = lexicon, ordinary

    def __missing__(self, word: str) -> bool:
        hit = bool(self.lexicon.exact(word) or (word not in self.ordinary and self.lexicon.misspelled(word)))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = hit
        return hit


N_FEATURES = 10


def features(text: str, hits: Hits) -> list[float]:
    """What the model reads of a whole text: its hits, their rate and context."""
    lower = text.lower()
    words = WORD.findall(lower)
    found = list(map(hits.__getitem__, words))
    entries = found.count(True)
    n = max(1, len(words))
    quoted = densest = 0
    if entries:
        at = [i for i, f in enumerate(found) if f]
        first = 0
        for last, i in enumerate(at):
            while i - at[first] > 50:
                first += 1
            densest = max(densest, last - first + 1)
        # A quotation mark or a reporting word nearby. Only texts with such marks
        # need the words' offsets.
        spots = [m.span() for m in WORD.finditer(lower)] if QUOTES.search(lower) else None
        for i in at:
            a, b = max(0, i - CONTEXT_WORDS), min(len(words), i + CONTEXT_WORDS + 1)
            marked = spots and QUOTES.search(lower, spots[a][0], spots[b - 1][1])
            quoted += bool(marked) or not REPORTING.isdisjoint(words[a:i])
    abuse = entries - quoted
    rate = 1000 * entries / n
    return [
        float(entries > 0), float(entries > 1), float(entries > 2), math.log1p(entries),
        math.log1p(rate), float(rate > 2), float(rate > 6), math.log1p(densest),
        math.log1p(max(0, abuse)), math.log1p(quoted),
    ]


def training_documents(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """At most ``MAX_TRAINING_DOCUMENTS`` labelled documents outside the held-out fold.

    Which ones is decided by a hash of their ids; all labelled documents are
    taken while there are fewer. Only their ids are moved, not the texts.
    """
    known = labels.where(F.col(label).isNotNull() & ~is_held_out())
    chosen = first_by_hash(
        known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")), MAX_TRAINING_DOCUMENTS
    )
    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.join(stored(chosen, "training-ids"), "doc_id")


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stem: capped counts in toxic and other texts, and toxic documents with it."""
    for b in (whole.slice(at, COUNTED_AT_ONCE) for whole in batches for at in range(0, len(whole), COUNTED_AT_ONCE)):
        total: dict[str, list[int]] = {}
        size = [0, 0]
        for text, label in zip(b.column("text").to_pylist(), b.column("label").to_pylist(), strict=True):
            stems: Counter[str] = Counter()
            for w, n in Counter(WORD.findall(text.lower())).items():
                for k in STEM_LENGTHS:
                    if k <= len(w):
                        stems[w[:k]] += min(n, MOST_PER_DOCUMENT)
                size[label] += min(n, MOST_PER_DOCUMENT)
            for s, n in stems.items():
                t = total.setdefault(s, [0, 0, 0])
                t[label] += n
                t[2] += label
        total[""] = [*size, 0]
        columns = list(zip(*total.values(), strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(total), *(pa.array(c, pa.int64()) for c in columns)],
            ["stem", "other", "toxic", "documents"],
        )


def learn_lexicon(training: DataFrame) -> list[str]:
    """Words and stems that are typical of toxic documents, strongest first.

    Of entries that begin with one another, the one with the strongest evidence
    stays, and of equally strong ones the longest. The training documents bound
    their number.
    """
    counts = training.select("text", "label").mapInArrow(
        _stem_counts, "stem string, other long, toxic long, documents long"
    )
    counts = counts.groupBy("stem").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")
    )
    counts = stored(counts.where(f"stem = '' or documents >= {MIN_DOCUMENTS}"), "stem-counts")
    size = counts.where("stem = ''").first()
    if size is None or not size["toxic"]:
        return []
    share = size["toxic"] / max(1, size["toxic"] + size["other"])
    k1, k0 = F.col("toxic"), F.col("other")
    ratio = (k1 / size["toxic"]) / ((k0 + 0.5) / max(1, size["other"]))
    expected = (k1 + k0) * share
    evidence = k1 * F.log(k1 / expected) + F.when(
        k0 > 0, k0 * F.log(k0 / ((k1 + k0) * max(1e-9, 1 - share)))
    ).otherwise(0.0)
    strongest = (
        counts.where("stem <> '' and toxic > 0")
        .withColumn("evidence", F.round(evidence, 6))
        .where((ratio >= MIN_RATIO) & (F.col("evidence") >= MIN_EVIDENCE))
        .orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem")
        .collect()
    )
    entries: dict[str, None] = {}
    beginnings: set[str] = set()
    for r in strongest:
        s = r["stem"]
        parts = [s[:k] for k in range(1, len(s) + 1)]
        if s not in beginnings and entries.keys().isdisjoint(parts):
            entries[s] = None
            beginnings.update(parts)
    return list(entries)


def learn_ordinary(training: DataFrame, entries: list[str]) -> frozenset[str]:
    """Words that resemble an entry but are no commoner in toxic documents than in others."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, near = FuzzyLexicon(entries), {}
        for b in batches:
            found: list[tuple[str, int]] = [("", label) for label in b.column("label").to_pylist()]
            for text, label in zip(b.column("text").to_pylist(), b.column("label").to_pylist(), strict=True):
                for w in set(WORD.findall(text.lower())):
                    if w not in near:
                        near[w] = not lexicon.exact(w) and lexicon.misspelled(w) is not None
                    if near[w]:
                        found.append((w, label))
            words, labels = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(labels, pa.int32())], ["word", "label"]
            )

    # The empty word stands for all documents.
    counts = training.select("text", "label").mapInArrow(read, "word string, label int").groupBy("word")
    documents = {r["word"]: (r["n"] - r["toxic"], r["toxic"]) for r in counts.agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic")
    ).collect()}
    others, toxic = documents.pop("", (0, 0))
    return frozenset(w for w, (k0, k1) in documents.items() if k0 * toxic >= k1 * others)


@dataclass(frozen=True)
class ToxicityModel:
    entries: list[str]
    ordinary: frozenset[str]
    logistic: Logistic


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn lexicon and weights from ``labels.toxic``, held-out documents excluded."""
    ship_package(docs.sparkSession)
    training = stored(training_documents(docs, labels, "toxic"), "toxicity-training")
    entries = learn_lexicon(training)
    ordinary = learn_ordinary(training, entries)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = Hits(FuzzyLexicon(entries), ordinary)
        for b in batches:
            rows = [features(t, hits) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), b.column("label")], ["x", "label"]
            )

    rows = training.select("text", "label").mapInArrow(read, "x array<double>, label int").collect()
    x = np.array([r["x"] for r in rows], dtype=float).reshape(len(rows), N_FEATURES)
    return ToxicityModel(entries, ordinary, fit_logistic(x, np.array([r["label"] for r in rows], dtype=float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text, null texts as empty.

    One row for each row of ``docs``; repeated rows score alike, and columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = Hits(FuzzyLexicon(model.entries), model.ordinary)
        for b in batches:
            x = [features(t, hits) for t in b.column("text").to_pylist()]
            scores = model.logistic.probability(np.array(x, dtype=float).reshape(len(x), N_FEATURES))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.mapInArrow(read, f"doc_id {id_type}, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows whose texts score below ``threshold``, with all their columns.

    Rows are scored and dropped where they are read; none is moved. Null texts
    count as empty, and repeated rows are judged alike.
    """
    model = fit(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = Hits(FuzzyLexicon(model.entries), model.ordinary)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_IN_BATCH):
                b = whole.slice(at, TEXTS_IN_BATCH)
                x = [features(t or "", hits) for t in b.column("text").to_pylist()]
                scores = model.logistic.probability(np.array(x, dtype=float).reshape(len(x), N_FEATURES))
                yield b.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)
