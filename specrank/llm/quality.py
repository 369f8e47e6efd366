"""Score text quality with positive-unlabelled learning.

Documents labelled good are trusted positives; the rest of the corpus is
unlabelled. With the estimated share of good documents, the non-negative
unbiased risk (Kiryo et al., 2017) stands in for the missing negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrank.llm.common import first_by_hash, is_held_out, whole_text
from specrank.llm.linear import sigmoid, standardise
from specrank.session import ship_package, stored

# Most trusted positives, and most unlabelled documents, that the model learns from.
MAX_POSITIVES = 10_000
MAX_UNLABELLED = 20_000
# The class prior is kept inside these bounds, beyond which the risk is degenerate.
PRIOR_BOUNDS = (0.05, 0.98)

SENTENCE_MARKS = np.array([ord(c) for c in ".,;:'’-()"], dtype=np.uint32)
N_FEATURES = 13


def features(text: str) -> list[float]:
    """Shape of a whole text: case, symbols, repetition, word and line lengths."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    n = max(1, len(codes))
    words = text.split()
    w = max(1, len(words))
    lines = text.split("\n")
    counts = np.bincount(np.minimum(codes, 255), minlength=256) if len(codes) else np.zeros(256)
    upper = counts[65:91].sum() + counts[192:223].sum()
    letters = upper + counts[97:123].sum() + counts[223:].sum()
    marks = counts[SENTENCE_MARKS[SENTENCE_MARKS < 256]].sum()
    digits = counts[48:58].sum()
    space = counts[[9, 10, 13, 32]].sum()
    symbols = max(0.0, n - letters - marks - digits - space) if len(codes) else 0.0
    distinct = len(set(words))
    repeats = sum(map(eq, words, islice(words, 1, None)))
    return [
        upper / max(1, letters), symbols / n, symbols / w, marks / w, digits / n,
        repeats / w, distinct / w, math.log(max(1, distinct)) / math.log(w + 1),
        math.log1p(len(words)), min(letters / w, 30.0), len(set(lines)) / len(lines),
        min(math.log1p(w / len(lines)), 8.0), float(not words),
    ]


def expand(x: np.ndarray) -> np.ndarray:
    """Features with bends, so that a linear score can have plateaus and peaks."""
    return np.hstack([x, np.abs(x), np.maximum(0, x - 1), np.maximum(0, -x - 1)])


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return sigmoid(expand(z) @ self.weights[:-1] + self.weights[-1])


def fit_positive_unlabelled(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    steps: int = 1500,
    rate: float = 0.02,
    ridge: float = 1e-3,
) -> QualityModel:
    """Minimise the non-negative risk of the logistic loss with full-batch Adam steps.

    The risk is ``prior * loss(positives, 1)`` plus the loss of the negatives,
    ``loss(unlabelled, 0) - prior * loss(positives, 0)``, which cannot be below
    zero; where it is, a step goes back up instead of fitting it further.
    Without rows of either kind every text scores the prior.
    """
    mean, scale = standardise(np.vstack([positives, unlabelled]))
    p, u = (
        np.hstack([expand(np.clip((x - mean) / scale, -8, 8)), np.ones((len(x), 1))])
        for x in (positives, unlabelled)
    )
    w = np.zeros(p.shape[1])
    w[-1] = math.log(prior / (1 - prior))
    if not len(p) or not len(u):
        return QualityModel(mean, scale, w, prior)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        as_good = -prior * p.T @ (1 - sigmoid(zp)) / len(p)
        as_bad = u.T @ sigmoid(zu) / len(u) - prior * p.T @ sigmoid(zp) / len(p)
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        gradient = as_good + as_bad if bad_risk >= 0 else -as_bad
        gradient[:-1] += ridge * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return QualityModel(mean, scale, w, prior)


def feature_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features ``x`` of every whole text, null texts as empty."""
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = pa.array([features(t) for t in b.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), x], ["doc_id", "x"])

    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.mapInArrow(read, f"doc_id {id_type}, x array<double>")


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from trusted positives and unlabelled documents, held-out ones excluded.

    The class prior is the share of good documents among the labelled ones.
    Both samples are chosen by a hash of the ids and take all rows while there
    are fewer than their bounds; only ids are moved to choose them.
    """
    known = labels.where(F.col("quality").isNotNull() & ~is_held_out())
    good, n = known.agg(F.sum("quality"), F.count("*")).first()
    prior = min(max((good or 0) / n if n else 0.5, PRIOR_BOUNDS[0]), PRIOR_BOUNDS[1])

    def sample(ids: DataFrame, most: int, name: str) -> np.ndarray:
        chosen = first_by_hash(ids.select("doc_id"), most)
        rows = feature_rows(docs.join(stored(chosen.distinct(), name), "doc_id")).select("x").collect()
        return np.array([r["x"] for r in rows], dtype=float).reshape(len(rows), N_FEATURES)

    positives = sample(known.where("quality = 1"), MAX_POSITIVES, "trusted-positives")
    unlabelled = sample(docs.where(~is_held_out()), MAX_UNLABELLED, "unlabelled")
    return fit_positive_unlabelled(positives, unlabelled, prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of a good document, for every text.

    One row for each row of ``docs``; repeated rows score alike, and columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.array([features(t) for t in b.column("text").to_pylist()], dtype=float)
            scores = model.probability(x.reshape(b.num_rows, N_FEATURES))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.mapInArrow(read, f"doc_id {id_type}, score double")
