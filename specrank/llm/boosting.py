"""Gradient-boosted trees over a small table of feature combinations.

When every feature has a few levels, a corpus of any size reduces to one row
per combination with its number of positives and negatives. Trees are fitted
to that table and written out as one column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Combination:
    """One combination of feature levels, with how often it was right and wrong."""

    levels: tuple[int, ...]
    positives: float
    negatives: float


@dataclass(frozen=True)
class Tree:
    """A tree of equality tests; a leaf has no feature."""

    value: float = 0.0
    feature: int | None = None
    level: int = 0
    equal: Tree | None = None
    other: Tree | None = None

    def score(self, levels: Sequence[int]) -> float:
        if self.feature is None:
            return self.value
        return (self.equal if levels[self.feature] == self.level else self.other).score(levels)

    def column(self, levels: Sequence[Column]) -> Column:
        if self.feature is None:
            return F.lit(self.value)
        return F.when(
            levels[self.feature] == self.level, self.equal.column(levels)
        ).otherwise(self.other.column(levels))


@dataclass(frozen=True)
class Boosted:
    """A sum of trees on the log-odds scale."""

    base: float
    trees: tuple[Tree, ...]

    def probability(self, levels: Sequence[int]) -> float:
        return _sigmoid(self.base + sum(t.score(levels) for t in self.trees))

    def column(self, levels: Sequence[Column]) -> Column:
        """The probability as a column expression over the features' columns."""
        total = F.lit(self.base)
        for tree in self.trees:
            total = total + tree.column(levels)
        return 1 / (1 + F.exp(-total))


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _grow(rows, gradients, depth: int, rate: float, ridge: float) -> Tree:
    """rows: levels of each combination; gradients: its (gradient, curvature) sums."""
    g, h = (sum(x[i] for x in gradients) for i in (0, 1))
    best, gain = None, 1e-9
    if depth:
        for f in range(len(rows[0])):
            sums: dict[int, list[float]] = {}
            for levels, (gi, hi) in zip(rows, gradients, strict=True):
                s = sums.setdefault(levels[f], [0.0, 0.0])
                s[0] += gi
                s[1] += hi
            for level, (ge, he) in sorted(sums.items()):
                split = ge**2 / (he + ridge) + (g - ge) ** 2 / (h - he + ridge)
                if len(sums) > 1 and split - g**2 / (h + ridge) > gain:
                    best, gain = (f, level), split - g**2 / (h + ridge)
    if best is None:
        return Tree(value=rate * g / (h + ridge))
    feature, level = best
    parts = []
    for wanted in (True, False):
        chosen = [i for i, r in enumerate(rows) if (r[feature] == level) == wanted]
        parts.append(
            _grow([rows[i] for i in chosen], [gradients[i] for i in chosen], depth - 1, rate, ridge)
        )
    return Tree(feature=feature, level=level, equal=parts[0], other=parts[1])


def boost(
    table: Sequence[Combination],
    rounds: int = 30,
    depth: int = 3,
    rate: float = 0.3,
    ridge: float = 1.0,
) -> Boosted:
    """Fit boosted trees to the log-loss of ``table``; an empty table scores 0.5."""
    positives = sum(c.positives for c in table)
    negatives = sum(c.negatives for c in table)
    base = math.log((positives + 1) / (negatives + 1))
    scores, trees = [base] * len(table), []
    rows = [c.levels for c in table]
    for _ in range(rounds if table else 0):
        gradients = []
        for c, s in zip(table, scores, strict=True):
            p, n = _sigmoid(s), c.positives + c.negatives
            gradients.append((c.positives - n * p, n * p * (1 - p)))
        tree = _grow(rows, gradients, depth, rate, ridge)
        trees.append(tree)
        scores = [s + tree.score(r) for s, r in zip(scores, rows, strict=True)]
    return Boosted(base, tuple(trees))


def calibrated_threshold(
    model: Boosted, table: Sequence[Combination], precision: float
) -> float | None:
    """The lowest score above which at least ``precision`` of the table is positive.

    None when no score reaches that precision.
    """
    ranked = sorted(((model.probability(c.levels), c) for c in table), key=lambda x: -x[0])
    right = seen = 0.0
    threshold = None
    for i, (score, c) in enumerate(ranked):
        right += c.positives
        seen += c.positives + c.negatives
        last_of_score = i + 1 == len(ranked) or ranked[i + 1][0] < score
        if last_of_score and seen and right / seen >= precision:
            threshold = score
    return threshold
