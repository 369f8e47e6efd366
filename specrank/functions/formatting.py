"""Report texts: two-decimal scores and ``value(count)`` pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_score(score: Column, digits: int = 2) -> Column:
    """Score text rounded half-even, with ',' between thousands."""
    return F.format_number(score, digits)


def value_with_count(value: Column, count: Column) -> Column:
    """``6.5(12)``; null when either part is null."""
    return F.concat(value.cast("string"), F.lit("("), count.cast("string"), F.lit(")"))
