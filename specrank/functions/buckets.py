"""Percent rank to bucket value: standard, flat and zero-floor tables.

Edges are asymmetric: 0.75 goes up, while 0.5 and 0.25 go down, so the
buckets are not quartiles (``ntile(4)`` would split ties).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from specrank.presets import BUCKETS, FLAT_BUCKETS, STANDARD_BUCKETS, ZERO_FLOOR_BUCKETS


def bucket(p: Column, values: tuple[float, float, float, float]) -> Column:
    """Map a percent rank to ``values``; a null rank gets the lowest value."""
    low, mid_low, mid_high, high = (F.lit(float(v)) for v in values)
    return (
        F.when(p >= 0.75, high)
        .when(p > 0.5, mid_high)
        .when(p > 0.25, mid_low)
        .otherwise(low)
    )


def bucket_standard(p: Column) -> Column:
    return bucket(p, STANDARD_BUCKETS)


def bucket_flat(p: Column) -> Column:
    return bucket(p, FLAT_BUCKETS)


def bucket_zero_floor(p: Column) -> Column:
    return bucket(p, ZERO_FLOOR_BUCKETS)


def bucket_by_name(p: Column, kind: str) -> Column:
    return bucket(p, BUCKETS[kind])


def bucket_from_tests(
    ge_75: Column, gt_50: Column, gt_25: Column, values: tuple[float, float, float, float]
) -> Column:
    """The same table, driven by three precomputed boolean tests.

    Used when the rank tests are decided from value thresholds instead of a
    per-row percent rank; a null test counts as false.
    """
    low, mid_low, mid_high, high = (F.lit(float(v)) for v in values)
    return F.when(ge_75, high).when(gt_50, mid_high).when(gt_25, mid_low).otherwise(low)
