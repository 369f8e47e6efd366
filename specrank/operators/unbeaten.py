"""Cars worth a look whatever the weights: no other one beats them on all criteria."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrank.session import ship_package, stored

LESS_IS_BETTER = ("fuel_avg", "weight", "acc", "cc", "year_from")
MORE_IS_BETTER = ("trunk", "rating")
# Distinct cars that one task compares.
BLOCK_CARS = 50_000


def unbeaten(points: np.ndarray) -> np.ndarray:
    """Which of the distinct ``points`` no other one beats; less is better in each column.

    A point that beats another sorts before it, so the first one left is
    unbeaten, and what it beats can go.
    """
    left = np.lexsort(points.T[::-1])
    kept = np.zeros(len(points), dtype=bool)
    while len(left):
        best = points[left[0]]
        kept[left[0]] = True
        left = left[1:][(points[left[1:]] < best).any(axis=1)]
    return kept


def _matrix(table: pa.Table, columns: list[str]) -> np.ndarray:
    return np.stack([table.column(c).to_numpy() for c in columns], axis=1)


def unbeaten_cars(cars: DataFrame, block_cars: int = BLOCK_CARS) -> DataFrame:
    """The rows of ``cars`` that no other row beats, repeated rows included.

    A car beats another if it is as good on all seven criteria and better on
    one; a car with a null criterion is left out. Distinct values are dealt
    into blocks, each block drops what it can, and survivors are dealt anew
    while that halves them. Then every block of survivors meets every block.
    """
    ship_package(cars.sparkSession)
    criteria = [*LESS_IS_BETTER, *MORE_IS_BETTER]
    names = [f"p_{c}" for c in criteria]
    sign = {c: -1.0 if c in MORE_IS_BETTER else 1.0 for c in criteria}
    values = {f"p_{c}": F.col(c).cast("double") * sign[c] + 0.0 for c in criteria}
    schema = ", ".join(f"{n} double" for n in names)

    def best_of(table: pa.Table) -> pa.Table:
        return table.select(names).filter(pa.array(unbeaten(_matrix(table, names))))

    def beaten_by(mine: pa.Table, others: pa.Table) -> pa.Table:
        # Of equal points the first stays, so a point's own copy doesn't beat it.
        both = np.concatenate([_matrix(mine, names), _matrix(others, names)])
        return mine.select(names).filter(pa.array(~unbeaten(both)[: len(mine)]))

    points = stored(cars.select(*[v.alias(n) for n, v in values.items()]).dropna().distinct(), "car-points")
    n, turn = points.count(), 0
    while True:
        blocks = math.ceil(n / block_cars) or 1
        slot = F.pmod(F.xxhash64(F.lit(turn), *names), F.lit(blocks))
        points = stored(points.groupBy(slot.alias("slot")).applyInArrow(best_of, schema), "unbeaten-in-block")
        left, turn = points.count(), turn + 1
        if blocks == 1 or left > n / 2:
            break
        n = left
    if blocks > 1:
        blocks = math.ceil(left / block_cars)
        block = F.pmod(F.xxhash64(*names), F.lit(blocks))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        mine = points.select(*names, block.alias("i"), every.alias("j"))
        others = points.select(*names, block.alias("j"), every.alias("i"))
        beaten = mine.groupBy("i", "j").cogroup(others.groupBy("i", "j"))
        points = points.join(beaten.applyInArrow(beaten_by, schema).distinct(), names, "left_anti")
    return cars.withColumns(values).join(points, names, "left_semi").select(cars.columns)
