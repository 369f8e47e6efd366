"""Shortlist conditions as named, atomic predicates.

Each condition is a ``Column`` that is true exactly when a row passes; a
null column value fails. Keeping them atomic lets one pass both filter the
table and explain which conditions reject which rows.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specrank import presets

_OPS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "=": operator.eq,
}
_OP_NAMES = {"<": "lt", "<=": "le", ">": "gt", ">=": "ge", "=": "eq"}


@dataclass(frozen=True)
class Condition:
    """A named test. ``test`` is the plain predicate, which a ``where`` can
    push into the Parquet scan; ``passes`` treats a null result as failing."""

    name: str
    test: Column

    @property
    def passes(self) -> Column:
        return F.coalesce(self.test, F.lit(False))


def _number_text(value: object) -> str:
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value).replace(".", "_")


def _slug(text: str) -> str:
    return text.lower().replace(" ", "_")


def exclude_name_conditions(
    terms: tuple[str, ...] = presets.EXCLUDED_NAME_TERMS, column: str = "name"
) -> list[Condition]:
    return [
        Condition(f"name_not_{_slug(t)}", ~F.col(column).contains(t))
        for t in terms
    ]


def equals_conditions(
    equals: tuple[tuple[str, object], ...] = presets.EQUALS,
) -> list[Condition]:
    return [
        Condition(f"{c}_eq_{_slug(str(v))}", F.col(c) == F.lit(v))
        for c, v in equals
    ]


def range_conditions(
    bounds: tuple[tuple[str, str, object], ...] = presets.BOUNDS,
) -> list[Condition]:
    return [
        Condition(
            f"{c}_{_OP_NAMES[op]}_{_number_text(v)}",
            _OPS[op](F.col(c), F.lit(v)),
        )
        for c, op, v in bounds
    ]


def not_null_conditions(columns: tuple[str, ...] = presets.NOT_NULL) -> list[Condition]:
    return [Condition(f"{c}_not_null", F.col(c).isNotNull()) for c in columns]


def shortlist_conditions() -> list[Condition]:
    """All atomic conditions of the catalogue shortlist, in report order."""
    by_name = {
        c.name: c
        for c in exclude_name_conditions()
        + equals_conditions()
        + range_conditions()
        + not_null_conditions()
    }
    order = [c.name for c in exclude_name_conditions()] + [
        "seats_eq_5",
        "doors_ge_5",
        "fuel_eq_benzynowy",
        "cc_le_1850",
        "acc_lt_12",
        "fuel_avg_not_null",
        "trunk_not_null",
        "trunk_ge_385",
        "rating_not_null",
        "rating_ge_4",
        "weight_le_1400",
        "hp_lt_150",
        "hp_gt_80",
        "year_from_ge_2008",
        "year_from_le_2013",
        "rating_count_ge_5",
        "fuel_reports_count_ge_5",
        "length_ge_3850",
        "length_le_4500",
        "vmax_ge_180",
    ]
    return [by_name[n] for n in order]


def ranking_conditions(ranking: presets.Ranking) -> list[Condition]:
    """The conditions of a ranking: excluded names, equalities, bounds, not null."""
    return (
        exclude_name_conditions(ranking.excluded_names)
        + equals_conditions(ranking.equals)
        + range_conditions(ranking.bounds)
        + not_null_conditions(ranking.not_null)
    )


def conjunction(conditions: list[Condition]) -> Column:
    test = F.lit(True)
    for c in conditions:
        test = test & c.test
    return test


def apply_conditions(df: DataFrame, conditions: list[Condition]) -> DataFrame:
    """Keep rows passing every condition, in one ``where``."""
    return df.where(conjunction(conditions))


def filter_exclude_names(df: DataFrame, terms: tuple[str, ...] = presets.EXCLUDED_NAME_TERMS) -> DataFrame:
    return apply_conditions(df, exclude_name_conditions(terms))


def filter_equals(df: DataFrame, equals: tuple[tuple[str, object], ...] = presets.EQUALS) -> DataFrame:
    return apply_conditions(df, equals_conditions(equals))


def filter_range(df: DataFrame, bounds: tuple[tuple[str, str, object], ...] = presets.BOUNDS) -> DataFrame:
    return apply_conditions(df, range_conditions(bounds))


def filter_not_null(df: DataFrame, columns: tuple[str, ...] = presets.NOT_NULL) -> DataFrame:
    return apply_conditions(df, not_null_conditions(columns))


def shortlist(df: DataFrame, conditions: list[Condition] | None = None) -> DataFrame:
    """The conjunction of all shortlist conditions; repeated rows stay."""
    return apply_conditions(df, conditions if conditions is not None else shortlist_conditions())


def shortlist_rejections(df: DataFrame, conditions: list[Condition] | None = None) -> DataFrame:
    """Per condition: rows failing it, and rows failing it and no other.

    One global aggregation with map-side partial sums, so the table is read
    once and nothing is shuffled but one partial row per task.
    """
    conds = conditions if conditions is not None else shortlist_conditions()
    fails = [(~c.passes).cast("int") for c in conds]
    total = fails[0]
    for f in fails[1:]:
        total = total + f
    flagged = df.select(*[f.alias(f"f{i}") for i, f in enumerate(fails)], total.alias("n_failed"))
    aggs = []
    for i in range(len(conds)):
        aggs.append(F.sum(F.col(f"f{i}")).alias(f"failed_{i}"))
        aggs.append(
            F.sum(F.when((F.col(f"f{i}") == 1) & (F.col("n_failed") == 1), 1).otherwise(0)).alias(
                f"only_{i}"
            )
        )
    totals = flagged.agg(*aggs)
    rows = ", ".join(
        f"'{c.name}', coalesce(failed_{i}, 0L), coalesce(only_{i}, 0L)" for i, c in enumerate(conds)
    )
    return totals.selectExpr(
        f"stack({len(conds)}, {rows}) as (condition, failed, only_reason)"
    ).select(
        "condition",
        F.col("failed").cast("long").alias("failed"),
        F.col("only_reason").cast("long").alias("only_reason"),
    )
