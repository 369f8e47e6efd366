"""A few good cars that differ from each other, chosen best first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specrank import presets
from specrank.operators.ranking import exclusive_prefix_sums, rank_all_rows
from specrank.operators.unbeaten import LESS_IS_BETTER, MORE_IS_BETTER
from specrank.plans.report import report, scored_shortlist
from specrank.session import stored

CRITERIA = (*LESS_IS_BETTER, *MORE_IS_BETTER)
PICKS = 10
LEAST_DIFFERENCE = 0.25


def with_places(cars: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Add ``<column>_place``: how many rows have a smaller value in the column.

    The counts come from each column's distinct values, which are few beside the
    rows, so the rows themselves aren't moved. Columns must not be null.
    """
    pairs = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    values = cars.selectExpr(f"stack({len(columns)}, {pairs}) as (criterion, value)")
    counts = values.groupBy("criterion", "value").agg(F.count("*").alias("n"))
    places = stored(exclusive_prefix_sums(counts, ["criterion"], "value", "n"), "criterion-places")
    for c in columns:
        own = places.where(F.col("criterion") == c).select(F.col("value").alias("_value"), F.col("before").alias(f"{c}_place"))
        cars = cars.join(own, F.col(c).cast("double") == F.col("_value")).drop("_value")
    return cars


def varied_shortlist(
    cars: DataFrame,
    picks: int = PICKS,
    least_difference: float = LEAST_DIFFERENCE,
    ranking: presets.Ranking = presets.CATALOGUE_RANKING,
) -> DataFrame:
    """The best-ranked car, then again and again the best one unlike all chosen before.

    Two cars differ by how many shortlisted rows lie between them in a criterion,
    on average over the seven criteria and as a share of the shortlist; chosen cars
    differ by ``least_difference`` at least. Returns ``pick``, ``url`` and the report
    columns, whose ``no`` is the position in the full ranking. There are fewer rows
    where no such car is left. Every pick takes one pass over the ranked cars, which
    returns a single row.
    """
    ranked = stored(with_places(rank_all_rows(scored_shortlist(cars, ranking)), CRITERIA), "ranked-with-places")
    places = [f"{c}_place" for c in CRITERIA]
    least = least_difference * len(CRITERIA) * ranked.count()
    chosen: list[int] = []
    left = ranked

    def difference(car) -> Column:
        return sum((F.abs(F.col(p) - F.lit(car[p])) for p in places), F.lit(0))

    while len(chosen) < picks:
        best = left.select(F.min_by(F.struct("no", *places), "no").alias("car")).first()["car"]
        if best is None:
            break
        chosen.append(best["no"])
        left = left.where((difference(best) >= least) & (F.col("no") != best["no"]))
    pick = F.array_position(F.array(*map(F.lit, chosen)) if chosen else F.array().cast("array<long>"), F.col("no"))
    return report(ranked.where(F.col("no").isin(chosen)).withColumn("pick", pick.cast("long")), ["pick", "url"])
