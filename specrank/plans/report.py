"""The ranked shortlist: shortlist, score, order, cut and report columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specrank import presets
from specrank.functions.cleaning import site_root
from specrank.functions.formatting import format_score, value_with_count
from specrank.operators.filters import ranking_conditions, shortlist
from specrank.operators.ranking import (
    criterion_scores,
    number_top_rows,
    order_columns,
    rank_all_rows,
    top_k,
    weighted_score,
)

REPORT_COLUMNS = [
    "no", "name", "score", "from", "to", "cc", "acc", "vmax", "hp",
    "weight", "trunk", "length", "fuel_avg", "lpg", "rating", "doors",
]


def report(numbered: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Project numbered, scored rows into the 16 report columns.

    ``extra`` columns (such as ``site`` or ``url``) are kept in front.
    """
    return numbered.select(
        *(extra or []),
        F.col("no").cast("long").alias("no"),
        "name",
        format_score(F.col("score")).alias("score"),
        F.col("year_from").alias("from"),
        F.col("year_to").alias("to"),
        "cc",
        "acc",
        "vmax",
        "hp",
        "weight",
        "trunk",
        "length",
        value_with_count(F.col("fuel_avg"), F.col("fuel_reports_count")).alias("fuel_avg"),
        value_with_count(F.col("lpg_fuel_avg"), F.col("lpg_reports_count")).alias("lpg"),
        value_with_count(F.col("rating"), F.col("rating_count")).alias("rating"),
        "doors",
    )


def scored_shortlist(cars: DataFrame, ranking: presets.Ranking = presets.CATALOGUE_RANKING) -> DataFrame:
    """Rows that pass the ranking's conditions, with criterion scores and weighted score."""
    kept = shortlist(cars, ranking_conditions(ranking))
    return weighted_score(criterion_scores(kept, ranking.criteria), ranking.terms)


def ranked_shortlist(
    cars: DataFrame, ranking: presets.Ranking = presets.CATALOGUE_RANKING, extra: list[str] | None = None
) -> DataFrame:
    """The best cars of a ranking as a numbered 16-column report.

    Pass your own ``presets.Ranking`` for other conditions, criteria, weights
    or length; ``extra`` columns (such as ``url``) come first.
    """
    return report(number_top_rows(top_k(scored_shortlist(cars, ranking), ranking.top_k)), extra).orderBy("no")


def full_ranking(cars: DataFrame) -> DataFrame:
    """Every shortlisted car numbered by the score order, with its url."""
    return report(rank_all_rows(scored_shortlist(cars)), extra=["url"])


def ranked_shortlist_per_site(cars: DataFrame, k: int = presets.TOP_K) -> DataFrame:
    """The flagship ranking run within each catalogue site.

    Percent ranks come from per-site histograms; the top ``k`` per site is
    a ``row_number`` filter, which Spark evaluates as a per-task group limit
    before the shuffle, so a site holding most of the rows still sends only
    ``k`` rows per task.
    """
    with_site = cars.withColumn("site", site_root(F.col("url")))
    scored = weighted_score(criterion_scores(shortlist(with_site), group_cols=["site"]))
    w = Window.partitionBy("site").orderBy(*order_columns())
    top = scored.withColumn("no", F.row_number().over(w).cast("long")).where(F.col("no") <= k)
    return report(top, extra=["site"])
