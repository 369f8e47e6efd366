"""How each new crawl changes the report: cars that enter or leave its top."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specrank import presets
from specrank.functions.cleaning import site_root
from specrank.operators.filters import ranking_conditions, shortlist
from specrank.operators.ranking import criterion_scores, order_columns, weighted_score
from specrank.operators.upsert import distinct_records, last_line_per_run
from specrank.schema import RECORD_COLUMNS
from specrank.session import stored


def _sources(
    cars: DataFrame, lines: DataFrame, good_lines: DataFrame, runs: DataFrame, crawled: DataFrame
) -> DataFrame:
    """Records of the typed table (source 0) and of every numbered run, once per URL."""
    newest = Window.partitionBy("root").orderBy(F.desc("started_at"), F.desc("crawl_id"))
    only_pages = (
        runs.withColumn("_n", F.row_number().over(newest)).where("_n = 1")
        .join(lines.select("crawl_id"), "crawl_id", "left_anti")
        .select("root", "source")
    )
    pages = crawled.dropDuplicates(["url"]).withColumn("root", site_root(F.col("url"))).join(only_pages, "root")
    written = last_line_per_run(good_lines).join(runs.select("crawl_id", "source"), "crawl_id")
    return (
        distinct_records(cars).withColumn("source", F.lit(0))
        .select("source", *RECORD_COLUMNS)
        .unionByName(written.select("source", *RECORD_COLUMNS))
        .unionByName(pages.select("source", *RECORD_COLUMNS))
    )


def shortlist_drift(
    cars: DataFrame,
    lines: DataFrame,
    good_lines: DataFrame,
    runs: DataFrame,
    crawled: DataFrame,
    ranking: presets.Ranking = presets.CATALOGUE_RANKING,
) -> DataFrame:
    """Per crawl run, the cars in only one of the reports before and after it.

    Runs of all sites follow the typed table by start time. ``crawled`` holds
    the records of the stored pages; they stand for a site's newest run if it
    wrote no lines. A record counts from its source until the URL's next one, so
    the shortlisted records are repeated for the sources they outlive, and all
    reports are ranked at once, as groups.
    """
    numbered = stored(
        runs.withColumn("source", F.row_number().over(Window.orderBy("started_at", "crawl_id"))), "numbered-runs"
    )
    after_last = numbered.count() + 1
    next_source = F.lead("source", 1, after_last).over(Window.partitionBy("url").orderBy("source"))
    records = _sources(cars, lines, good_lines, numbered, crawled).withColumn("_until", next_source)
    current = shortlist(records, ranking_conditions(ranking)).withColumn(
        "source", F.explode(F.sequence("source", F.col("_until") - 1))
    )
    scored = weighted_score(
        criterion_scores(stored(current, "current-by-source"), ranking.criteria, ["source"]), ranking.terms
    )
    place = F.row_number().over(Window.partitionBy("source").orderBy(*order_columns())).cast("long")
    reports = stored(
        scored.withColumn("no", place).where(F.col("no") <= ranking.top_k).select("source", "url", "name", "no"),
        "reports-by-source",
    )
    before = reports.select(
        (F.col("source") + 1).alias("source"), "url", F.col("name").alias("name_before"), F.col("no").alias("no_before")
    )
    after = reports.withColumnRenamed("no", "no_after")
    moved = before.join(after, ["source", "url"], "full").where("no_before is null or no_after is null")
    return moved.join(numbered.select("source", "crawl_id"), "source").select(
        "crawl_id",
        "url",
        F.when(F.col("no_before").isNull(), "entered").otherwise("left").alias("change"),
        F.coalesce("name", "name_before").alias("name"),
        "no_before",
        "no_after",
    )
