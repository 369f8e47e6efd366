"""Which car record was current when a page was fetched: an as-of join of two histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specrank.functions.cleaning import sibling_urls, site_path, site_root
from specrank.operators.upsert import distinct_records, last_line_per_run
from specrank.schema import RECORD_COLUMNS


def record_versions(cars: DataFrame, good_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Every record a URL has had: ``url``, ``since``, ``source_crawl_id`` and ``record``.

    The typed table's records are in force from the beginning (``since`` is null),
    those of a run from its start. Lines of unknown runs are left out.
    """
    record = F.struct(*RECORD_COLUMNS, "source_crawl_id").alias("record")
    first = distinct_records(cars).select(
        "*", F.lit(None).cast("long").alias("source_crawl_id"), F.lit(None).cast("timestamp").alias("since")
    )
    later = (
        last_line_per_run(good_lines)
        .join(runs.select("crawl_id", F.col("started_at").alias("since")), "crawl_id")
        .withColumnRenamed("crawl_id", "source_crawl_id")
    )
    columns = ["url", "since", "source_crawl_id", record]
    return first.select(*columns).unionByName(later.select(*columns)).where("url is not null")


def record_as_of(pages: DataFrame, cars: DataFrame, good_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """For every stored page copy, the car record in force when it was fetched.

    A record belongs to its own page and to its fuel and rating page. Returns
    ``page_id``, ``fetched_at``, the record's fields and ``source_crawl_id`` (null
    for the typed table), one row per copy and record; a copy without one gives a
    row of nulls. Of runs that started together the one with the greater id counts.

    Fetches and record versions of a URL are put in one order of time, where each
    fetch takes the last version before it. So the work grows with their number,
    and not with their pairs.
    """
    versions = record_versions(cars, good_lines, runs)
    own = sibling_urls(site_root(F.col("url")), site_path(F.col("url")))
    belongs = versions.select("url").distinct().select(
        "url", F.explode(F.array_distinct(F.array("url", own["fuel_url"], own["rating_url"]))).alias("page_url")
    )
    copies = pages.select("page_id", F.col("url").alias("page_url"), "fetched_at")
    fetches = copies.join(belongs, "page_url").select(
        "url", F.col("fetched_at").alias("at"), F.lit(1).alias("kind"), "page_id",
        F.lit(None).cast("long").alias("source_crawl_id"), F.lit(None).cast(versions.schema["record"].dataType).alias("record"),
    )
    changes = versions.select(
        "url", F.col("since").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("page_id"),
        "source_crawl_id", "record",
    )
    order = Window.partitionBy("url").orderBy(F.col("at").asc_nulls_first(), "kind", F.col("source_crawl_id").asc_nulls_first())
    current = F.last("record", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    found = (
        fetches.unionByName(changes).withColumn("record", current)
        .where("kind = 1 and record is not null").select("page_id", "record")
    )
    return copies.select("page_id", "fetched_at").join(found, "page_id", "left").select(
        "page_id", "fetched_at", *[F.col("record")[c].alias(c) for c in [*RECORD_COLUMNS, "source_crawl_id"]]
    )
