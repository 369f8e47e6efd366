"""The page store: current copies and lookups by URL.

The store may hold several copies of a URL (refetches in one crawl, older
copies stored late). The current copy is the one fetched last, ties broken
by the larger storage id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrank.functions.cleaning import site_root
from specrank.operators.checks import fail_on_any
from specrank.operators.extract import latest_copies, latest_link_pages


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per URL with all columns of its current copy."""
    return latest_copies(pages).select("page_id", "url", "fetched_at", "crawl_id", "html")


def requested_urls(pages: DataFrame) -> DataFrame:
    """Every distinct URL linked from a link container of a current copy,
    as the page's site root + href (plain concatenation)."""
    parsed = latest_link_pages(pages)
    return (
        parsed.select(site_root(F.col("url")).alias("root"), F.explode("links").alias("l"))
        .select(F.concat("root", F.col("l")["href"]).alias("url"))
        .distinct()
    )


def page_lookup(pages: DataFrame, on_error: str = "null", requests: DataFrame | None = None) -> DataFrame:
    """Requested URLs joined to their current stored copy.

    ``found`` tells whether the store has the URL; ``html`` is null when it
    has not. With ``on_error="fail"`` an unknown URL fails the job.
    """
    wanted = requests if requests is not None else requested_urls(pages)
    current = latest_copies(pages.select("page_id", "url", "fetched_at", "html")).select(
        "url", "html", F.lit(True).alias("_found")
    )
    joined = wanted.join(current, "url", "left").withColumn("found", F.coalesce("_found", F.lit(False)))
    if on_error == "fail":
        absent = wanted.join(pages.select("url"), "url", "left_anti")
        fail_on_any(absent, F.concat(F.lit("page not stored: "), F.col("url")))
    return joined.select("url", "found", "html")
