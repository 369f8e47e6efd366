"""Crawl coverage: how much of each site the stored pages let the walk reach.

One row per site root, from stored pages through the walk to engines whose
three detail pages are all stored. Every count is an aggregation grouped by
site after the per-URL work, so a site holding most of the pages is reduced
map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrank.functions.cleaning import fuel_path, rating_path, site_root
from specrank.operators.links import missing_linked_pages, walk_steps


def crawl_coverage(links: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """Per site: stored URLs, engine links and engines reached, engines with
    a stored spec, fuel and rating page, engines with all three, and linked
    listing pages missing from the store."""
    stored = stored_urls.select("url").distinct()
    per_site_stored = stored.groupBy(site_root(F.col("url")).alias("root")).agg(
        F.count(F.lit(1)).alias("stored_urls")
    )
    engines = walk_steps(links)["engines"].groupBy("root", "path").agg(F.sum("n").alias("n"))
    keyed = engines.select(
        "root",
        "n",
        F.concat("root", "path").alias("spec_url"),
        F.concat("root", fuel_path(F.col("path"))).alias("fuel_url"),
        F.concat("root", rating_path(F.col("path"))).alias("rating_url"),
    )
    flags = keyed
    for kind in ("spec", "fuel", "rating"):
        hit = stored.select(F.col("url").alias(f"{kind}_url"), F.lit(True).alias(f"has_{kind}"))
        flags = flags.join(hit, f"{kind}_url", "left")
    has = {k: F.coalesce(F.col(f"has_{k}"), F.lit(False)) for k in ("spec", "fuel", "rating")}
    per_site = flags.groupBy("root").agg(
        F.sum("n").cast("long").alias("engine_links"),
        F.count(F.lit(1)).alias("engines"),
        F.sum(has["spec"].cast("long")).alias("with_spec"),
        F.sum(has["fuel"].cast("long")).alias("with_fuel"),
        F.sum(has["rating"].cast("long")).alias("with_rating"),
        F.sum((has["spec"] & has["fuel"] & has["rating"]).cast("long")).alias("complete"),
    )
    missing = (
        missing_linked_pages(links, stored)
        .where(F.col("kind") == "listing")
        .groupBy(site_root(F.col("missing_url")).alias("root"))
        .agg(F.count(F.lit(1)).alias("missing_listings"))
    )
    out = per_site_stored.join(per_site, "root", "full_outer").join(missing, "root", "left")
    return out.select(
        "root",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("stored_urls", "engine_links", "engines", "with_spec", "with_fuel", "with_rating", "complete", "missing_listings")
        ],
    )
