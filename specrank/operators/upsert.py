"""Crawl runs and their record lines: health, merge, changes, resumption.

The typed car table is the oldest source. Each crawl run then wrote JSON
lines; a run's lines are ordered by ``line_no`` and runs by start time.
Merging keeps, per URL, the whole record of its last source, with no
field-level mixing. Every per-URL choice is a ``row_number() == 1`` over a
partition by URL, which Spark evaluates as a group limit before the
shuffle, so repeated URLs are reduced map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specrank.functions.cleaning import site_root
from specrank.presets import SEED_PATH
from specrank.schema import RECORD_COLUMNS


def run_health(runs: DataFrame, scanned: DataFrame) -> DataFrame:
    """One row per crawl run: line counts, corrupt lines, distinct and
    repeated URLs, and whether line numbers are exactly 1..lines."""
    per_run = scanned.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("corrupt").cast("long")).alias("corrupt"),
        F.count_distinct(F.when(~F.col("corrupt"), F.col("url"))).alias("urls"),
        F.sum((~F.col("corrupt")).cast("long")).alias("good"),
        F.count_distinct("line_no").alias("distinct_line_nos"),
        F.min("line_no").alias("min_line_no"),
        F.max("line_no").alias("max_line_no"),
    )
    joined = runs.select("crawl_id", "outcome").join(per_run, "crawl_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    gap_free = (lines == 0) | (
        (F.col("min_line_no") == 1) & (F.col("max_line_no") == lines) & (F.col("distinct_line_nos") == lines)
    )
    return joined.select(
        "crawl_id",
        "outcome",
        lines.alias("lines"),
        F.coalesce("corrupt", F.lit(0)).cast("long").alias("corrupt"),
        F.coalesce("urls", F.lit(0)).cast("long").alias("urls"),
        (F.coalesce("good", F.lit(0)) - F.coalesce("urls", F.lit(0))).cast("long").alias("repeated"),
        gap_free.alias("gap_free"),
    )


def _record_order(df: DataFrame) -> list[Column]:
    """Greatest record first: columns in table order, null lowest."""
    return [F.col(c).desc_nulls_last() for c in RECORD_COLUMNS if c in df.columns]


def distinct_records(cars: DataFrame) -> DataFrame:
    """One row per URL; where rows of one URL differ, the greatest."""
    w = Window.partitionBy("url").orderBy(*_record_order(cars))
    return cars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def last_line_per_run(good_lines: DataFrame) -> DataFrame:
    """Each run's last line for every URL it wrote."""
    w = Window.partitionBy("crawl_id", "url").orderBy(F.col("line_no").desc(), F.col("line_id").desc())
    return good_lines.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def ordered_sources(cars: DataFrame, good_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Records of every source with a sort key: the typed table first, then
    runs by start time, within a run by line number (then storage id)."""
    base = cars.select(
        *RECORD_COLUMNS,
        F.lit(None).cast("long").alias("source_crawl_id"),
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("_started"),
        F.lit(None).cast("long").alias("_line_no"),
        F.lit(None).cast("long").alias("_line_id"),
    )
    started = runs.select("crawl_id", F.col("started_at").alias("_started"))
    lines = good_lines.join(started, "crawl_id", "left").select(
        *RECORD_COLUMNS,
        F.col("crawl_id").alias("source_crawl_id"),
        F.lit(1).alias("_src"),
        "_started",
        F.col("line_no").alias("_line_no"),
        F.col("line_id").alias("_line_id"),
    )
    return base.unionByName(lines)


def latest_per_url(sources: DataFrame) -> DataFrame:
    """The record of the last source per URL; copies in the typed table tie
    and are broken by their values, so the choice is deterministic."""
    order = [
        F.col("_src").desc(),
        F.col("_started").desc_nulls_last(),
        F.col("source_crawl_id").desc_nulls_last(),
        F.col("_line_no").desc_nulls_last(),
        F.col("_line_id").desc_nulls_last(),
        *_record_order(sources),
    ]
    w = Window.partitionBy("url").orderBy(*order)
    return (
        sources.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*RECORD_COLUMNS, "source_crawl_id")
    )


def upsert_records(cars: DataFrame, good_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """One current record per URL: newer runs replace older values whole."""
    return latest_per_url(ordered_sources(cars, good_lines, runs))


def refreshed_records(older: DataFrame, crawled: DataFrame, missing: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """One record per URL of the merged table and the stored pages, with its ``status``.

    A record of the stored pages (``crawled``) replaces the older one whole and
    is 'listed'. Other cars are 'gone', or 'unknown' if the page that listed
    them may be missing: a missing listing page begins their URL, or their
    site's seed page isn't stored.
    """
    listed = crawled.dropDuplicates(["url"])
    left = older.select(*RECORD_COLUMNS).join(listed.select("url"), "url", "left_anti")
    parts = F.split("url", "/")
    above = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))
    )
    absent = missing.where("kind = 'listing'").select(F.col("missing_url").alias("_above"))
    unsure = (
        left.where(F.size(parts) > 1).select("url", F.explode(above).alias("_above"))
        .join(absent, "_above", "left_semi").select("url", F.lit(True).alias("_unsure")).distinct()
    )
    root = site_root(F.col("url"))
    seeds = stored_urls.where(F.col("url") == F.concat(root, F.lit(SEED_PATH)))
    seeds = seeds.select(root.alias("_root"), F.lit(True).alias("_seeded")).distinct()
    rest = left.join(unsure, "url", "left").withColumn("_root", root).join(seeds, "_root", "left")
    status = F.when(F.col("_unsure").isNotNull() | F.col("_seeded").isNull(), "unknown").otherwise("gone")
    return listed.select(*RECORD_COLUMNS, F.lit("listed").alias("status")).unionByName(
        rest.select(*RECORD_COLUMNS, status.alias("status"))
    )


def _run_versions(runs: DataFrame, good_lines: DataFrame) -> DataFrame:
    """Runs of each site that wrote records, numbered 1.. by start time (0 is
    the typed table). Stopped runs are skipped, and so are runs without any
    well-formed line (such as a run that only fetched pages). A table with
    one row per run."""
    wrote = good_lines.select("crawl_id").distinct()
    done = runs.where(F.col("outcome") != "stopped").join(wrote, "crawl_id", "left_semi")
    w = Window.partitionBy("root").orderBy("started_at", "crawl_id")
    return done.select("crawl_id", "root", F.row_number().over(w).alias("version"))


def record_changes(cars: DataFrame, good_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per site, engines added, removed or changed between consecutive versions.

    Version 0 is the typed table, later versions are the finished runs that
    wrote records, by start time, each reduced to one record per URL (its last line). Each URL
    of a version meets the same URL of the next version in one full outer
    join on (site, pair, url).
    """
    versions = _run_versions(runs, good_lines)
    v0 = distinct_records(cars).select(
        site_root(F.col("url")).alias("root"), F.lit(0).alias("version"), F.lit(None).cast("long").alias("crawl_id"), *RECORD_COLUMNS
    )
    vn = last_line_per_run(good_lines).join(versions, "crawl_id").select("root", "version", "crawl_id", *RECORD_COLUMNS)
    allv = v0.unionByName(vn)
    compare = [c for c in RECORD_COLUMNS if c != "url"]
    older = allv.select(
        "root", (F.col("version") + 1).alias("pair"), "url",
        F.lit(True).alias("_old"), *[F.col(c).alias(f"o_{c}") for c in compare],
    )
    newer = allv.where(F.col("version") > 0).select(
        "root", F.col("version").alias("pair"), "url",
        F.lit(True).alias("_new"), *[F.col(c).alias(f"n_{c}") for c in compare],
    )
    joined = older.join(newer, ["root", "pair", "url"], "full_outer")
    differs = reduce(lambda a, b: a | b, [~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in compare])
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    pairs = versions.select(
        "root", F.col("version").alias("pair"), F.col("crawl_id").alias("newer_crawl_id")
    ).join(
        versions.select("root", (F.col("version") + 1).alias("pair"), F.col("crawl_id").alias("older_crawl_id")),
        ["root", "pair"],
        "left",
    )
    out = joined.withColumn("change", change).where(F.col("change").isNotNull())
    return out.join(pairs, ["root", "pair"], "inner").select(
        "older_crawl_id", "newer_crawl_id", "url", "change"
    )


def resume_targets(runs: DataFrame, good_lines: DataFrame, engine_paths: DataFrame) -> DataFrame:
    """For each stopped run, engine URLs of its site it has not yet written.

    ``engine_paths`` holds the walk's (root, path) pairs.
    """
    stopped = runs.where(F.col("outcome") == "stopped").select("crawl_id", "root")
    engines = engine_paths.select("root", F.concat("root", "path").alias("url")).distinct()
    wanted = engines.join(stopped, "root").select("crawl_id", "url")
    written = good_lines.select("crawl_id", "url").distinct()
    return wanted.join(written, ["crawl_id", "url"], "left_anti")


def engine_history(cars: DataFrame, good_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per engine URL, its rating and fuel-report counts in every source.

    Sources in order: the typed table (one copy per URL), then each run by
    start time with the run's last line for the URL. ``went_backwards`` is
    true where a count is lower than in the previous source that had one,
    a sign of an older page copy stored late. The window is partitioned by
    URL, so each task holds one engine's few versions.
    """
    base = distinct_records(cars).select(
        "url",
        F.lit(None).cast("long").alias("crawl_id"),
        F.lit(None).cast("timestamp").alias("started_at"),
        "rating_count",
        "rating",
        "fuel_reports_count",
    )
    started = runs.select("crawl_id", "started_at")
    later = last_line_per_run(good_lines).join(started, "crawl_id", "left").select(
        "url", "crawl_id", "started_at", "rating_count", "rating", "fuel_reports_count"
    )
    hist = base.unionByName(later)
    order = Window.partitionBy("url").orderBy(
        F.col("crawl_id").isNotNull(), F.col("started_at").asc_nulls_first(), F.col("crawl_id").asc_nulls_first()
    )
    prev_rating = F.last("rating_count", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    prev_fuel = F.last("fuel_reports_count", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    backwards = F.coalesce(F.col("rating_count") < prev_rating, F.lit(False)) | F.coalesce(
        F.col("fuel_reports_count") < prev_fuel, F.lit(False)
    )
    return hist.select(
        "url",
        "crawl_id",
        "started_at",
        F.row_number().over(order).cast("long").alias("version"),
        "rating_count",
        "rating",
        "fuel_reports_count",
        backwards.alias("went_backwards"),
    )
