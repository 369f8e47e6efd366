"""The catalogue walk: seed -> brands -> models -> generations -> versions -> engines.

Every "fetch the page at root + path" of the crawler is an equi-join of a
frontier with the link table (one row per stored URL, with the hrefs of
its three link containers). The frontier is kept as distinct paths with a
multiplicity ``n``, so a page linked many times is joined once, and the
occurrences are expanded only where a result lists them.

A stored page with no links differs from a missing page: at the generation
and version steps the first passes its own path on, while the second
contributes nothing (lenient) or fails the job (strict).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specrank import presets
from specrank.functions.cleaning import SPEC_SEGMENT, fuel_path, rating_path
from specrank.operators.checks import fail_on_any
from specrank.session import checkpointed


def _hrefs(container: str) -> Column:
    return F.transform(F.filter(F.col("links"), lambda x: x["container"] == container), lambda x: x["href"])


def link_table(parsed: DataFrame) -> DataFrame:
    """One row per stored URL with the hrefs of each link container, in
    document order (empty arrays for a page without links)."""
    return parsed.select(
        "url",
        "root",
        "path",
        _hrefs(presets.SEED_CONTAINER).alias("seed_links"),
        _hrefs(presets.CHILD_CONTAINER).alias("child_links"),
        _hrefs(presets.ENGINE_CONTAINER).alias("engine_links"),
    )


def materialize(links: DataFrame) -> DataFrame:
    """Hash-partition the link table by URL and checkpoint it.

    Every step of the walk joins with the link table on URL; a partitioned,
    checkpointed table is parsed once and never shuffled again, so each
    step only moves its frontier.
    """
    return checkpointed(links.repartition("url"))


def links_brands(links: DataFrame) -> DataFrame:
    """Brand links of every site's seed page: root, pos, path."""
    seeds = links.where(F.col("path") == presets.SEED_PATH)
    return seeds.select("root", F.posexplode("seed_links").alias("pos", "path")).select(
        "root", F.col("pos").cast("long").alias("pos"), "path"
    )


def _frontier(paths: DataFrame) -> DataFrame:
    """Distinct (root, path) with their number of occurrences ``n``."""
    if "n" not in paths.columns:
        paths = paths.withColumn("n", F.lit(1).cast("long"))
    return paths.groupBy("root", "path").agg(F.sum("n").cast("long").alias("n"))


def fetch(paths: DataFrame, links: DataFrame, on_error: str = "null") -> DataFrame:
    """Join a frontier to the link table on ``root + path``.

    Leniently an unstored page drops out; with ``on_error="fail"`` it fails
    the job, as the crawler did.
    """
    front = _frontier(paths).withColumn("url", F.concat("root", "path"))
    page = links.drop("root", "path")
    if on_error == "fail":
        missing = front.join(page.select("url"), "url", "left_anti")
        fail_on_any(missing, F.concat(F.lit("linked page not stored: "), F.col("url")))
    return front.join(page, "url", "inner")


def expand(fetched: DataFrame, links_col: str, keep_leaf: bool) -> DataFrame:
    """Child paths of fetched pages: root, parent, pos, path, n.

    With ``keep_leaf`` a page without links passes its own path on once.
    """
    arr = F.col(links_col)
    if keep_leaf:
        arr = F.when(F.size(arr) > 0, arr).otherwise(F.array(F.col("path")))
    return fetched.select(
        "root", F.col("path").alias("parent"), "n", F.posexplode(arr).alias("pos", "child")
    ).select("root", "parent", F.col("pos").cast("long").alias("pos"), F.col("child").alias("path"), "n")


def walk_steps(links: DataFrame, on_error: str = "null") -> dict[str, DataFrame]:
    """All steps of the walk, each with a multiplicity ``n`` per row.

    Keys: ``brands``, ``models``, ``generations``, ``versions`` and
    ``engines`` (rows found at that step), plus ``fetched_*`` for the pages
    read at the model, generation and version steps.
    """
    brands = links_brands(links).withColumn("n", F.lit(1).cast("long"))
    fetched_brands = fetch(brands, links, on_error)
    models = expand(fetched_brands, "child_links", keep_leaf=False)
    fetched_models = fetch(models, links, on_error)
    generations = expand(fetched_models, "child_links", keep_leaf=True)
    fetched_generations = fetch(generations, links, on_error)
    versions = expand(fetched_generations, "child_links", keep_leaf=True)
    fetched_versions = fetch(versions, links, on_error)
    engines = expand(fetched_versions, "engine_links", keep_leaf=False)
    return {
        "brands": brands,
        "models": models,
        "generations": generations,
        "versions": versions,
        "engines": engines,
        "fetched_brands": fetched_brands,
        "fetched_models": fetched_models,
        "fetched_generations": fetched_generations,
        "fetched_versions": fetched_versions,
    }


def occurrences(df: DataFrame) -> DataFrame:
    """Expand rows with a multiplicity ``n`` into ``n`` rows."""
    return df.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n")))).drop("_i", "n")


def catalog_walk(links: DataFrame, on_error: str = "null") -> DataFrame:
    """Engine paths reached by the walk, with multiplicity: root, path, n."""
    engines = walk_steps(links, on_error)["engines"]
    return engines.groupBy("root", "path").agg(F.sum("n").cast("long").alias("n"))


def skipped_engine_links(links: DataFrame) -> DataFrame:
    """Engine-box anchors on model and generation pages that were replaced
    by their child links, so the walk never reaches them."""
    steps = walk_steps(links)
    pages = (
        steps["fetched_models"].select("url", "child_links", "engine_links")
        .unionByName(steps["fetched_generations"].select("url", "child_links", "engine_links"))
        .dropDuplicates(["url"])
    )
    hit = pages.where((F.size("child_links") > 0) & (F.size("engine_links") > 0))
    return hit.select(F.col("url").alias("page_url"), F.posexplode("engine_links").alias("pos", "href")).select(
        "page_url", F.col("pos").cast("long").alias("pos"), "href"
    )


def leaf_fallback_paths(links: DataFrame) -> DataFrame:
    """Pages passed on unchanged because they listed no child links."""
    steps = walk_steps(links)

    def fell_back(fetched: DataFrame, level: str) -> DataFrame:
        return (
            fetched.where(F.size("child_links") == 0)
            .groupBy("url")
            .agg(F.sum("n").cast("long").alias("occurrences"))
            .select("url", F.lit(level).alias("level"), "occurrences")
        )

    return fell_back(steps["fetched_models"], "generation").unionByName(
        fell_back(steps["fetched_generations"], "version")
    )


def duplicate_engine_links(links: DataFrame) -> DataFrame:
    """Engines the walk reaches more than once."""
    walk = catalog_walk(links)
    return walk.where(F.col("n") >= 2).select(
        F.concat("root", "path").alias("url"), F.col("n").alias("occurrences")
    )


def missing_linked_pages(links: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """Pages the walk or the record assembly needs but the store lacks.

    ``stored_urls`` holds every stored URL (column ``url``). Listing pages
    are the inputs of the brand, model, generation and version fetches;
    each engine path needs its spec, fuel and rating page.
    """
    steps = walk_steps(links)

    def needed(df: DataFrame, kind: str, url: Column) -> DataFrame:
        return df.select(url.alias("missing_url"), F.lit(kind).alias("kind"), "n")

    engines = steps["engines"]
    wanted = (
        needed(steps["brands"], "listing", F.concat("root", "path"))
        .unionByName(needed(steps["models"], "listing", F.concat("root", "path")))
        .unionByName(needed(steps["generations"], "listing", F.concat("root", "path")))
        .unionByName(needed(steps["versions"], "listing", F.concat("root", "path")))
        .unionByName(needed(engines, "spec", F.concat("root", "path")))
        .unionByName(needed(engines, "fuel", F.concat("root", fuel_path(F.col("path")))))
        .unionByName(needed(engines, "rating", F.concat("root", rating_path(F.col("path")))))
    )
    # Pre-aggregate before the anti join: one row per needed URL and kind.
    per_url = wanted.groupBy("missing_url", "kind").agg(F.sum("n").cast("long").alias("needed_by"))
    stored = stored_urls.select(F.col("url").alias("missing_url")).distinct()
    return per_url.join(stored, "missing_url", "left_anti")


def page_edges(parsed: DataFrame) -> DataFrame:
    """Directed edges between pages: container links, and spec page to its
    fuel and rating pages. Columns src, dst (absolute URLs).

    Sibling edges start from every page under the spec segment; for listing
    pages they point at pages that are not stored and are dropped with all
    other edges to unstored URLs.
    """
    link_edges = parsed.select(
        F.col("url").alias("src"), F.explode(F.col("links")).alias("l"), "root"
    ).select("src", F.concat("root", F.col("l")["href"]).alias("dst"))
    spec = parsed.where(F.col("path").startswith(f"/{SPEC_SEGMENT}/"))
    sibling_edges = spec.select(
        F.col("url").alias("src"),
        F.explode(
            F.array(F.concat("root", fuel_path(F.col("path"))), F.concat("root", rating_path(F.col("path"))))
        ).alias("dst"),
    )
    return link_edges.unionByName(sibling_edges).distinct()


def page_depth(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    """Shortest link depth of every stored page reachable from its seed.

    Breadth-first expansion to a fixed point: each round joins the pages
    reached in the previous round with the edge table and keeps stored
    destinations not reached before. Each round's new pages are
    checkpointed, so every round reads only checkpointed tables and the
    lineage stays one round deep whatever the depth of the catalogue; the
    result is the union of the rounds.
    """
    stored = parsed.select("url").distinct()
    edges = page_edges(parsed).join(stored.withColumnRenamed("url", "dst"), "dst", "left_semi")
    edges = checkpointed(edges.repartition("src"))
    seeds = parsed.where(F.col("path") == presets.SEED_PATH).select("url").distinct()
    rounds = [checkpointed(seeds.withColumn("depth", F.lit(0).cast("long")))]
    depth = 0
    while True:
        depth += 1
        seen = rounds[0].select("url")
        for r in rounds[1:]:
            seen = seen.unionByName(r.select("url"))
        step = checkpointed(
            rounds[-1].select(F.col("url").alias("src"))
            .join(edges, "src")
            .select(F.col("dst").alias("url"))
            .distinct()
            .join(seen, "url", "left_anti")
            .withColumn("depth", F.lit(depth).cast("long"))
        )
        if step.isEmpty():
            break
        rounds.append(step)
    reached = rounds[0]
    for r in rounds[1:]:
        reached = reached.unionByName(r)
    return reached
