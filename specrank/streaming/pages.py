"""Streaming extraction: pages arrive, the current record per engine follows.

Each arriving page is parsed inside the stream (the same ``mapInArrow``
pass as the batch jobs) and keyed by the spec URL it belongs to: a spec or
listing page by its own URL, a fuel or rating page by the spec URL of its
path. The state store keeps, per key, the newest copy (greatest
``fetched_at``, then ``page_id``) of each of the three page kinds, so a
late-arriving older copy never replaces a newer one. Every micro-batch
types the records of the keys it changed with the batch cleaning code and
writes them once per batch; the current table is the latest written
record per key, restricted to the engines the walk over current listing
pages reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specrank.functions.cleaning import (
    FUEL_SEGMENT,
    RATING_SEGMENT,
    SPEC_SEGMENT,
    parse_typed,
    site_path,
    site_root,
)
from specrank.operators.extract import is_spec_page, parse_pages
from specrank.operators.links import catalog_walk, link_table
from specrank.operators.records import fuel_cleaned_texts, rating_cleaned_texts, spec_columns
from specrank.schema import FUEL_COLUMNS, RATING_COLUMNS, RECORD_COLUMNS, SPEC_COLUMNS
from specrank.streaming.common import read_batches, run_available, write_batch_once

_PARSED = ["links", "titles", "values", "rating_heading"]
_KINDS = {"spec_page": SPEC_SEGMENT, "fuel_page": FUEL_SEGMENT, "rating_page": RATING_SEGMENT}


def _spec_key(url: Column) -> Column:
    """The spec URL a page belongs to (its own URL for spec-segment pages)."""
    root, path = site_root(url), site_path(url)
    fuel_owner = F.concat(root, F.replace(path, F.lit(FUEL_SEGMENT), F.lit(SPEC_SEGMENT)))
    rating_owner = F.concat(root, F.replace(path, F.lit(RATING_SEGMENT), F.lit(SPEC_SEGMENT)))
    return (
        F.when(path.startswith(f"/{FUEL_SEGMENT}/"), fuel_owner)
        .when(path.startswith(f"/{RATING_SEGMENT}/"), rating_owner)
        .otherwise(url)
    )


def current_page_state(pages_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per spec key, the newest copy of its spec (or
    listing) page, fuel page and rating page."""
    parsed = parse_pages(pages_stream, ["page_id", "url", "fetched_at"])
    path = site_path(F.col("url"))
    order = F.struct("fetched_at", "page_id")
    body = F.struct("fetched_at", "page_id", "url", *_PARSED)
    aggs = []
    for name, segment in _KINDS.items():
        mine = path.startswith(f"/{segment}/")
        aggs.append(F.max_by(F.when(mine, body), F.when(mine, order)).alias(name))
    return parsed.withColumn("key", _spec_key(F.col("url"))).groupBy("key").agg(*aggs)


def _with_fields_of(state: DataFrame, kind: str, fields: dict[str, Column]) -> DataFrame:
    """Add the typed ``fields`` of one page kind, computed from that page's columns."""
    page = state.withColumns({c: F.col(kind)[c] for c in ("url", *_PARSED)})
    page = page.withColumns({"path": site_path(F.col("url"))})
    return page.withColumns(fields)


def typed_state(state: DataFrame) -> DataFrame:
    """Records and container links of the keys in ``state``, in one projection.

    Columns: ``key``, ``has_spec``, ``links`` and the 22 record fields,
    typed leniently exactly as the batch extraction types them.
    """
    spec = {"has_spec": F.coalesce(is_spec_page(), F.lit(False))}
    spec |= {c: F.when(is_spec_page(), text) for c, text in spec_columns().items() if c != "url"}
    fuel = {c: parse_typed(text, kind, "null") for c, (text, kind) in fuel_cleaned_texts().items()}
    rating = {c: parse_typed(text, kind, "null") for c, (text, kind) in rating_cleaned_texts().items()}
    rows = _with_fields_of(_with_fields_of(_with_fields_of(state, "spec_page", spec), "fuel_page", fuel), "rating_page", rating)
    return rows.select(
        "key",
        "has_spec",
        F.col("spec_page.links").alias("links"),
        F.col("key").alias("url"),
        *[c for c in SPEC_COLUMNS if c != "url"],
        *FUEL_COLUMNS,
        *RATING_COLUMNS,
    )


def run_pages_stream(pages_stream: DataFrame, workdir: str) -> str:
    """Run the stream over everything available; returns the updates folder.

    Each micro-batch writes, for every key it changed, the current typed
    record and links: the record updates the stream emits.
    """
    updates = f"{workdir}/record_updates"

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(typed_state(batch), updates, batch_id)

    run_available(
        current_page_state(pages_stream).writeStream.outputMode("update").foreachBatch(save),
        f"{workdir}/checkpoint-pages",
    )
    return updates


def current_state(spark: SparkSession, updates: str) -> DataFrame:
    """The latest written row of every key."""
    ups = read_batches(spark, updates)
    if ups is None:
        raise FileNotFoundError(f"the page stream has written no batch to {updates} yet")
    cols = [c for c in ups.columns if c not in ("key", "batch_id")]
    latest = ups.groupBy("key").agg(F.max_by(F.struct(*cols), "batch_id").alias("s"))
    return latest.select("key", "s.*")


def current_records(state: DataFrame) -> DataFrame:
    """One record per engine URL reached by the walk over the current
    listing pages, for engines whose spec page has been stored."""
    links = link_table(
        state.where(F.col("links").isNotNull())
        .select("url", "links")
        .withColumn("root", site_root(F.col("url")))
        .withColumn("path", site_path(F.col("url")))
    )
    engines = catalog_walk(links).select(F.concat("root", "path").alias("url"))
    records = state.where(F.col("has_spec")).join(engines.distinct(), "url", "left_semi")
    return records.select(*RECORD_COLUMNS)
