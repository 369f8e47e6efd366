"""Runnable jobs: each takes a SparkSession and a tables folder.

A tables folder holds the catalogue tables as ``<name>.parquet``
(``catalog_pages``, ``crawl_runs``, ``record_lines``, ``car_records``).
Each job reads what it needs and returns a lazy DataFrame; jobs that must
persist something (JSON Lines, Parquet tables, quarantines, streaming
sinks) write under a fresh run folder inside the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specrank import presets
from specrank.functions import cleaning as C
from specrank.functions.formatting import format_score as format_score_col
from specrank.functions.formatting import value_with_count as value_with_count_col
from specrank.operators import as_of
from specrank.operators import coverage as CV
from specrank.operators import extract as X
from specrank.operators import filters, fuel_estimate, overview, ranking, same_cars, unbeaten
from specrank.operators import links as L
from specrank.operators import records as R
from specrank.operators import upsert as U
from specrank.plans import drift
from specrank.plans import pipeline as P
from specrank.plans import report as report_plans
from specrank.plans import varied
from specrank.schema import RECORD_COLUMNS
from specrank.session import checkpointed, run_folder
from specrank.sources import json_schema as JS
from specrank.sources import jsonl as J
from specrank.sources import tables
from specrank.sources.pages import latest_pages as _latest_pages
from specrank.sources.pages import page_lookup as _page_lookup
from specrank.sources.versioned import read_current, write_version
from specrank.streaming import lines as SL
from specrank.streaming import pages as SP
from specrank.streaming import pauses as PS
from specrank.streaming.common import stored_table_stream


def _cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.car_records(spark, tables_dir)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_plans.scored_shortlist(_cars(spark, tables_dir))


# --- shortlist filters ------------------------------------------------------


def filter_exclude_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars whose name contains none of the excluded model and body terms."""
    return filters.filter_exclude_names(_cars(spark, tables_dir))


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-seat petrol cars."""
    return filters.filter_equals(_cars(spark, tables_dir))


def filter_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars inside every numeric bound of the shortlist."""
    return filters.filter_range(_cars(spark, tables_dir))


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars with a fuel average, a trunk size and a rating."""
    return filters.filter_not_null(_cars(spark, tables_dir))


def shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full shortlist: every condition at once."""
    return filters.shortlist(_cars(spark, tables_dir))


def shortlist_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per condition, rows failing it and rows failing only it."""
    return filters.shortlist_rejections(_cars(spark, tables_dir))


# --- ranking ----------------------------------------------------------------


def percent_rank_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent rank of every shortlisted car on each of the ten criteria."""
    return ranking.percent_rank_global(filters.shortlist(_cars(spark, tables_dir)))


def _bucket_job(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return ranking.bucket_rows(percent_rank_global(spark, tables_dir), kind)


def bucket_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard bucket (0.75 to 1.5) of every percent rank."""
    return _bucket_job(spark, tables_dir, "standard")


def bucket_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat sample-size multiplier (0.8 to 1.1) of every percent rank."""
    return _bucket_job(spark, tables_dir, "flat")


def bucket_zero_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-floor bucket (0 to 1.5) of every percent rank."""
    return _bucket_job(spark, tables_dir, "zero_floor")


def criterion_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortlisted cars with their ten criterion scores."""
    return ranking.criterion_scores(filters.shortlist(_cars(spark, tables_dir)))


def weighted_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortlisted cars with criterion scores and weighted score."""
    return _scored(spark, tables_dir)


def score_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shortlisted car's score split into its seven weighted terms."""
    return ranking.score_breakdown(_scored(spark, tables_dir))


def rank_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shortlisted car's position with and without each weighted term."""
    return ranking.rank_sensitivity(_scored(spark, tables_dir))


def rank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every shortlisted car in the score order."""
    return ranking.rank_all_rows(_scored(spark, tables_dir)).select("no", "url", "score")


def sort_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortlisted, scored cars in the score order."""
    return ranking.sort_by_score(_scored(spark, tables_dir))


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 100 scored cars."""
    return ranking.top_k(_scored(spark, tables_dir), presets.TOP_K)


def report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 100 projected into the 16 report columns."""
    return report_plans.ranked_shortlist(_cars(spark, tables_dir))


def ranked_shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: the best 100 shortlisted cars as a numbered report."""
    return report_plans.ranked_shortlist(_cars(spark, tables_dir))


def full_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shortlisted car ranked, written as a Parquet table and read back."""
    out = f"{run_folder(spark, 'full_ranking')}/ranking"
    report_plans.full_ranking(_cars(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def custom_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 100 roomy, frugal and recent diesels, by conditions and weights of their own."""
    return report_plans.ranked_shortlist(_cars(spark, tables_dir), presets.ROOMY_DIESELS, extra=["url"])


def ranked_shortlist_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship ranking within each catalogue site."""
    return report_plans.ranked_shortlist_per_site(_cars(spark, tables_dir), presets.TOP_K)


def format_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-decimal report text of every shortlisted car's score."""
    return _scored(spark, tables_dir).select(
        "url", "score", format_score_col(F.col("score")).alias("score_text")
    )


def value_with_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's value(count) texts for every car record."""
    return _cars(spark, tables_dir).select(
        "url",
        value_with_count_col(F.col("fuel_avg"), F.col("fuel_reports_count")).alias("fuel_avg_text"),
        value_with_count_col(F.col("lpg_fuel_avg"), F.col("lpg_reports_count")).alias("lpg_text"),
        value_with_count_col(F.col("rating"), F.col("rating_count")).alias("rating_text"),
    )


def model_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars, consumption and rating per site, brand and model, pooled over all reports."""
    return overview.model_overview(_cars(spark, tables_dir))


def unbeaten_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortlisted cars that no other one beats on all scored criteria."""
    return unbeaten.unbeaten_cars(filters.shortlist(_cars(spark, tables_dir)))


def same_car_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars stored under several URLs."""
    return same_cars.same_car_groups(_cars(spark, tables_dir))


def estimate_fuel_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption of every car as estimated from its other properties."""
    return fuel_estimate.estimate_fuel_use(_cars(spark, tables_dir))


def varied_shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten good cars that differ from each other."""
    return varied.varied_shortlist(_cars(spark, tables_dir))


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed car table, read with its declared schema."""
    return _cars(spark, tables_dir)


# --- stored pages ----------------------------------------------------------------



def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.catalog_pages(spark, tables_dir)


_SPEC = (C.SPEC_SEGMENT,)
_FUEL = (C.FUEL_SEGMENT,)
_RATING = (C.RATING_SEGMENT,)


def _parsed(spark: SparkSession, tables_dir: str, segments: tuple[str, ...] | None = None) -> DataFrame:
    return X.latest_parsed_pages(_pages(spark, tables_dir), segments)


def _spec_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed spec-segment pages, markup parsed only where a spec title or
    spec value can occur."""
    return X.latest_parsed_pages(_pages(spark, tables_dir), _SPEC, X.SPEC_MARKERS)


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link table of every stored page (markup parsed only where it can
    hold container links)."""
    return L.materialize(L.link_table(X.latest_link_pages(_pages(spark, tables_dir))))


def latest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current copy per stored URL."""
    return _latest_pages(_pages(spark, tables_dir))


def page_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every linked URL joined to its current stored page, flagged when absent."""
    return _page_lookup(_pages(spark, tables_dir), on_error="null")


# --- extraction from current pages ----------------------------------------------


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor inside a link container of every current page."""
    return X.extract_links(X.latest_link_pages(_pages(spark, tables_dir)))


def extract_labelled_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw first value text per spec page and spec label."""
    return X.extract_labelled_value(_spec_parsed(spark, tables_dir))


def extract_nth_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second report block (LPG) of each fuel page."""
    return X.extract_nth_value(_parsed(spark, tables_dir, _FUEL))


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title text of every current page."""
    return X.extract_text(_parsed(spark, tables_dir))


def extract_text_containing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating-count heading of each rating page."""
    return X.extract_text_containing(_parsed(spark, tables_dir, _RATING))


def spec_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 typed specification fields of each current spec page."""
    return R.spec_fields(_spec_parsed(spark, tables_dir), on_error="null")


def fuel_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report counts and consumption averages of each current fuel page."""
    return R.fuel_fields(_parsed(spark, tables_dir, _FUEL), on_error="null").drop("fuel_url")


def rating_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and average rating of each current rating page."""
    return R.rating_fields(_parsed(spark, tables_dir, _RATING), on_error="null").drop("rating_url")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_labelled_value(_spec_parsed(spark, tables_dir))


def parse_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each numeric spec value text after cleaning, parsed leniently."""
    return R.typed_texts(_spec_parsed(spark, tables_dir))


def strip_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spec value texts with their unit removed."""
    units = {lbl: presets.SPEC_UNITS[key] for key, lbl, _, _ in presets.SPEC_LABELS if key in presets.SPEC_UNITS and key != "acc"}
    stripped = F.lit(None).cast("string")
    for lbl, unit in units.items():
        stripped = F.when(F.col("label") == lbl, C.strip_unit(F.col("text"), unit)).otherwise(stripped)
    return (
        _labelled(spark, tables_dir)
        .where(F.col("label").isin(list(units)))
        .select("url", "label", stripped.alias("stripped"))
    )


def _detail_texts(parsed: DataFrame) -> DataFrame:
    """(url, item, raw) for acceleration, both fuel averages and rating."""
    spec = parsed.where(X.is_spec_page()).select("url", F.lit("acc").alias("item"), X.nth_value("acc").alias("raw"))
    fuel = parsed.where(X.is_fuel_page())
    fuel_rows = fuel.select("url", F.lit("fuel_avg").alias("item"), X.nth_value("average", 0).alias("raw")).unionByName(
        fuel.select("url", F.lit("lpg_fuel_avg").alias("item"), X.nth_value("average", 1).alias("raw"))
    )
    rating = parsed.where(X.is_rating_page()).select(
        "url", F.lit("rating").alias("item"), X.nth_value("rating", 0).alias("raw")
    )
    return spec.unionByName(fuel_rows).unionByName(rating).where(F.col("raw").isNotNull())


def decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decimal commas turned into points in every decimal text."""
    rows = _detail_texts(_parsed(spark, tables_dir, _SPEC + _FUEL + _RATING))
    return rows.select("url", "item", "raw", C.decimal_comma(F.col("raw")).alias("text"))


def dash_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuel-average texts with every minus sign removed."""
    rows = _detail_texts(_parsed(spark, tables_dir, _FUEL)).where(F.col("item").isin("fuel_avg", "lpg_fuel_avg"))
    return rows.select("url", "item", "raw", C.dash_to_null(F.col("raw")).alias("cleaned"))


def token_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power figure (token 0) and rating count (token 1) texts."""
    parsed = _parsed(spark, tables_dir, _SPEC + _RATING)
    hp = parsed.where(X.is_spec_page() & X.nth_value("hp").isNotNull()).select(
        "url", F.lit("hp").alias("item"), C.token_at(X.nth_value("hp"), 0).alias("token")
    )
    count = parsed.where(X.is_rating_page() & F.col("rating_heading").isNotNull()).select(
        "url", F.lit("rating_count").alias("item"), C.token_at(F.col("rating_heading"), 1).alias("token")
    )
    return hp.unionByName(count)


def year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last production year of each spec page."""
    parsed = _spec_parsed(spark, tables_dir).where(X.is_spec_page() & X.nth_value("years").isNotNull())
    years = C.year_range(X.nth_value("years"), on_error="null")
    return parsed.select("url", X.nth_value("years").alias("text"), years["year_from"].alias("year_from"), years["year_to"].alias("year_to"))


def clean_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car name of each spec page, from its title."""
    parsed = _spec_parsed(spark, tables_dir).where(X.is_spec_page())
    return parsed.select("url", C.clean_title(X.title_text()).alias("name"))


def extract_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present but unconvertible values of current detail pages.

    Writes the lenient spec, fuel and rating field tables (bad values null)
    and the quarantine table under the run folder; returns the quarantine.
    """
    parsed = checkpointed(_parsed(spark, tables_dir, _SPEC + _FUEL + _RATING))
    out = run_folder(spark, "extract_with_quarantine")
    R.spec_fields(parsed, "null").write.parquet(f"{out}/spec_fields")
    R.fuel_fields(parsed, "null").write.parquet(f"{out}/fuel_fields")
    R.rating_fields(parsed, "null").write.parquet(f"{out}/rating_fields")
    R.quarantined_values(parsed).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# --- the catalogue walk ------------------------------------------------------------


def links_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand paths linked from each site's seed page."""
    return L.links_brands(_links(spark, tables_dir))


def _step(spark: SparkSession, tables_dir: str, name: str, with_pos: bool) -> DataFrame:
    step = L.walk_steps(_links(spark, tables_dir))[name]
    cols = ["root", "parent", "pos", "path"] if with_pos else ["root", "parent", "path"]
    return L.occurrences(step).select(*cols)


def links_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model paths of every brand page."""
    return _step(spark, tables_dir, "models", True)


def links_generations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generation paths of every model page, or the model path itself."""
    return _step(spark, tables_dir, "generations", False)


def links_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version paths of every generation page, or the generation path itself."""
    return _step(spark, tables_dir, "versions", False)


def links_engines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine paths of every version (or fallback) page."""
    return _step(spark, tables_dir, "engines", False)


def catalog_walk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bag of engine paths of every stored site."""
    return L.occurrences(L.catalog_walk(_links(spark, tables_dir))).select("root", "path")


def sibling_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spec, fuel and rating URL of each distinct engine path."""
    walk = L.catalog_walk(_links(spark, tables_dir))
    return walk.select(C.sibling_urls(F.col("root"), F.col("path")).alias("s")).select("s.*")


def assemble_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 22-field record per engine link occurrence (lenient)."""
    return _crawled(spark, tables_dir)[0]


def page_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest link depth of every page reachable from its site's seed."""
    return L.page_depth(spark, checkpointed(X.latest_link_pages(_pages(spark, tables_dir))))


def unreachable_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages that their site's seed no longer reaches."""
    pages = _pages(spark, tables_dir)
    reached = page_depth(spark, tables_dir).select("url")
    stored = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("copies"), F.max("fetched_at").alias("last_fetched_at")
    )
    return stored.join(reached, "url", "left_anti").select("url", "copies", "last_fetched_at")


def skipped_engine_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine links on pages the walk replaced by their child links."""
    return L.skipped_engine_links(_links(spark, tables_dir))


def leaf_fallback_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and generation pages passed on because they listed no children."""
    return L.leaf_fallback_paths(_links(spark, tables_dir))


def duplicate_engine_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engines reached more than once."""
    return L.duplicate_engine_links(_links(spark, tables_dir))


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: stored pages, engines reached and engines with complete
    detail pages."""
    return CV.crawl_coverage(_links(spark, tables_dir), _pages(spark, tables_dir).select("url"))


def missing_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages the walk or record assembly needs that the store lacks."""
    pages = _pages(spark, tables_dir)
    return L.missing_linked_pages(_links(spark, tables_dir), pages.select("url"))


def approx_criterion_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Criterion scores from approximate percent ranks (one sketch pass)."""
    return ranking.approx_criterion_scores(filters.shortlist(_cars(spark, tables_dir)))


def approx_ranked_shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-100 report scored from approximate percent ranks."""
    scored = ranking.weighted_score(ranking.approx_criterion_scores(filters.shortlist(_cars(spark, tables_dir))))
    return report_plans.report(ranking.number_top_rows(ranking.top_k(scored, presets.TOP_K))).orderBy("no")


# --- record lines and crawl runs ---------------------------------------------------


def _scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.parse_record_lines(tables.record_lines(spark, tables_dir))


def _good_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.well_formed(_scanned(spark, tables_dir))


def jsonl_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed car table written as JSON Lines; returns the written lines."""
    out = f"{run_folder(spark, 'jsonl_write')}/records.jsonl"
    return J.read_jsonl_text(spark, J.replace_jsonl(_cars(spark, tables_dir), out))


def jsonl_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored JSON line parsed with the declared schema, corrupt flagged."""
    return J.jsonl_scan(tables.record_lines(spark, tables_dir))


def infer_json_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys and types found in the raw lines, which are written as a
    Parquet table with that schema."""
    lines = tables.record_lines(spark, tables_dir)
    fields = checkpointed(JS.infer_json_schema(lines))
    JS.write_with_schema(lines, fields, f"{run_folder(spark, 'infer_json_schema')}/lines.parquet")
    return fields


def json_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines written as a Parquet record table (corrupt lines
    quarantined beside it); returns the table as read back."""
    out = run_folder(spark, "json_to_parquet")
    written = J.json_to_parquet(_scanned(spark, tables_dir), f"{out}/records.parquet", f"{out}/quarantine")
    return spark.read.parquet(written)


def crawl_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts, corrupt lines, repeated URLs and gaps per crawl run."""
    return U.run_health(tables.crawl_runs(spark, tables_dir), _scanned(spark, tables_dir))


def _upserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.upsert_records(_cars(spark, tables_dir), _good_lines(spark, tables_dir), tables.crawl_runs(spark, tables_dir))


def upsert_crawl_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The car table merged with newer crawl lines, written as a new version
    of the merged table and read back."""
    table = f"{run_folder(spark, 'upsert_crawl_records')}/cars"
    write_version(_upserted(spark, tables_dir), table)
    return read_current(spark, table)


def _crawled(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Records of the stored pages, and the link table they were reached by."""
    parsed = checkpointed(_parsed(spark, tables_dir, _SPEC + _FUEL + _RATING))
    links = L.materialize(L.link_table(parsed))
    return R.assemble_records(L.catalog_walk(links), parsed, on_error="null"), links


def refresh_car_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged car table brought up to date with the stored pages, cars that
    left their site marked; written as a new version and read back."""
    crawled, links = _crawled(spark, tables_dir)
    urls = _pages(spark, tables_dir).select("url")
    current = U.refreshed_records(_upserted(spark, tables_dir), crawled, L.missing_linked_pages(links, urls), urls)
    table = f"{run_folder(spark, 'refresh_car_table')}/cars"
    write_version(current, table)
    return read_current(spark, table)


def shortlist_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run, the cars that entered or left the top 100."""
    scanned = _scanned(spark, tables_dir)
    runs = tables.crawl_runs(spark, tables_dir)
    return drift.shortlist_drift(
        _cars(spark, tables_dir), scanned, J.well_formed(scanned), runs, _crawled(spark, tables_dir)[0]
    )


def ranked_current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report over the merged, current car table."""
    merged = _upserted(spark, tables_dir).select(*RECORD_COLUMNS)
    return report_plans.ranked_shortlist(merged)


def record_changes_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engines added, removed or changed between consecutive crawls of a site."""
    return U.record_changes(_cars(spark, tables_dir), _good_lines(spark, tables_dir), tables.crawl_runs(spark, tables_dir))


def engine_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per engine URL, rating and report counts in every source, with the
    versions where a count went backwards flagged."""
    return U.engine_history(_cars(spark, tables_dir), _good_lines(spark, tables_dir), tables.crawl_runs(spark, tables_dir))


def record_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored page copy, the car record that was current when it was fetched."""
    return as_of.record_as_of(
        _pages(spark, tables_dir), _cars(spark, tables_dir), _good_lines(spark, tables_dir), tables.crawl_runs(spark, tables_dir)
    )


def resume_stopped_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine URLs each stopped run still has to write."""
    walk = L.catalog_walk(_links(spark, tables_dir))
    return U.resume_targets(tables.crawl_runs(spark, tables_dir), _good_lines(spark, tables_dir), walk)


# --- end to end ---------------------------------------------------------------------


def crawl_to_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawler as a batch job: one JSON record per engine link."""
    out = f"{run_folder(spark, 'crawl_to_jsonl')}/records.jsonl"
    return P.crawl_to_jsonl(_pages(spark, tables_dir), out, on_error="null")


def pages_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages to the top-100 report, through JSON Lines and Parquet."""
    out = run_folder(spark, "pages_to_report")
    return P.pages_to_report(spark, _pages(spark, tables_dir), out, on_error="null").report


# --- streams ------------------------------------------------------------------------


def stream_new_shortlist_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortlist alerts from the record lines read as a stream."""
    out = run_folder(spark, "stream_new_shortlist_entries")
    schema = tables.record_lines(spark, tables_dir).schema
    stream = stored_table_stream(spark, tables_dir, "record_lines", schema)
    return SL.run_shortlist_alerts(stream, f"{out}/alerts", f"{out}/checkpoint")


def stream_lines_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The car table kept current per URL from the record lines stream."""
    out = run_folder(spark, "stream_lines_upsert")
    schema = tables.record_lines(spark, tables_dir).schema
    stream = stored_table_stream(spark, tables_dir, "record_lines", schema)
    updates, _ = SL.run_lines_upsert(spark, stream, tables.crawl_runs(spark, tables_dir), out)
    return SL.current_table(spark, _cars(spark, tables_dir), updates)


def stream_pages_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record per engine URL from the page store read as a stream."""
    out = run_folder(spark, "stream_pages_to_records")
    schema = _pages(spark, tables_dir).schema
    stream = stored_table_stream(spark, tables_dir, "catalog_pages", schema)
    updates = SP.run_pages_stream(stream, out)
    return SP.current_records(SP.current_state(spark, updates))


def fetch_pauses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pauses of over ten minutes in each crawl run, from the page store read as a stream."""
    out = run_folder(spark, "fetch_pauses")
    schema = _pages(spark, tables_dir).select("crawl_id", "fetched_at").schema
    return PS.run_pauses_stream(spark, stored_table_stream(spark, tables_dir, "catalog_pages", schema), out)
