"""One parsing pass over stored pages, and the extraction jobs built on it.

``parse_pages`` runs the HTML helper inside ``mapInArrow``: each task
parses its pages once and emits small arrays of raw texts (links, titles,
labelled values, the rating heading) in place of the markup. Pages are
parsed *before* the latest copy of each URL is chosen, so the raw HTML is
never shuffled; only the parsed rows are, keyed by URL.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specrank import presets
from specrank.functions.cleaning import (
    FUEL_SEGMENT,
    RATING_SEGMENT,
    SPEC_SEGMENT,
    site_path,
    site_root,
)
from specrank.operators.html import LabelSpec, PageQuestions, answer
from specrank.session import ship_package

TITLE_KEY = f"{presets.TITLE[0]}.{presets.TITLE[1]}"
RATING_HEADING_KEY = "rating_heading"

QUESTIONS = PageQuestions(
    containers=presets.LINK_CONTAINERS,
    titled=(presets.TITLE,),
    labels=tuple(
        LabelSpec(*spec) for spec in presets.SPEC_LABELS + presets.FUEL_LABELS + presets.RATING_LABELS
    ),
    containing=((RATING_HEADING_KEY, *presets.RATING_HEADING),),
)

_LINK = pa.struct([("container", pa.string()), ("href", pa.string())])
_VALUE = pa.struct([("key", pa.string()), ("text", pa.string())])

PARSED_FIELDS = [
    T.StructField(
        "links",
        T.ArrayType(T.StructType([T.StructField("container", T.StringType()), T.StructField("href", T.StringType())])),
    ),
    T.StructField("titles", T.ArrayType(T.StringType())),
    T.StructField(
        "values",
        T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("text", T.StringType())])),
    ),
    T.StructField("rating_heading", T.StringType()),
]


# Pages whose markup and answers are held as Python objects at once.
PAGES_AT_ONCE = 200


def _parse_batches(keep: list[str], questions: PageQuestions):
    def slices(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, PAGES_AT_ONCE):
                yield whole.slice(at, PAGES_AT_ONCE)

    def run(batches):
        for batch in slices(batches):
            answers = [answer(h, questions) for h in batch.column("html").to_pylist()]
            arrays = [batch.column(k) for k in keep]
            arrays.append(pa.array([a["links"] for a in answers], type=pa.list_(_LINK)))
            arrays.append(pa.array([a["titles"][TITLE_KEY] for a in answers], type=pa.list_(pa.string())))
            arrays.append(pa.array([a["values"] for a in answers], type=pa.list_(_VALUE)))
            arrays.append(pa.array([a["first"][RATING_HEADING_KEY] for a in answers], type=pa.string()))
            names = [*keep, "links", "titles", "values", "rating_heading"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Give the parse at least one task per core.

    A large page store is read in many file splits and is left as it is.
    A store held in a few unsplittable files would be parsed by a handful
    of tasks, so it is spread round-robin over twice the default
    parallelism first.
    """
    if pages.isStreaming:
        return pages
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(2 * cores)
    return pages


def parse_pages(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed texts of every page, with the ``keep`` columns passed through."""
    keep = list(keep or ["page_id", "url", "fetched_at"])
    ship_package(pages.sparkSession)
    schema = T.StructType([pages.schema[k] for k in keep] + PARSED_FIELDS)
    source = spread_for_parsing(pages.select(*keep, "html"))
    return source.mapInArrow(_parse_batches(keep, QUESTIONS), schema)


def latest_copies(df: DataFrame) -> DataFrame:
    """One row per url: the largest ``fetched_at``, ties the largest ``page_id``.

    A ``row_number() == 1`` filter, which Spark turns into a per-task group
    limit before the shuffle, so repeated copies are dropped map-side.
    """
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def under_segments(segments: tuple[str, ...]) -> Column:
    """True for URLs whose site path starts with one of ``/<segment>/``."""
    path = site_path(F.col("url"))
    test = F.lit(False)
    for seg in segments:
        test = test | path.startswith(f"/{seg}/")
    return test


# Class names at least one of which a spec page's markup must mention: its
# title or its value spans.
SPEC_MARKERS: tuple[str, ...] = (presets.TITLE[1], "dt-param-value")


def _empty_parse() -> list[Column]:
    return [F.array().cast(f.dataType).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.lit(None).cast(f.dataType).alias(f.name) for f in PARSED_FIELDS]


def latest_parsed_pages(
    pages: DataFrame, segments: tuple[str, ...] | None = None, markers: tuple[str, ...] | None = None
) -> DataFrame:
    """Parsed latest copy of every stored URL, with its site root and path.

    With ``segments``, only pages under those top-level path segments are
    parsed (for instance ``("spalanie",)`` for fuel pages); the URL filter
    runs in the scan, before any markup reaches Python. With ``markers``,
    pages whose markup mentions none of them keep their row but are not
    parsed (their answers are empty), for jobs that read only what those
    markers introduce, such as ``SPEC_MARKERS`` for spec fields.
    """
    if segments:
        pages = pages.where(under_segments(segments))
    base = ["page_id", "url", "fetched_at"]
    if markers:
        hit = F.lit(False)
        for m in markers:
            hit = hit | F.col("html").contains(m)
        parsed = parse_pages(pages.where(hit), base).unionByName(pages.where(~hit).select(*base, *_empty_parse()))
    else:
        parsed = parse_pages(pages, base)
    latest = latest_copies(parsed)
    return latest.withColumn("root", site_root(F.col("url"))).withColumn("path", site_path(F.col("url")))


def latest_link_pages(pages: DataFrame) -> DataFrame:
    """Latest copy of every stored URL with its container links only.

    A page whose markup does not mention any link-container class cannot
    hold container links, so only pages that do are sent to the parser;
    the others get an empty link list without leaving the JVM. Every stored
    URL keeps a row, so a failed lookup still means a missing page.
    """
    marker = F.lit(False)
    for cls in presets.LINK_CONTAINERS:
        marker = marker | F.col("html").contains(cls)
    base = ["page_id", "url", "fetched_at"]
    marked = parse_pages(pages.where(marker), base).select(*base, "links")
    empty = F.array().cast(PARSED_FIELDS[0].dataType)
    plain = pages.where(~marker).select(*base, empty.alias("links"))
    latest = latest_copies(marked.unionByName(plain))
    return latest.withColumn("root", site_root(F.col("url"))).withColumn("path", site_path(F.col("url")))


# --- page kinds ----------------------------------------------------------------


def _under(segment: str) -> Column:
    return F.col("path").startswith(f"/{segment}/")


def is_spec_page(parsed: DataFrame | None = None) -> Column:
    """A detail page under ``/dane-techniczne/``: one with a spec title or
    spec rows, as opposed to a listing page."""
    has_title = F.size(F.col("titles")) > 0
    has_rows = F.exists(F.col("values"), lambda v: v["key"].isin([s[0] for s in presets.SPEC_LABELS]))
    has_links = F.size(F.col("links")) > 0
    return _under(SPEC_SEGMENT) & (F.col("path") != presets.SEED_PATH) & (has_title | has_rows) & ~has_links


def is_fuel_page() -> Column:
    return _under(FUEL_SEGMENT)


def is_rating_page() -> Column:
    return _under(RATING_SEGMENT)


# --- value access ---------------------------------------------------------------


def values_of(key: str) -> Column:
    return F.filter(F.col("values"), lambda v: v["key"] == key)


def nth_value(key: str, n: int = 0) -> Column:
    """Text of the ``n``-th value (from 0) for ``key``; null when missing."""
    return F.get(values_of(key), n)["text"]


def all_values_text(key: str) -> Column:
    """Texts of all values for ``key`` joined by a space, trimmed; '' if none."""
    return F.trim(F.array_join(F.transform(values_of(key), lambda v: v["text"]), " "))


def title_text() -> Column:
    """All titles joined by a space; empty ones before the first text add none."""
    return F.ltrim(F.array_join(F.col("titles"), " "))


# --- extraction jobs over latest copies ------------------------------------------


def extract_links(parsed: DataFrame) -> DataFrame:
    """One row per anchor inside a link container: url, container, pos, href."""
    return parsed.select("url", F.posexplode("links").alias("pos", "link")).select(
        "url",
        F.col("link")["container"].alias("container"),
        F.col("pos").cast("long").alias("pos"),
        F.col("link")["href"].alias("href"),
    )


def extract_text(parsed: DataFrame) -> DataFrame:
    """Title text of every page: all ``h1.site-title`` texts joined by a space."""
    return parsed.select("url", title_text().alias("title"))


def extract_labelled_value(parsed: DataFrame) -> DataFrame:
    """First value text per spec page and spec label."""
    spec = parsed.where(is_spec_page())
    labels = [(k, lbl) for k, lbl, _, _ in presets.SPEC_LABELS]
    label_map = F.create_map(*[x for k, lbl in labels for x in (F.lit(k), F.lit(lbl))])
    firsts = F.array(*[F.struct(F.lit(k).alias("key"), nth_value(k, 0).alias("text")) for k, _ in labels])
    return (
        spec.select("url", F.explode(firsts).alias("v"))
        .where(F.col("v")["text"].isNotNull())
        .select("url", label_map[F.col("v")["key"]].alias("label"), F.col("v")["text"].alias("text"))
    )


def extract_nth_value(parsed: DataFrame) -> DataFrame:
    """Second report block of each fuel page (the LPG figures)."""
    return parsed.where(is_fuel_page()).select(
        "url", nth_value("reports", 1).alias("reports_2"), nth_value("average", 1).alias("average_2")
    )


def extract_text_containing(parsed: DataFrame) -> DataFrame:
    """First rating-count heading of each rating page."""
    return parsed.where(is_rating_page()).select("url", F.col("rating_heading").alias("heading"))
