"""Pages built unlike the others of their site, such as after a redesign.

A page's build is the set of its elements by tag and class. What is usual is
learned from the site itself: how many of its pages under the same part of the
catalogue have each kind of element. Texts, values, scripts, the number of rows and
a cut-off end leave that set nearly as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specrank.functions.cleaning import site_path, site_root
from specrank.session import stored

# Kinds of element on fewer of the pages are unusual there, on more they are usual.
RARE, USUAL = 0.1, 0.8

_NOT_MARKUP = r"(?s)<script\b.*?(</script\s*>|$)|<!--.*?(-->|$)"
_ELEMENT = r"""(?i)<([a-z][a-z0-9]*)(?:\s[^<>]*?\bclass\s*=\s*["']?([^"'<>]*))?[^<>]*>"""


def build(html: Column) -> Column:
    """The distinct elements of a page as ``tag.class`` texts."""
    markup = F.regexp_replace(html, _NOT_MARKUP, " ")
    tags = F.regexp_extract_all(markup, F.lit(_ELEMENT), F.lit(1))
    classes = F.regexp_extract_all(markup, F.lit(_ELEMENT), F.lit(2))
    return F.array_distinct(F.zip_with(tags, classes, lambda t, c: F.concat_ws(".", F.lower(t), F.trim(c))))


def layout_changes(pages: DataFrame, rare: float = RARE, usual: float = USUAL) -> DataFrame:
    """``page_id`` and ``url`` of the stored copies that are built unlike their peers.

    A page's peers are the site's pages under the same first path segment. A page is
    unlike them if it has an element that is unusual there and also lacks a usual
    one: a cut-off page only lacks some, and a page of a rarer kind only has more.
    Kinds of element are counted per site and segment; only these small counts are
    joined back, so markup is never moved.
    """
    group = ["site", "segment"]
    parts = stored(
        pages.select(
            "page_id", "url", site_root(F.col("url")).alias("site"),
            F.split(site_path(F.col("url")), "/")[1].alias("segment"), build(F.col("html")).alias("elements"),
        ),
        "page-builds",
    )
    each = parts.select("page_id", "url", *group, F.explode("elements").alias("element"))
    share = F.col("n") / F.col("pages")
    kinds = (
        each.groupBy(*group, "element").agg(F.count("*").alias("n"))
        .join(parts.groupBy(*group).agg(F.count("*").alias("pages")), group)
        .where((share < rare) | (share >= usual))
        .select(*group, "element", (share < rare).alias("rare"))
    )
    kinds = stored(kinds, "telling-elements")
    expected = kinds.groupBy(*group).agg(F.count_if(~F.col("rare")).alias("expected"))
    found = each.join(kinds, [*group, "element"]).groupBy("page_id", "url", *group).agg(
        F.count_if("rare").alias("unusual"), F.count_if(~F.col("rare")).alias("usual")
    )
    return (
        found.where("unusual > 0").join(expected, group)
        .where(F.col("usual") < F.col("expected")).select("page_id", "url")
    )
