"""The catalogue walk and its diagnostics on a small made-up catalogue."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from specrank.operators import extract as X
from specrank.operators import links as L
from specrank.sources.pages import latest_pages, page_lookup

from . import catalogue as cat

D = "/dane-techniczne"

# Made-up catalogue: brand b2 has no models, b3 is not stored; model m1 has
# no generations or versions; m2 lists generations and also an engine box
# the walk never reaches; g2 lists no versions; v1 links e1 twice; vx is
# linked but not stored; e2 has no fuel page; b9/old is an orphan.
PAGES = {
    f"{D}/": cat.listing("mark-list", [f"{D}/b1/", f"{D}/b2/", f"{D}/b3/"]),
    f"{D}/b1/": cat.listing("car-selector-box-row", [f"{D}/b1/m1/", f"{D}/b1/m2/"]),
    f"{D}/b2/": cat.page(""),
    f"{D}/b1/m1/": cat.listing("engine-box", [f"{D}/b1/m1/e4/"]),
    f"{D}/b1/m2/": cat.page(
        f'<div class="car-selector-box-row"><a href="{D}/b1/m2/g1/">g1</a></div>'
        f'<div class="car-selector-box-row"><a href="{D}/b1/m2/g2/">g2</a></div>'
        f'<div class="engine-box"><a href="{D}/b1/m2/ex/">ex</a></div>'
    ),
    f"{D}/b1/m2/g1/": cat.listing("car-selector-box-row", [f"{D}/b1/m2/g1/v1/", f"{D}/b1/m2/g1/vx/"]),
    f"{D}/b1/m2/g2/": cat.listing("engine-box", [f"{D}/b1/m2/g2/e3/"]),
    f"{D}/b1/m2/g1/v1/": cat.listing("engine-box", [f"{D}/b1/m2/g1/v1/e1/", f"{D}/b1/m2/g1/v1/e2/", f"{D}/b1/m2/g1/v1/e1/"]),
    f"{D}/b9/old/": cat.spec_page("Old", [("Liczba drzwi", "3")]),
}
ENGINES = ["/b1/m1/e4/", "/b1/m2/g2/e3/", "/b1/m2/g1/v1/e1/", "/b1/m2/g1/v1/e2/", "/b1/m2/ex/"]
for i, e in enumerate(ENGINES):
    PAGES[f"{D}{e}"] = cat.spec_page(f"Car {i}", cat.STANDARD_ROWS)
    if e != "/b1/m2/g1/v1/e2/":
        PAGES[f"/spalanie{e}"] = cat.fuel_page([(str(10 + i), "6,5")])
    PAGES[f"/oceny{e}"] = cat.rating_page(f"Zobacz {5 + i} ocen tego auta", "4,5")


@pytest.fixture(scope="module")
def pages(spark):
    df = cat.rows_to_pages(spark, PAGES)
    extra = spark.createDataFrame(
        [(999, cat.ROOT + f"{D}/b9/old/", dt.datetime(2026, 1, 1), 1, PAGES[f"{D}/b9/old/"])], cat.PAGE_SCHEMA
    )
    return df.unionByName(extra)


@pytest.fixture(scope="module")
def links(pages):
    return L.materialize(L.link_table(X.latest_link_pages(pages)))


def _bag(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_walk_bag(links):
    walk = L.occurrences(L.catalog_walk(links))
    got = _bag(walk, "path")
    assert got == Counter({(f"{D}/b1/m1/e4/",): 1, (f"{D}/b1/m2/g2/e3/",): 1, (f"{D}/b1/m2/g1/v1/e1/",): 2, (f"{D}/b1/m2/g1/v1/e2/",): 1})


def test_steps(links):
    steps = L.walk_steps(links)
    assert _bag(L.occurrences(steps["models"]), "parent", "pos", "path") == Counter(
        {(f"{D}/b1/", 0, f"{D}/b1/m1/"): 1, (f"{D}/b1/", 1, f"{D}/b1/m2/"): 1}
    )
    gens = _bag(L.occurrences(steps["generations"]), "parent", "path")
    assert gens == Counter({(f"{D}/b1/m1/", f"{D}/b1/m1/"): 1, (f"{D}/b1/m2/", f"{D}/b1/m2/g1/"): 1, (f"{D}/b1/m2/", f"{D}/b1/m2/g2/"): 1})
    vers = _bag(L.occurrences(steps["versions"]), "path")
    assert vers == Counter({(f"{D}/b1/m1/",): 1, (f"{D}/b1/m2/g1/v1/",): 1, (f"{D}/b1/m2/g1/vx/",): 1, (f"{D}/b1/m2/g2/",): 1})


def test_diagnostics(spark, links, pages):
    dups = {(r["url"], r["occurrences"]) for r in L.duplicate_engine_links(links).collect()}
    assert dups == {(cat.ROOT + f"{D}/b1/m2/g1/v1/e1/", 2)}
    skipped = {(r["page_url"], r["pos"], r["href"]) for r in L.skipped_engine_links(links).collect()}
    assert skipped == {(cat.ROOT + f"{D}/b1/m2/", 0, f"{D}/b1/m2/ex/")}
    leaf = {(r["url"], r["level"], r["occurrences"]) for r in L.leaf_fallback_paths(links).collect()}
    assert leaf == {
        (cat.ROOT + f"{D}/b1/m1/", "generation", 1),
        (cat.ROOT + f"{D}/b1/m1/", "version", 1),
        (cat.ROOT + f"{D}/b1/m2/g2/", "version", 1),
    }
    missing = {(r["missing_url"], r["kind"], r["needed_by"]) for r in L.missing_linked_pages(links, pages.select("url")).collect()}
    assert missing == {
        (cat.ROOT + f"{D}/b3/", "listing", 1),
        (cat.ROOT + f"{D}/b1/m2/g1/vx/", "listing", 1),
        (cat.ROOT + "/spalanie/b1/m2/g1/v1/e2/", "fuel", 1),
    }


def test_strict_walk_fails_on_missing_page(links):
    with pytest.raises(Exception):
        L.catalog_walk(links, on_error="fail").collect()


def test_page_depth_and_unreachable(spark, pages):
    parsed = X.latest_parsed_pages(pages)
    depth = {r["url"][len(cat.ROOT):]: r["depth"] for r in L.page_depth(spark, parsed).collect()}
    assert depth[f"{D}/"] == 0 and depth[f"{D}/b1/"] == 1 and depth[f"{D}/b1/m2/ex/"] == 3
    assert depth["/spalanie/b1/m2/ex/"] == 4 and depth[f"{D}/b1/m2/g1/v1/e1/"] == 5
    assert f"{D}/b9/old/" not in depth and f"{D}/b3/" not in depth
    stored = {r["url"][len(cat.ROOT):] for r in pages.select("url").distinct().collect()}
    assert set(depth) == stored - {f"{D}/b9/old/"}


def test_latest_pages_and_lookup(spark, pages):
    latest = latest_pages(pages)
    assert latest.count() == pages.select("url").distinct().count()
    old = latest.where(F.col("url").endswith("/b9/old/")).collect()[0]
    assert old["page_id"] == 999 or old["fetched_at"] > dt.datetime(2026, 1, 1)
    looked = {r["url"][len(cat.ROOT):]: r["found"] for r in page_lookup(pages).collect()}
    assert looked[f"{D}/b3/"] is False and looked[f"{D}/b1/"] is True
    assert looked[f"{D}/b1/m2/ex/"] is True
    with pytest.raises(Exception):
        page_lookup(pages, on_error="fail").collect()


def test_crawl_coverage(links, pages):
    from specrank.operators.coverage import crawl_coverage

    rows = crawl_coverage(links, pages.select("url")).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r == {
        "root": cat.ROOT,
        "stored_urls": len(PAGES),
        "engine_links": 5,
        "engines": 4,
        "with_spec": 4,
        "with_fuel": 3,
        "with_rating": 4,
        "complete": 3,
        "missing_listings": 2,
    }
