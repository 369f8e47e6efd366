"""HTML helper, typed fields and the cleaning functions on made-up pages."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from specrank.functions import cleaning as C
from specrank.operators import extract as X
from specrank.operators.html import LabelSpec, PageQuestions, answer, own_text, parse, text
from specrank.session import ROWS_IN_BATCH, checkpointed

from . import catalogue as cat

Q = X.QUESTIONS


def _spec_values(html: str) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for v in answer(html, Q)["values"]:
        out.setdefault(v["key"], []).append(v["text"])
    return out


def test_element_text_rules():
    root = parse("<div> a&amp;b\n  <b>c</b><sup>3</sup> <p>d</p>e&nbsp;f<br>g <!-- x --> </div>")
    div = root.element_children()[0]
    # A space goes before a block element, not after it; nbsp is kept.
    assert text(div) == "a&b c3 de\u00a0f g"
    assert own_text(div) == "a&b e\u00a0f g"


def test_script_and_comment_are_not_text():
    html = cat.page('<div class="mark-list"><a href="/x/">x</a></div>')
    assert answer(html, Q)["links"] == [{"container": "mark-list", "href": "/x/"}]


def test_truncated_page_still_parses():
    html = cat.page(cat.spec_row("Liczba drzwi", "5"), close=False)[:-40]
    assert _spec_values(html)["doors"] == ["5"]


def test_label_match_modes_and_lookalikes():
    vals = _spec_values(cat.spec_page("Car", cat.STANDARD_ROWS))
    assert vals["width"] == ["1760 mm"]
    assert vals["trunk"] == ["385 l"]
    assert vals["weight"] == ["1205 kg"]
    assert vals["cc"] == ["1598 cm3"]
    upper = _spec_values(cat.page(cat.spec_row("LICZBA DRZWI:", "3")))
    assert upper["doors"] == ["3"]
    exact_only = _spec_values(cat.page(cat.spec_row("Długość całkowita", "4000 mm")))
    assert "length" not in exact_only


def test_value_needs_edit_span_except_fuel():
    html = cat.page(cat.spec_row("Liczba drzwi", "5", edit=False) + cat.spec_row("Typ silnika", "benzynowy", edit=False))
    vals = _spec_values(html)
    assert "doors" not in vals and vals["fuel"] == ["benzynowy"]


def test_anchor_without_href_and_nested_container():
    html = cat.page('<div class="car-selector-box-row extra"><span><a>no href</a><a href="/m/">m</a></span></div>')
    assert [x["href"] for x in answer(html, Q)["links"]] == ["", "/m/"]


def test_first_h2_containing_phrase():
    html = cat.page("<h2>Inne</h2><h2>Zobacz <b>17</b> OCEN tego auta</h2><h2>Zobacz 3 ocen tego auta</h2>")
    assert answer(html, Q)["first"]["rating_heading"] == "Zobacz 17 OCEN tego auta"


def test_generic_questions():
    q = PageQuestions(containers=("box",), titled=(("h3", "t"),), labels=(LabelSpec("k", "Lbl", "exact", "badge"),), containing=())
    html = '<div class="box"><a href="a">1</a></div><h3 class="t x">T1</h3><div>Lbl</div><span><div class="badge">v</div></span>'
    got = answer(html, q)
    assert got["links"] == [{"container": "box", "href": "a"}]
    assert got["titles"]["h3.t"] == ["T1"]
    assert got["values"] == [{"key": "k", "text": "v"}]


def _fields(spark, pages: dict[str, str]):
    parsed = X.latest_parsed_pages(cat.rows_to_pages(spark, pages))
    return parsed


# Made-up malformed values: (label, text, field, lenient result).
MALFORMED = [
    ("Długość", "4 255 mm", "length", None),
    ("Długość", "mm", "length", None),
    ("Liczba drzwi", "3/5", "doors", None),
    ("Moc silnika", "b.d.", "hp", None),
    ("Szerokość", "1460&nbsp;mm", "width", None),
    ("Produkowany", "2008", "year_from", None),
]


def test_cleaning_functions(spark):
    df = spark.createDataFrame(
        [("4255 mm", "10,5 s", "-5,2", "110 KM przy 6000 obr/min", "Dane techniczne  A Dane techniczne", "/dane-techniczne/spalanie-x/")],
        "a string, b string, c string, d string, e string, p string",
    )
    r = df.select(
        C.strip_unit(F.col("a"), "mm").alias("a"),
        C.decimal_comma(F.col("b")).alias("b"),
        C.dash_to_null(F.col("c")).alias("c"),
        C.token_at(F.col("d"), 0).alias("d"),
        C.token_at(F.col("d"), 9).alias("d9"),
        C.clean_title(F.col("e")).alias("e"),
        C.sibling_urls(F.lit("https://r"), F.col("p")).alias("s"),
        C.parse_typed(F.lit("+12"), "long", "null").alias("p1"),
        C.parse_typed(F.lit("99999999999"), "long", "null").alias("p2"),
        C.parse_typed(F.lit(""), "long", "fail").alias("p3"),
    ).collect()[0]
    assert (r["a"], r["b"], r["c"], r["d"], r["d9"], r["e"]) == ("4255", "10.5 s", "5,2", "110", None, "A")
    assert r["s"]["fuel_url"] == "https://r/spalanie/spalanie-x/"
    assert r["s"]["rating_url"] == "https://r/oceny/oceny-x/"
    assert (r["p1"], r["p2"], r["p3"]) == (12, None, None)


def test_fast_parser_agrees_with_stdlib_parser(data_root):
    import duckdb

    from specrank.operators import html as H

    def with_parser(fn, h):
        original = H.parse
        H.parse = fn
        try:
            return H.answer(h, Q)
        finally:
            H.parse = original

    fast = H.parse
    path = f"{data_root}/sf0.01/catalog_pages.parquet"
    for (h,) in duckdb.sql(f"select html from read_parquet('{path}')").fetchall():
        assert with_parser(fast, h) == with_parser(H.parse_with_stdlib, h)


def test_foreign_pages_parse_alike_with_both_parsers(data_root):
    """General web pages (unclosed tags, markup inside scripts, comments,
    entities, truncation) give the same answers with both tree builders."""
    import re as _re
    from html import unescape

    import duckdb

    from specrank.operators import html as H

    questions = PageQuestions(
        containers=("ad",),
        titled=(("div", "ad"),),
        labels=(),
        containing=(("h1", "h1", ""),),
    )

    def with_parser(fn, h):
        original = H.parse
        H.parse = fn
        try:
            return H.answer(h, questions)
        finally:
            H.parse = original

    fast = H.parse
    path = f"{data_root}/sf0.01/pages.parquet"
    rows = duckdb.sql(f"select html from read_parquet('{path}')").fetchall()
    titled = 0
    for (h,) in rows:
        got = with_parser(fast, h)
        assert got == with_parser(H.parse_with_stdlib, h)
        raw = _re.search(r"<h1>(.*?)</h1>", h or "", _re.S)
        if raw and "<" not in raw.group(1):
            assert got["first"]["h1"] == _re.sub(r"[ \t\n\r\f]+", " ", unescape(raw.group(1))).strip()
            titled += 1
    assert titled > len(rows) // 2


def test_parsing_holds_few_pages_at_once():
    html = cat.spec_page("Car", [("Liczba drzwi", "5")] * 4)

    def peak(pages: int) -> int:
        batch = pa.RecordBatch.from_pydict({"page_id": list(range(pages)), "html": [html] * pages})
        tracemalloc.start()
        try:
            parsed = X._parse_batches(["page_id"], X.QUESTIONS)(iter([batch]))
            assert [i for b in parsed for i in b.column("page_id").to_pylist()] == list(range(pages))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(2000) < 2 * peak(400)


def test_checkpointing_sends_python_few_pages_at_once(spark):
    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([b.num_rows], pa.int64())})

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    got = [r["n"] for r in checkpointed(spark.range(5000).coalesce(1).mapInArrow(sizes, "n long")).collect()]
    assert sum(got) == 5000 and max(got) <= ROWS_IN_BATCH
    assert spark.conf.get(setting) == before
