"""Misspelled names, unusual layouts and varied shortlists."""

from __future__ import annotations

import random

from specrank.operators.find_cars import find_cars
from specrank.operators.layout import layout_changes
from specrank.operators.unbeaten import LESS_IS_BETTER, MORE_IS_BETTER
from specrank.plans.report import full_ranking
from specrank.plans.varied import varied_shortlist
from specrank.sources.tables import car_records

from .catalogue import PAGE_SCHEMA, ROOT, listing, page, spec_page


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_find_cars_equals_brute_force(spark):
    rnd = random.Random(11)
    names = sorted({"".join(rnd.choices("ab c", k=rnd.randint(1, 7))).strip() for _ in range(120)} - {""})
    names = [" ".join(n.split()) for n in names]
    searches = ["".join(rnd.choices("abcd", k=rnd.randint(1, 8))) for _ in range(60)] + ["zzzzzz"]
    cars = spark.createDataFrame([(f"u{i % 50}", n) for i, n in enumerate(names * 2)] + [("v", ""), ("v", None)], "url string, name string")
    expected = set()
    for s in set(searches):
        edits = {n: _edits(s, n) for n in names}
        expected |= {(s, n, e) for n, e in edits.items() if e == min(edits.values()) and e <= 2}
    got = find_cars(spark.createDataFrame([(s,) for s in [*searches, searches[0], "", None]], "search string"), cars).collect()
    assert {tuple(r)[:3] for r in got} == expected and len(got) == len(expected)


def test_long_names_are_found(spark):
    rnd = random.Random(13)
    names = ["".join(rnd.choices("abcdefgh", k=3000)) for _ in range(20)]
    cars = spark.createDataFrame([(n[:9], n) for n in names], "url string, name string")
    # One character left out and one replaced.
    searches = {n[:k] + n[k + 1 : -k] + "x" + n[len(n) - k + 1 :]: n for k, n in enumerate(names, 700)}
    got = find_cars(spark.createDataFrame([(s,) for s in searches], "search string"), cars).collect()
    assert sorted(map(tuple, got)) == sorted((s, n, 2, 1) for s, n in searches.items())


def test_names_are_compared_in_plain_form(spark):
    cars = spark.createDataFrame([("u", "Żubr  Łoś 1.6"), ("w", "zubr los 1.6"), ("w", "ZUBR LOS 1.6")], "url string, name string")
    got = find_cars(spark.createDataFrame([(" zubr ŁOS 1.8",)], "search string"), cars).collect()
    assert [tuple(r) for r in got] == [(" zubr ŁOS 1.8", "zubr los 1.6", 1, 2)]


def test_redesigned_pages_are_found(spark):
    rnd = random.Random(12)
    rows, expected = [], set()
    for i in range(300):
        if i == 0:
            path, html = "dane-techniczne", listing("mark-list", ["/a/"])
        elif i % 5 == 0:
            path, html = "dane-techniczne", listing("engine-box", ["/a/"] * rnd.randint(0, 9))
        elif i % 2:
            path, html = "dane-techniczne", spec_page(f"Car {i}", [("Liczba drzwi", "5")] * rnd.randint(0, 5))
        else:
            path, html = "oceny", page(f"<h2>Zobacz {i} ocen tego auta</h2>" + "<script>" + "<b class='x'>" * i + "</script>")
        if i % 40 == 7:
            # Pages made up as if the site had been rebuilt.
            html = html.replace("<div", "<section").replace("</div", "</section")
            expected.add(i)
        elif i % 11 == 1:
            html = html[: len(html) * 2 // 3]
        rows.append((i, f"{ROOT}/{path}/{i}/", None, 1, html))
    got = layout_changes(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()
    assert {r["page_id"] for r in got} == expected and len(got) == len(expected)


def test_varied_shortlist_equals_local_choice(spark, sf01):
    cars = car_records(spark, sf01)
    columns = [*LESS_IS_BETTER, *MORE_IS_BETTER]
    values = {r["url"]: [float(r[c]) for c in columns] for r in cars.dropna(subset=columns).collect()}
    ranked = sorted((r["no"], r["url"]) for r in full_ranking(cars).collect())
    # Repeated rows count in the places, though they are never both chosen.
    table = [values[u] for _, u in ranked]
    places = {u: [sum(row[k] < values[u][k] for row in table) for k in range(7)] for _, u in ranked}
    chosen = []
    for no, u in ranked:
        if all(sum(abs(a - b) for a, b in zip(places[u], places[v], strict=True)) >= 0.25 * 7 * len(ranked) for _, v in chosen):
            chosen.append((no, u))
    got = varied_shortlist(cars).orderBy("pick").collect()
    assert [(r["pick"], r["no"], r["url"]) for r in got] == [(k, *c) for k, c in enumerate(chosen[:10], 1)]
