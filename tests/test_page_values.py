"""Rows of the extraction, cleaning and report jobs over hand-written pages."""

from __future__ import annotations

import pytest

from specrank import jobs
from specrank.schema import RECORD_SCHEMA

from . import catalogue as cat

SPEC, FUEL, RATING = (f"/{s}/a/x/" for s in ("dane-techniczne", "spalanie", "oceny"))
ROWS = [*cat.STANDARD_ROWS[:2], ("Długość", "4 255 mm"), *cat.STANDARD_ROWS[3:]]
TITLES = "".join(f'<h1 class="site-title">{t}</h1>' for t in ("", "Auto &amp; dom", ""))

# What each job returns, without the site's address.
EXPECTED = {
    "extract_links": {
        ("/dane-techniczne/", "mark-list", 0, "/dane-techniczne/a/"),
        ("/dane-techniczne/", "mark-list", 1, ""),
        ("/dane-techniczne/a/", "engine-box", 0, SPEC),
    },
    "extract_text": {
        ("/dane-techniczne/", ""), ("/dane-techniczne/a/", ""), (SPEC, "Dane techniczne Auto"),
        (FUEL, ""), ("/spalanie/a/y/", ""), (RATING, ""), ("/o-nas/", "Auto & dom "),
    },
    "extract_labelled_value": {
        (SPEC, label, text)
        for label, text in {
            "Liczba drzwi": "5", "Liczba miejsc": "5", "Długość": "4 255 mm", "Szerokość": "1760 mm",
            "Wysokość": "1460 mm", "Minimalna pojemność bagażnika": "385 l",
            "Produkowany": "od 2008 do 2013 roku", "Pojemność skokowa": "1598 cm3", "Typ silnika": "benzynowy",
            "Moc silnika": "110 KM przy 6000 obr/min", "Prędkość maksymalna": "192 km/h",
            "Przyspieszenie (od 0 do 100km/h)": "10,5 s", "Minimalna masa własna pojazdu": "1205 kg",
        }.items()
    },
    "extract_nth_value": {(FUEL, "15", "9,8"), ("/spalanie/a/y/", None, None)},
    "extract_text_containing": {(RATING, "Zobacz 33 ocen tego auta")},
    "parse_typed": {
        (SPEC, "Liczba drzwi", "5", 5, None, False),
        (SPEC, "Liczba miejsc", "5", 5, None, False),
        (SPEC, "Długość", "4 255", None, None, True),
        (SPEC, "Szerokość", "1760", 1760, None, False),
        (SPEC, "Wysokość", "1460", 1460, None, False),
        (SPEC, "Minimalna pojemność bagażnika", "385", 385, None, False),
        (SPEC, "Produkowany", "2008", 2008, None, False),
        (SPEC, "Pojemność skokowa", "1598", 1598, None, False),
        (SPEC, "Moc silnika", "110", 110, None, False),
        (SPEC, "Prędkość maksymalna", "192", 192, None, False),
        (SPEC, "Przyspieszenie (od 0 do 100km/h)", "10.5", None, 10.5, False),
        (SPEC, "Minimalna masa własna pojazdu", "1205", 1205, None, False),
    },
    "strip_unit": {
        (SPEC, "Długość", "4 255"), (SPEC, "Szerokość", "1760"), (SPEC, "Wysokość", "1460"),
        (SPEC, "Minimalna pojemność bagażnika", "385"), (SPEC, "Pojemność skokowa", "1598"),
        (SPEC, "Prędkość maksymalna", "192"), (SPEC, "Minimalna masa własna pojazdu", "1205"),
    },
    "decimal_comma": {
        (SPEC, "acc", "10,5 s", "10.5 s"), (FUEL, "fuel_avg", "7,2", "7.2"), (FUEL, "lpg_fuel_avg", "9,8", "9.8"),
        ("/spalanie/a/y/", "fuel_avg", "-", "-"), (RATING, "rating", "4,5", "4.5"),
    },
    "dash_to_null": {
        (FUEL, "fuel_avg", "7,2", "7,2"), (FUEL, "lpg_fuel_avg", "9,8", "9,8"),
        ("/spalanie/a/y/", "fuel_avg", "-", None),
    },
    "token_at": {(SPEC, "hp", "110"), (RATING, "rating_count", "33")},
}


def _store(spark, folder, pages: dict[str, str]) -> str:
    cat.rows_to_pages(spark, pages).write.parquet(f"{folder}/catalog_pages.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return _store(spark, tmp_path_factory.mktemp("pages"), {
        "/dane-techniczne/": cat.page('<div class="mark-list"><a href="/dane-techniczne/a/">A</a><a>B</a></div>'),
        "/dane-techniczne/a/": cat.listing("engine-box", [SPEC]),
        SPEC: cat.spec_page("Auto", ROWS),
        FUEL: cat.fuel_page([("120", "7,2"), ("15", "9,8")]),
        "/spalanie/a/y/": cat.fuel_page([("3", "-")]),
        RATING: cat.rating_page("Zobacz 33 ocen tego auta", "4,5"),
        "/o-nas/": cat.page(TITLES),
    })


@pytest.mark.parametrize("job", EXPECTED)
def test_rows_of_hand_written_pages(spark, tables, job):
    got = [tuple(r) for r in getattr(jobs, job)(spark, tables).collect()]
    assert len(got) == len(set(got))
    assert {(r[0].removeprefix(cat.ROOT), *r[1:]) for r in got} == EXPECTED[job]


def test_pages_become_a_report_in_order(spark, tmp_path):
    """Of two cars alike, the one that burns less leads; the third has too few seats."""
    pages = {
        "/dane-techniczne/": cat.listing("mark-list", ["/dane-techniczne/a/"]),
        "/dane-techniczne/a/": cat.listing("car-selector-box-row", ["/dane-techniczne/a/m/"]),
        "/dane-techniczne/a/m/": cat.listing("engine-box", [f"/dane-techniczne/a/m/{c}/" for c in "xyz"]),
    }
    for c, used in (("x", "7,2"), ("y", "6,5"), ("z", "5,0")):
        rows = [(label, "4" if c == "z" and label == "Liczba miejsc" else text) for label, text in cat.STANDARD_ROWS]
        pages[f"/dane-techniczne/a/m/{c}/"] = cat.spec_page(f"Auto {c}", rows)
        pages[f"/spalanie/a/m/{c}/"] = cat.fuel_page([("120", used)])
        pages[f"/oceny/a/m/{c}/"] = cat.rating_page("Zobacz 33 ocen tego auta", "4,5")
    got = [tuple(r) for r in jobs.pages_to_report(spark, _store(spark, tmp_path, pages)).collect()]
    same = (2008, 2013, 1598, 10.5, 192, 110, 1205, 385, 4255)
    assert got == [
        (1, "Auto y", "8.70", *same, "6.5(120)", None, "4.5(33)", 5),
        (2, "Auto x", "6.90", *same, "7.2(120)", None, "4.5(33)", 5),
    ]


def test_cars_are_sorted_by_score_then_url(spark, tmp_path):
    car = dict(
        name="Auto", doors=5, seats=5, length=4255, width=1760, height=1460, trunk=385, year_from=2008, cc=1598,
        fuel="benzynowy", hp=110, vmax=192, acc=10.5, weight=1205, fuel_reports_count=120, rating_count=33, rating=4.5,
    )
    made = [car | {"url": u, "fuel_avg": f} for u, f in (("c", 7.2), ("a", 7.2), ("d", 6.5), ("b", 7.2))]
    rows = [tuple(r.get(f.name) for f in RECORD_SCHEMA) for r in made]
    spark.createDataFrame(rows, RECORD_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/car_records.parquet")
    got = [(r["url"], round(r["score"], 9)) for r in jobs.sort_by_score(spark, str(tmp_path)).collect()]
    assert got == [("d", 8.7), ("a", 6.9), ("b", 6.9), ("c", 6.9)]
