"""Made-up catalogue pages for tests: listing, spec, fuel and rating markup.

All names, numbers and markup here are invented for the tests; they follow
the page layout the extractors read.
"""

from __future__ import annotations

import datetime as dt

ROOT = "https://kat.example"

PAGE_SCHEMA = "page_id long, url string, fetched_at timestamp, crawl_id long, html string"


def page(body: str, title: str = "t", close: bool = True) -> str:
    html = (
        f'<!DOCTYPE html><html lang="pl"><head><meta charset="utf-8"><title>{title}</title>'
        '<script>if(a<b){x="</p>"}</script></head><body>'
        '<nav class="top"><a href="/">Start</a> <a href="/dane-techniczne/">Dane</a></nav>'
        f"<!-- comment --><main>{body}</main>"
        '<div class="promo"><p>Sprawdź <b>nowe</div><footer><p>stopka &copy;</p></footer>'
    )
    return html + ("</body></html>" if close else "")


def listing(container: str, hrefs: list[str]) -> str:
    if container == "mark-list":
        return page('<div class="mark-list">' + " ".join(f'<a href="{h}">x</a>' for h in hrefs) + "</div>")
    return page("".join(f'<div class="{container}"><a href="{h}">x</a></div>' for h in hrefs))


def spec_row(label: str, text: str, edit: bool = True) -> str:
    edit_span = '<span class="dt-param-edit"></span>' if edit else ""
    return f'<div class="dt-row"><div>{label}</div><div>{edit_span}<span class="dt-param-value">{text}</span></div></div>'


def spec_page(name: str | None, rows: list[tuple[str, str]], fuel: list[str] = ("benzynowy",)) -> str:
    title = f'<h1 class="site-title">Dane techniczne {name}</h1>' if name is not None else ""
    body = "".join(spec_row(lbl, txt) for lbl, txt in rows)
    body += "".join(spec_row("Typ silnika", f, edit=False) for f in fuel)
    return page(title + f'<div class="dt-table">{body}</div>')


def report_row(label: str, text: str) -> str:
    return f'<div class="sateh-row"><div>{label}</div><div class="sateh-right"><div class="satehr-small">{text}</div></div></div>'


def fuel_page(blocks: list[tuple[str, str]]) -> str:
    body = "".join(report_row("Liczba raportów:", n) + report_row("Średnia z powyższych", a) for n, a in blocks)
    return page(f'<div class="sateh-block">{body}</div>')


def rating_page(heading: str | None, badge: str | None) -> str:
    h = f"<h2>{heading}</h2>" if heading is not None else ""
    b = f'<span><div class="badge">{badge}</div></span>' if badge is not None else "<span></span>"
    return page(f'{h}<div class="rt"><div>Średnia ocena</div>{b}</div>')


def rows_to_pages(spark, pages: dict[str, str], start: dt.datetime | None = None):
    """A catalog_pages-like DataFrame: one stored copy per URL path."""
    start = start or dt.datetime(2026, 10, 1)
    data = [
        (i + 1, ROOT + path, start + dt.timedelta(minutes=i), 4, html)
        for i, (path, html) in enumerate(pages.items())
    ]
    return spark.createDataFrame(data, PAGE_SCHEMA)


STANDARD_ROWS = [
    ("Liczba drzwi", "5"),
    ("Liczba miejsc", "5"),
    ("Długość", "4255 mm"),
    ("Szerokość", "1760 mm"),
    ("Szerokość z lusterkami", "1990 mm"),
    ("Wysokość", "1460 mm"),
    ("Minimalna pojemność bagażnika", "385 l"),
    ("Maksymalna pojemność bagażnika", "1200 l"),
    ("Produkowany", "od 2008 do 2013 roku"),
    ("Pojemność skokowa", "1598 cm<sup>3</sup>"),
    ("Moc silnika", "110 KM przy 6000 obr/min"),
    ("Prędkość maksymalna", "192 km/h"),
    ("Przyspieszenie (od 0 do 100km/h)", "10,5 s"),
    ("Minimalna masa własna pojazdu:", "1205 kg"),
]
