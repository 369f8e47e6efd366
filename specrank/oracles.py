"""DuckDB reference SQL for queries whose result plain SQL can state.

Each statement is built from ``.sql`` files kept beside the code of its
query: shared pieces (the shortlist, the scored shortlist, its numbering)
become ``WITH`` clauses in front of the query's own final ``SELECT``. The
statements read the catalogue tables as views named after them; the test
suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_OPS = "specrank.operators"
_PLANS = "specrank.plans"
_SOURCES = "specrank.sources"

# Shared pieces, in dependency order: name -> package holding <name>.sql.
PIECES: dict[str, str] = {
    "shortlisted": _OPS,
    "scored": _OPS,
    "numbered": _OPS,
    "scanned_lines": _SOURCES,
}

# Query -> (package of its final SELECT, shared pieces it needs).
ORACLE_FILES: dict[str, tuple[str, tuple[str, ...]]] = {
    "ranked_shortlist": (_PLANS, ("shortlisted", "scored", "numbered")),
    "report": (_PLANS, ("shortlisted", "scored", "numbered")),
    "full_ranking": (_PLANS, ("shortlisted", "scored", "numbered")),
    "ranked_shortlist_per_site": (_PLANS, ("shortlisted",)),
    "value_with_count": (_PLANS, ()),
    "shortlist": (_OPS, ("shortlisted",)),
    "filter_exclude_names": (_OPS, ()),
    "filter_equals": (_OPS, ()),
    "filter_range": (_OPS, ()),
    "filter_not_null": (_OPS, ()),
    "criterion_scores": (_OPS, ("shortlisted", "scored")),
    "weighted_score": (_OPS, ("shortlisted", "scored")),
    "format_score": (_OPS, ("shortlisted", "scored")),
    "rank_rows": (_OPS, ("shortlisted", "scored", "numbered")),
    "shortlist_rejections": (_OPS, ()),
    "parquet_scan": (_SOURCES, ()),
    "latest_pages": (_SOURCES, ()),
    "jsonl_scan": (_SOURCES, ("scanned_lines",)),
    "crawl_run_health": (_OPS, ("scanned_lines",)),
    "upsert_crawl_records": (_OPS, ("scanned_lines",)),
}

# Queries whose final SELECT is another query's file.
_SAME_AS = {"report": "ranked_shortlist"}


def _read(package: str, name: str) -> str:
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return text.strip().rstrip(";")


def _without_leading_comments(sql: str) -> str:
    lines = sql.splitlines()
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines)


def oracle_sql(name: str) -> str:
    package, pieces = ORACLE_FILES[name]
    body = _read(package, _SAME_AS.get(name, name))
    if not pieces:
        return body
    ctes = ",\n".join(f"{p} AS (\n{_read(PIECES[p], p)}\n)" for p in pieces)
    stripped = _without_leading_comments(body)
    if stripped.upper().startswith("WITH"):
        return f"WITH {ctes},\n{stripped[4:]}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    return {name: oracle_sql(name) for name in ORACLE_FILES}
