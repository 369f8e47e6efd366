"""Inferred JSON schema, refreshed car table and drift of the shortlist."""

from __future__ import annotations

from specrank import jobs
from specrank.operators.upsert import refreshed_records, upsert_records
from specrank.plans.report import ranked_shortlist
from specrank.schema import RECORD_COLUMNS, RECORD_SCHEMA
from specrank.sources import tables
from specrank.sources.json_schema import infer_json_schema, write_with_schema
from specrank.sources.versioned import read_current
from tests.compare import spark_rows

# Lines made up for the test; the last four are deliberately corrupt.
LINES = [
    '{"a": 1, "b": 1, "c": true, "d": [1], "e": {"x": 1}, "f": null, "A": "t"}',
    '{"a": null, "b": 2.5, "c": "no", "d": [], "e": {}, "g": 99999999999999999999}',
    '{"a": -7, "b": 1e3, "f": null}',
    "{}",
    '{"a": 1}{"a": 2}',
    '{"a": 1',
    "[1]",
    None,
]


def test_inferred_schema_and_table(spark, tmp_path):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    fields = infer_json_schema(lines)
    assert set(spark_rows(fields)) == {
        ("a", "bigint", 3, 1), ("b", "double", 3, 0), ("c", "string", 2, 0), ("d", "array", 2, 0),
        ("e", "object", 2, 0), ("f", "string", 2, 2), ("g", "double", 1, 0), ("A", "string", 1, 0),
        ("_corrupt_record", "string", 4, 0),
    }
    write_with_schema(lines, fields, str(tmp_path / "t"))
    table = read_current(spark, str(tmp_path / "t"))
    assert dict(table.dtypes) == {
        "A": "string", "a_2": "bigint", "b": "double", "c": "string", "d": "string", "e": "string", "f": "string", "g": "double"
    }
    assert sorted(r["a_2"] for r in table.where("a_2 is not null").collect()) == [-7, 1]
    assert table.count() == 4


def test_status_of_refreshed_records(spark):
    def cars(*rows):
        return spark.createDataFrame([(u, n, *[None] * 20) for u, n in rows], RECORD_SCHEMA)

    a, b = "https://a.example", "https://b.example"
    older = cars((f"{a}/dane-techniczne/x/1/", "old"), (f"{a}/dane-techniczne/x/2/", "o"), (f"{a}/dane-techniczne/y/3/", "o"), (f"{b}/dane-techniczne/x/1/", "o"))
    crawled = cars((f"{a}/dane-techniczne/x/1/", None), (f"{a}/dane-techniczne/x/1/", None))
    missing = spark.createDataFrame([(f"{a}/dane-techniczne/y/", "listing"), (f"{a}/dane-techniczne/x/2/", "fuel")], "missing_url string, kind string")
    urls = spark.createDataFrame([(f"{a}/dane-techniczne/",), (f"{b}/dane-techniczne/x/",)], "url string")
    got = refreshed_records(older, crawled, missing, urls).select("url", "name", "status")
    assert set(spark_rows(got)) == {
        (f"{a}/dane-techniczne/x/1/", None, "listed"),
        (f"{a}/dane-techniczne/x/2/", "o", "gone"),
        (f"{a}/dane-techniczne/y/3/", "o", "unknown"),
        (f"{b}/dane-techniczne/x/1/", "o", "unknown"),
    }


def test_drift_equals_reports_ranked_one_by_one(spark, sf01):
    cars, runs = tables.car_records(spark, sf01), tables.crawl_runs(spark, sf01)
    lines = jobs.jsonl_scan(spark, sf01).where("not corrupt")
    ordered = [r["crawl_id"] for r in runs.orderBy("started_at", "crawl_id").collect()]
    wrote = {r["crawl_id"] for r in lines.select("crawl_id").distinct().collect()}
    crawled = jobs.assemble_records(spark, sf01).dropDuplicates(["url"])

    def report(merged):
        names = {r["url"]: r["name"] for r in merged.select("url", "name").collect()}
        return {r["url"]: (r["no"], names[r["url"]]) for r in ranked_shortlist(merged, extra=["url"]).collect()}

    expected = set()
    before = report(upsert_records(cars, lines.limit(0), runs).select(*RECORD_COLUMNS))
    for i, run in enumerate(ordered):
        merged = upsert_records(cars, lines.where(lines.crawl_id.isin(ordered[: i + 1])), runs).select(*RECORD_COLUMNS)
        if run == ordered[-1] and run not in wrote:
            merged = merged.join(crawled.select("url"), "url", "left_anti").select(*RECORD_COLUMNS).unionByName(crawled)
        after = report(merged)
        expected |= {(run, u, "left", before[u][1], before[u][0], None) for u in before.keys() - after.keys()}
        expected |= {(run, u, "entered", after[u][1], None, after[u][0]) for u in after.keys() - before.keys()}
        before = after
    got = spark_rows(jobs.shortlist_drift(spark, sf01))
    assert set(got) == expected and len(got) == len(expected) > 0
