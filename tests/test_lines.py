"""JSON Lines round trips, corrupt-line detection, crawl-run merge and streams."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from specrank.operators import upsert as U
from specrank.schema import RECORD_COLUMNS, RECORD_SCHEMA, json_key
from specrank.sources import jsonl as J
from specrank.sources import tables
from specrank.sources.versioned import current_location, current_version, read_current, write_version
from specrank.streaming import lines as SL
from specrank.streaming.common import table_stream

from .compare import same_bag, spark_rows


def _record(url: str, **values) -> tuple:
    base = {c: None for c in RECORD_COLUMNS}
    base.update(url=url, name="", fuel="")
    base.update(values)
    return tuple(base[c] for c in RECORD_COLUMNS)


def _json(url: str, **values) -> str:
    rec = dict(zip(RECORD_COLUMNS, _record(url, **values)))
    return json.dumps({json_key(k): v for k, v in rec.items()}, ensure_ascii=False)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="specrank-test-")


def test_jsonl_round_trip_keeps_nulls_and_polish_text(spark):
    rows = [
        _record("u1", name="Żubrowa Łoś ść", doors=5, acc=10.5, rating=None),
        _record("u2", name="", fuel="benzynowy", year_from=2008, fuel_avg=7.0),
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    folder = os.path.join(_scratch(), "records.jsonl")
    out = J.replace_jsonl(df, folder)
    lines = [r["line"] for r in J.read_jsonl_text(spark, out).collect()]
    for line in lines:
        obj = json.loads(line)
        assert list(obj) == [json_key(c) for c in RECORD_COLUMNS]
        assert "rating" in obj and obj["rating"] is None
    back = J.read_jsonl_records(spark, out)
    assert same_bag(spark_rows(back), spark_rows(df))
    newer = J.replace_jsonl(df.limit(1), folder)
    assert J.read_jsonl_text(spark, current_location(spark, folder)).count() == 1
    assert newer == current_location(spark, folder)
    # The earlier output is replaced for readers, not deleted.
    assert J.read_jsonl_text(spark, out).count() == 2


# Made-up raw lines: (text, corrupt).
LINES = [
    (_json("a", doors=5, acc=10), False),
    (_json("b")[:-7], True),
    (_json("c")[:40] + _json("d"), True),
    ('{"url":"e","doors":5.5}', True),
    ('{"url":"f","doors":"5"}', True),
    ('{"url":7}', True),
    ('{"url":"g","acc":"NaN"}', True),
    ('{"url":"h"} tail', True),
    ("", True),
    ('{"url":"i","unknown":{"x":1},"name":"a \\"url\\": 5"}', False),
    ('{"url":"a","doors":5}{"url":"b","doors":4}', True),
    ('{"url":"a"},{"url":"b"}', True),
    ('{"url":"a","doors":5} x }', True),
    ('{"url":"a"}] {}', True),
    ('{"url":"a"},"end of this line"', True),
    ('{"url":"a"},{"end":5}', True),
    ('{"url":"a","url":"b"}', False),
    ('{"url":"a","url":5}', True),
    ('{"url":"a","extra":{"name":5}}', False),
    ('{"url":"a"}\r', False),
    ('[{"url":"a"}]', True),
    ("7", True),
    ("null", True),
]


def test_corrupt_lines(spark):
    df = spark.createDataFrame([(i + 1, 2, i + 1, t) for i, (t, _) in enumerate(LINES)], "line_id long, crawl_id long, line_no long, line string")
    got = {r["line_id"]: r for r in J.jsonl_scan(df).collect()}
    for i, (_, corrupt) in enumerate(LINES):
        r = got[i + 1]
        assert r["corrupt"] is corrupt, LINES[i][0]
        if corrupt:
            assert all(r[c] is None for c in RECORD_COLUMNS)
    assert got[1]["acc"] == 10.0 and got[1]["doors"] == 5
    assert got[10]["name"] == 'a "url": 5'
    repeated = next(i + 1 for i, (text, _) in enumerate(LINES) if text == '{"url":"a","url":"b"}')
    assert got[repeated]["url"] == "b"


def test_json_to_parquet_quarantines_and_refuses_existing_target(spark):
    df = spark.createDataFrame([(i + 1, 2, i + 1, t) for i, (t, _) in enumerate(LINES)], "line_id long, crawl_id long, line_no long, line string")
    out = _scratch()
    scanned = J.parse_record_lines(df)
    written = J.json_to_parquet(scanned, f"{out}/t", f"{out}/q")
    assert spark.read.parquet(written).count() == sum(not corrupt for _, corrupt in LINES)
    assert read_current(spark, f"{out}/q").count() == sum(corrupt for _, corrupt in LINES)
    with pytest.raises(FileExistsError):
        J.json_to_parquet(scanned, f"{out}/t", f"{out}/q")
    again = J.json_to_parquet(scanned.where(F.col("line_id") == 1), f"{out}/t", f"{out}/q", overwrite=True)
    assert again == current_location(spark, f"{out}/t") and read_current(spark, f"{out}/t").count() == 1


RUNS = [
    (1, "https://kat.example", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), "finished"),
    (2, "https://kat.example", dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 2), "finished"),
    (3, "https://kat.example", dt.datetime(2026, 7, 1), None, "stopped"),
]
RUN_SCHEMA = "crawl_id long, root string, started_at timestamp, ended_at timestamp, outcome string"


def _sources(spark):
    u = "https://kat.example/dane-techniczne/"
    cars = spark.createDataFrame(
        [_record(u + "a", hp=90), _record(u + "a", hp=90), _record(u + "b", hp=100), _record(u + "z", hp=50)], RECORD_SCHEMA
    )
    # Made-up records and lines. Run 3 started last; its lines beat run 2
    # even when stored first.
    lines = [
        (1, 3, 1, _json(u + "a", hp=130)),
        (2, 2, 2, _json(u + "a", hp=120)),
        (3, 2, 1, _json(u + "b", hp=None)),
        (4, 2, 3, _json(u + "b", hp=111)),
        (5, 2, 4, _json(u + "c", hp=70)[:-3]),
        (6, 3, 2, _json(u + "d", hp=75)),
    ]
    lines_df = spark.createDataFrame(lines, "line_id long, crawl_id long, line_no long, line string")
    return cars, lines_df, spark.createDataFrame(RUNS, RUN_SCHEMA)


def _expected_upsert():
    u = "https://kat.example/dane-techniczne/"
    return {u + "a": (130, 3), u + "b": (111, 2), u + "d": (75, 3), u + "z": (50, None)}


def test_upsert_newer_runs_replace_whole_records(spark):
    cars, lines, runs = _sources(spark)
    good = J.well_formed(J.parse_record_lines(lines))
    got = {r["url"]: (r["hp"], r["source_crawl_id"]) for r in U.upsert_records(cars, good, runs).collect()}
    assert got == _expected_upsert()


def test_versioned_table(spark):
    cars, lines, runs = _sources(spark)
    table = os.path.join(_scratch(), "cars")
    assert current_version(spark, table) is None
    write_version(cars, table)
    write_version(cars.limit(1), table)
    assert current_version(spark, table) == 2 and read_current(spark, table).count() == 1


def test_run_health(spark):
    _, lines, runs = _sources(spark)
    got = {r["crawl_id"]: tuple(r)[1:] for r in U.run_health(runs, J.parse_record_lines(lines)).collect()}
    assert got[1] == ("finished", 0, 0, 0, 0, True)
    assert got[2] == ("finished", 4, 1, 2, 1, True)
    assert got[3] == ("stopped", 2, 0, 2, 0, True)


def test_record_changes(spark):
    cars, lines, runs = _sources(spark)
    good = J.well_formed(J.parse_record_lines(lines))
    got = {(r["older_crawl_id"], r["newer_crawl_id"], r["url"].rsplit("/", 1)[-1], r["change"]) for r in U.record_changes(cars, good, runs).collect()}
    # Run 1 wrote no lines and run 3 stopped, so run 2 follows the typed table.
    assert got == {(None, 2, "a", "changed"), (None, 2, "b", "changed"), (None, 2, "z", "removed")}


def test_resume_targets(spark):
    _, lines, runs = _sources(spark)
    good = J.well_formed(J.parse_record_lines(lines))
    walk = spark.createDataFrame(
        [("https://kat.example", "/dane-techniczne/a"), ("https://kat.example", "/dane-techniczne/d"), ("https://kat.example", "/dane-techniczne/e")],
        "root string, path string",
    )
    got = {(r["crawl_id"], r["url"]) for r in U.resume_targets(runs, good, walk).collect()}
    assert got == {(3, "https://kat.example/dane-techniczne/e")}


def _write_split(spark, lines, folder: str, parts: int) -> None:
    """Store the lines as several Parquet files, one per arrival batch."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    rows = sorted((r.asDict() for r in lines.collect()), key=lambda r: r["line_id"])
    schema = pa.schema([("line_id", pa.int64()), ("crawl_id", pa.int64()), ("line_no", pa.int64()), ("line", pa.string())])
    size = max(1, -(-len(rows) // parts))
    for i in range(0, len(rows), size):
        pq.write_table(pa.Table.from_pylist(rows[i : i + size], schema=schema), f"{folder}/part-{i:05d}.parquet")


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_upsert_equals_batch_in_any_split(spark, parts):
    cars, lines, runs = _sources(spark)
    work = _scratch()
    src = f"{work}/lines"
    os.makedirs(src)
    _write_split(spark, lines, src, parts)
    stream = table_stream(spark, src, "part-*", lines.schema, max_files_per_trigger=1)
    updates, quarantine = SL.run_lines_upsert(spark, stream, runs, f"{work}/out")
    got = {r["url"]: (r["hp"], r["source_crawl_id"]) for r in SL.current_table(spark, cars, updates).collect()}
    assert got == _expected_upsert()
    assert spark.read.parquet(quarantine).count() == 1
    # A restart over the same input adds nothing.
    stream = table_stream(spark, src, "part-*", lines.schema, max_files_per_trigger=1)
    SL.run_lines_upsert(spark, stream, runs, f"{work}/out")
    assert spark.read.parquet(quarantine).count() == 1
    got2 = {r["url"]: (r["hp"], r["source_crawl_id"]) for r in SL.current_table(spark, cars, updates).collect()}
    assert got2 == got


def test_stream_alerts_equal_batch_filter(spark, sf01):
    lines = tables.record_lines(spark, sf01)
    work = _scratch()
    src = f"{work}/lines"
    os.makedirs(src)
    _write_split(spark, lines, src, 4)
    stream = table_stream(spark, src, "part-*", lines.schema, max_files_per_trigger=1)
    got = SL.run_shortlist_alerts(stream, f"{work}/alerts", f"{work}/ck")
    exp = SL.shortlist_alerts(lines)
    assert same_bag(spark_rows(got.select(*SL.ALERT_COLUMNS)), spark_rows(exp))
    stream = table_stream(spark, src, "part-*", lines.schema, max_files_per_trigger=1)
    again = SL.run_shortlist_alerts(stream, f"{work}/alerts", f"{work}/ck")
    assert again.count() == exp.count()


def test_engine_history(spark):
    cars, lines, runs = _sources(spark)
    u = "https://kat.example/dane-techniczne/"
    cars = cars.withColumn("rating_count", F.lit(10).cast("long"))
    # Made-up lines: run 2 lowers a's rating count, run 3 raises it again.
    extra = spark.createDataFrame(
        [(7, 2, 5, _json(u + "a", rating_count=8)), (8, 3, 3, _json(u + "a", rating_count=12))],
        lines.schema,
    )
    good = J.well_formed(J.parse_record_lines(lines.unionByName(extra)))
    got = [
        (r["crawl_id"], r["version"], r["rating_count"], r["went_backwards"])
        for r in U.engine_history(cars, good, runs).where(F.col("url") == u + "a").orderBy("version").collect()
    ]
    assert got == [(None, 1, 10, False), (2, 2, 8, True), (3, 3, 12, False)]


def test_incomplete_version_is_ignored(spark):
    cars, _, _ = _sources(spark)
    table = os.path.join(_scratch(), "cars")
    write_version(cars, table)
    # A version folder without _SUCCESS, as an interrupted write leaves it.
    os.makedirs(os.path.join(table, "version=2"))
    assert current_version(spark, table) == 1
    assert write_version(cars.limit(2), table) == 3
    assert current_version(spark, table) == 3 and read_current(spark, table).count() == 2
