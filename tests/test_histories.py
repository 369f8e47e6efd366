"""Records as of a fetch and pauses in crawls, each against a plain Python version."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from specrank.operators.as_of import record_as_of
from specrank.schema import RECORD_COLUMNS, RECORD_SCHEMA
from specrank.streaming import pauses
from specrank.streaming.common import table_stream

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
ROOT = "https://kat.example"


def _at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def test_record_as_of_equals_lookup(spark):
    rnd = random.Random(8)
    # Cars, runs and fetches made up for the test. Two runs start together, one line
    # belongs to no run, and many fetches fall on the very start of a run.
    urls = [f"{ROOT}/dane-techniczne/a/{k}/" for k in range(6)]
    cars = [(u, n) for u in urls[:4] for n in ("old", "older")]
    runs = [(1, 10), (2, 20), (3, 20), (4, 30)]
    lines = [
        (i, rnd.choice([1, 2, 3, 4, 9]), rnd.randrange(40), rnd.choice(urls), f"n{i}") for i in range(60)
    ]
    pages = [
        (i, rnd.choice([*urls, f"{ROOT}/x/"]).replace("dane-techniczne", rnd.choice(["dane-techniczne", "spalanie", "oceny"])), rnd.choice([5, 10, 15, 20, 25, 30, 40]))
        for i in range(150)
    ]
    expected = Counter()
    started = dict(runs)
    for i, url, at in pages:
        owner = url.replace("spalanie", "dane-techniczne").replace("oceny", "dane-techniczne")
        known = [((0, 0, 0, 0), n, None) for u, n in cars if u == owner]
        known += [((started[c], c, no, k), n, c) for k, c, no, u, n in lines if u == owner and c in started and started[c] <= at]
        best = max(known, key=lambda x: (x[0], x[1]), default=(None, None, None))
        expected[(i, owner if best[0] else None, best[1], best[2])] += 1

    def record(url: str, name: str) -> tuple:
        return tuple({"url": url, "name": name, "fuel": ""}.get(c) for c in RECORD_COLUMNS)

    keys = "line_id long, crawl_id long, line_no long"
    written = spark.createDataFrame([(k, c, no, u, n) for k, c, no, u, n in lines], f"{keys}, url string, name string")
    blank = spark.createDataFrame([], RECORD_SCHEMA)
    got = record_as_of(
        spark.createDataFrame([(i, u, _at(m)) for i, u, m in pages], "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame([record(*c) for c in cars], RECORD_SCHEMA),
        blank.unionByName(written, allowMissingColumns=True),
        spark.createDataFrame([(c, _at(m)) for c, m in runs], "crawl_id long, started_at timestamp"),
    )
    assert Counter((r["page_id"], r["url"], r["name"], r["source_crawl_id"]) for r in got.collect()) == expected


def _pauses(fetches: list[tuple]) -> set[tuple]:
    found = set()
    for run in {c for c, _ in fetches}:
        times = sorted(t for c, t in fetches if c == run)
        count = 0
        for a, b in zip(times, times[1:], strict=False):
            count += 1
            if b - a > dt.timedelta(minutes=10):
                found.add((run, a, b, count))
                count = 0
    return found


def test_pauses_follow_pages_in_any_order(spark, tmp_path):
    rnd = random.Random(9)
    fetches = [(run, _at(rnd.uniform(0, 600))) for run in (1, 2, 3) for _ in range(60 * run)]
    # Exactly ten minutes apart is no pause, one microsecond more is one.
    fetches += [(4, _at(0)), (4, _at(10)), (4, _at(20) + dt.timedelta(microseconds=1)), (4, _at(0))]
    rnd.shuffle(fetches)
    source, work = str(tmp_path / "pages"), str(tmp_path / "work")
    schema = "crawl_id long, fetched_at timestamp"
    seen = []
    for k in range(3):
        # Later files hold pages of any time, also from within pauses found before.
        part = fetches[k::3]
        seen += part
        spark.createDataFrame(part, schema).coalesce(2).write.mode("append").parquet(source)
        stream = table_stream(spark, source, "*.parquet", spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
        found = pauses.run_pauses_stream(spark, stream, work).collect()
        got = Counter((r["crawl_id"], r["paused_at"].astimezone(dt.timezone.utc), r["resumed_at"].astimezone(dt.timezone.utc), r["pages"]) for r in found)
        assert got == Counter(_pauses(seen))
