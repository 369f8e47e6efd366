"""Queries read the tables as they are now, also in a session that read them before."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from specrank import jobs
from specrank.operators import filters
from specrank.sources.tables import car_records
from tests.compare import same_bag, spark_rows
from tests.test_ranking import _window_scores


def _own_copy(folder, tmp_path) -> str:
    """A copy that may be changed, also where the tables themselves may not."""
    own = tmp_path / "tables"
    own.mkdir()
    for name in os.listdir(folder):
        shutil.copyfile(os.path.join(folder, name), own / name)
    return own


def test_scores_follow_replaced_car_table(spark, sf01, tmp_path):
    folder = _own_copy(sf01, tmp_path)
    before = spark_rows(jobs.criterion_scores(spark, str(folder)))
    path = os.path.join(folder, "car_records.parquet")
    cars = pq.read_table(path)
    i = cars.schema.get_field_index("trunk")
    changed = pc.add(cars.column("trunk"), pc.bit_wise_and(cars.column("weight"), 63))
    os.remove(path)
    pq.write_table(cars.set_column(i, "trunk", changed), path)
    after = spark_rows(jobs.criterion_scores(spark, str(folder)))
    assert same_bag(after, spark_rows(_window_scores(filters.shortlist(car_records(spark, str(folder))))))
    assert not same_bag(after, before)


def test_new_crawl_run_wins_and_nothing_stays_cached(spark, sf01, tmp_path):
    folder = _own_copy(sf01, tmp_path)
    jobs.upsert_crawl_records(spark, str(folder)).count()
    runs_path, lines_path = (os.path.join(folder, f"{t}.parquet") for t in ("crawl_runs", "record_lines"))
    runs, lines = pq.read_table(runs_path), pq.read_table(lines_path)
    latest = runs.sort_by([("started_at", "descending")]).slice(0, 1)
    new_id = pc.max(runs.column("crawl_id")).as_py() + 1
    later = pc.add(latest.column("started_at"), pa.scalar(86_400_000_000, pa.duration("us")))
    latest = latest.set_column(runs.schema.get_field_index("crawl_id"), "crawl_id", pa.array([new_id], pa.int64()))
    latest = latest.set_column(
        runs.schema.get_field_index("started_at"), "started_at", later.cast(runs.schema.field("started_at").type)
    )
    url = "https://kat001.autodane.example/dane-techniczne/x/y/z/"
    # A line made up for this test.
    line = {"line_id": 10**9, "crawl_id": new_id, "line_no": 1, "line": f'{{"url":"{url}","name":"new"}}'}
    os.remove(runs_path)
    os.remove(lines_path)
    pq.write_table(pa.concat_tables([runs, latest]), runs_path)
    pq.write_table(pa.concat_tables([lines, pa.Table.from_pylist([line], lines.schema)]), lines_path)
    merged = jobs.upsert_crawl_records(spark, str(folder))
    assert [r["name"] for r in merged.where(merged.url == url).collect()] == ["new"]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
