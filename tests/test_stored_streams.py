"""Streaming jobs over tables that are stored as folders of several files."""

from __future__ import annotations

import pytest

from specrank import jobs
from specrank.sources.tables import read_table, table_path

from .compare import bag_diff, same_bag, spark_rows


@pytest.fixture(scope="module")
def in_folders(spark, sf001, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("catalog_pages", "crawl_runs", "record_lines", "car_records"):
        read_table(spark, sf001, name).repartition(3).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize(
    "job", [jobs.fetch_pauses, jobs.stream_new_shortlist_entries, jobs.stream_lines_upsert, jobs.stream_pages_to_records]
)
def test_tables_in_folders_are_streamed_whole(spark, sf001, in_folders, job):
    got, expected = spark_rows(job(spark, in_folders)), spark_rows(job(spark, sf001))
    assert expected and same_bag(got, expected), bag_diff(got, expected)
