"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from specrank import jobs
from specrank.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "ranked_shortlist" in names and "stream_lines_upsert" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_run_writes_the_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="specrank-test-"), "report")
    assert main(["ranked_shortlist", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == jobs.ranked_shortlist(spark, sf001).count()
    assert written.columns[0] == "no"
