"""Strict-mode checks that fail a job on the first offending row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


class MissingPageError(RuntimeError):
    """A page the job needs is not in the page store."""


def fail_on_any(rows: DataFrame, describe: Column, error: type[Exception] = MissingPageError) -> None:
    """Raise ``error`` when ``rows`` is not empty, naming one offending row.

    Runs a small job that stops at the first row, so it is cheap when the
    check passes on a large input only as far as the scan is.
    """
    first = rows.select(describe.alias("what")).limit(1).collect()
    if first:
        raise error(first[0]["what"])
