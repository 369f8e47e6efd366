"""Streams of crawl JSON lines: shortlist alerts and the current car table.

Lines are parsed with the declared record schema as they arrive. Alerts are
stateless (a filter) and go to a file sink, which with its checkpoint gives
exactly-once output across restarts. The current table keeps, per URL, the
record with the greatest source key (run start time, run, line number,
storage id) in the streaming state store; each micro-batch's changed URLs
are written once per batch, so the table can be read at any time as the
latest update per URL over the typed base table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specrank.operators.filters import shortlist
from specrank.operators.upsert import distinct_records
from specrank.schema import RECORD_COLUMNS
from specrank.sources.jsonl import parse_record_lines
from specrank.streaming.common import read_batches, run_available, write_batch_once

ALERT_COLUMNS = ["line_id", "crawl_id", "line_no", *RECORD_COLUMNS]


def shortlist_alerts(lines: DataFrame) -> DataFrame:
    """Well-formed lines whose record passes the shortlist (stream or batch)."""
    parsed = parse_record_lines(lines)
    return shortlist(parsed.where(~F.col("corrupt"))).select(*ALERT_COLUMNS)


def run_shortlist_alerts(lines_stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append alerts to a Parquet sink and return the sink's contents."""
    run_available(shortlist_alerts(lines_stream).writeStream.format("parquet").option("path", sink), checkpoint)
    return lines_stream.sparkSession.read.parquet(sink)


def _source_key() -> F.Column:
    return F.struct(
        F.col("started_at"), F.col("crawl_id"), F.col("line_no"), F.col("line_id")
    )


def current_record_updates(lines_stream: DataFrame, runs: DataFrame) -> DataFrame:
    """Streaming aggregation: per URL the record of its greatest source key.

    ``runs`` is the static crawl-run table (one row per run), joined
    to the stream to give each line its run's start time.
    """
    parsed = parse_record_lines(lines_stream).where(~F.col("corrupt"))
    started = runs.select("crawl_id", "started_at")
    keyed = parsed.join(started, "crawl_id", "left")
    record = F.struct(*[F.col(c) for c in RECORD_COLUMNS if c != "url"], F.col("crawl_id").alias("source_crawl_id"))
    return keyed.groupBy("url").agg(
        F.max_by(record, _source_key()).alias("rec"), F.max(_source_key()).alias("key")
    )


def run_lines_upsert(
    spark: SparkSession, lines_stream: DataFrame, runs: DataFrame, workdir: str
) -> tuple[str, str]:
    """Run the merge stream and the corrupt-line quarantine stream.

    Returns the folders of the per-batch updates and of the quarantine.
    """
    updates = f"{workdir}/updates"
    quarantine = f"{workdir}/quarantine"

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, updates, batch_id)

    run_available(
        current_record_updates(lines_stream, runs).writeStream.outputMode("update").foreachBatch(save),
        f"{workdir}/checkpoint-updates",
    )
    bad = parse_record_lines(lines_stream).where(F.col("corrupt")).select("crawl_id", "line_no", F.col("line").alias("text"))
    run_available(bad.writeStream.format("parquet").option("path", quarantine), f"{workdir}/checkpoint-quarantine")
    return updates, quarantine


def current_table(spark: SparkSession, cars: DataFrame, updates: str) -> DataFrame:
    """The merged car table: the latest streamed record per URL, else the
    URL's record in the typed base table."""
    base = distinct_records(cars)
    ups = read_batches(spark, updates)
    if ups is None:
        return base.select(*RECORD_COLUMNS, F.lit(None).cast("long").alias("source_crawl_id"))
    latest = ups.groupBy("url").agg(F.max_by("rec", "key").alias("rec")).select("url", "rec.*")
    base = base.join(latest.select("url"), "url", "left_anti")
    return latest.select(*RECORD_COLUMNS, "source_crawl_id").unionByName(
        base.select(*RECORD_COLUMNS, F.lit(None).cast("long").alias("source_crawl_id"))
    )
