"""Pauses in the crawls, kept right while pages still arrive in any order.

The stream keeps one small row per run and stretch of time as long as the least
pause: its first and last fetch and their number. Fetches within a stretch are
never further apart than that, so nothing else is needed to find the pauses, and
a page that comes late, however late, only changes its own stretch. No page is
too late, so there is no watermark; the state grows with the crawls' duration and
not with their pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specrank.sources.versioned import read_current, write_version
from specrank.streaming.common import read_batches, run_available, write_batch_once

LEAST_PAUSE_SECONDS = 600


def stretches(pages: DataFrame, least_seconds: int = LEAST_PAUSE_SECONDS) -> DataFrame:
    """First and last fetch and number of pages per run and stretch (stream or batch)."""
    micros = F.unix_micros("fetched_at")
    stretch = F.floor(micros / F.lit(least_seconds * 1_000_000)).cast("long")
    return pages.groupBy("crawl_id", stretch.alias("stretch")).agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.count("*").alias("pages")
    )


def pauses(found: DataFrame, least_seconds: int = LEAST_PAUSE_SECONDS) -> DataFrame:
    """Pauses of more than ``least_seconds`` between the fetches of each run.

    Returns ``crawl_id``, ``paused_at`` (last fetch before the pause), ``resumed_at``
    (first one after it) and ``pages`` (fetched since the pause before).
    """
    order = Window.partitionBy("crawl_id").orderBy("stretch")
    following = F.lead("first").over(order)
    gap = F.unix_micros(following) - F.unix_micros("last")
    so_far = F.sum("pages").over(order.rowsBetween(Window.unboundedPreceding, 0))
    ends = found.select(
        "crawl_id", "stretch", F.col("last").alias("paused_at"), following.alias("resumed_at"),
        gap.alias("gap"), so_far.alias("so_far"),
    ).where(F.col("gap") > least_seconds * 1_000_000)
    earlier = F.coalesce(F.lag("so_far").over(order), F.lit(0))
    return ends.select("crawl_id", "paused_at", "resumed_at", (F.col("so_far") - earlier).alias("pages"))


def current_stretches(updates: DataFrame) -> DataFrame:
    """The latest state of every stretch that the stream has written."""
    state = F.struct("first", "last", "pages")
    latest = updates.groupBy("crawl_id", "stretch").agg(F.max_by(state, "batch_id").alias("state"))
    return latest.select("crawl_id", "stretch", "state.*")


def run_pauses_stream(
    spark: SparkSession, pages_stream: DataFrame, workdir: str, least_seconds: int = LEAST_PAUSE_SECONDS
) -> DataFrame:
    """Read all pages available and return the pauses known by then.

    After every batch the table ``workdir/pauses`` gets a new version with the
    pauses of all pages read so far. A run that is started again with the same
    ``workdir`` goes on where the last one stopped.
    """
    updates, table = f"{workdir}/stretches", f"{workdir}/pauses"

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, updates, batch_id)
        write_version(pauses(current_stretches(read_batches(spark, updates)), least_seconds), table)

    changed = stretches(pages_stream, least_seconds).writeStream.outputMode("update").foreachBatch(save)
    run_available(changed, f"{workdir}/checkpoint-stretches")
    return read_current(spark, table)
