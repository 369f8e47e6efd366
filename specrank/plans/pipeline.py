"""End-to-end pipelines over the page store.

``crawl_to_jsonl`` is the crawler as a batch job: walk every stored site
and write one JSON record per engine link. ``pages_to_report`` adds the
conversion to Parquet and the ranking. The parsed current pages are
checkpointed once, so the markup is parsed a single time even though the
walk and the three detail-page tables all read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specrank import presets
from specrank.operators import extract as X
from specrank.operators import links as L
from specrank.operators import records as R
from specrank.plans.report import ranked_shortlist
from specrank.schema import RECORD_SCHEMA
from specrank.session import checkpointed
from specrank.sources import jsonl as J


@dataclass(frozen=True)
class PipelineOutput:
    records_jsonl: str
    records_parquet: str
    missing_pages: str
    report: DataFrame


def parsed_current_pages(pages: DataFrame) -> DataFrame:
    """Parsed latest copies, checkpointed in the shared checkpoint folder."""
    return checkpointed(X.latest_parsed_pages(pages))


def crawl_records(parsed: DataFrame, on_error: str = "null") -> DataFrame:
    """One record per engine link occurrence reached by the walk."""
    links = L.materialize(L.link_table(parsed))
    walk = L.catalog_walk(links, on_error)
    return R.assemble_records(walk, parsed, on_error)


def crawl_to_jsonl(pages: DataFrame, out: str, on_error: str = "null") -> DataFrame:
    """Write the crawl's records as JSON Lines to ``out`` and read them back.

    Each run replaces the earlier output as the next version of ``out``;
    files become visible only when the write job commits, so a stopped and
    restarted run leaves neither duplicates nor gaps.
    """
    spark = pages.sparkSession
    parsed = parsed_current_pages(pages)
    written = J.replace_jsonl(crawl_records(parsed, on_error), out)
    return spark.read.schema(J.JSON_RECORD_SCHEMA).json(written).select(
        *[F.col(f"`{f.name}`").alias(f.name.replace("-", "_")) for f in J.JSON_RECORD_SCHEMA.fields]
    )


def pages_to_report(
    spark: SparkSession, pages: DataFrame, workdir: str, on_error: str = "null",
    ranking: presets.Ranking = presets.CATALOGUE_RANKING,
) -> PipelineOutput:
    """Walk, extract, write JSON Lines, convert to Parquet, rank.

    Under ``workdir``: ``records.jsonl`` (hyphenated keys, nulls written,
    UTF-8), ``records.parquet`` (declared record schema, unpartitioned) and
    ``missing_pages`` (linked pages the store lacks). The report is ranked
    from the Parquet table as read back.
    """
    parsed = parsed_current_pages(pages)
    links = L.materialize(L.link_table(parsed))
    L.missing_linked_pages(links, pages.select("url")).write.parquet(f"{workdir}/missing_pages")
    records = R.assemble_records(L.catalog_walk(links, on_error), parsed, on_error)
    jsonl_path = f"{workdir}/records.jsonl"
    parquet_path = f"{workdir}/records.parquet"
    J.write_jsonl(records, jsonl_path)
    from_json = spark.read.schema(J.JSON_RECORD_SCHEMA).option("mode", "FAILFAST").json(jsonl_path)
    typed = from_json.select(
        *[F.col(f"`{f.name}`").cast(t.dataType).alias(t.name) for f, t in zip(J.JSON_RECORD_SCHEMA.fields, RECORD_SCHEMA.fields)]
    )
    typed.write.mode("errorifexists").parquet(parquet_path)
    cars = spark.read.schema(RECORD_SCHEMA).parquet(parquet_path)
    return PipelineOutput(jsonl_path, parquet_path, f"{workdir}/missing_pages", ranked_shortlist(cars, ranking))
