"""Reading the catalogue tables from a folder of Parquet files.

A tables folder holds one ``<name>.parquet`` per table. Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the
scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specrank.schema import RECORD_COLUMNS, RECORD_FIELDS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def with_record_types(df: DataFrame) -> DataFrame:
    """The 22 record columns in record order, cast to their declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in RECORD_FIELDS])


def car_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed car table with its declared schema."""
    return with_record_types(read_table(spark, tables_dir, "car_records"))


def catalog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_pages")


def record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "record_lines")


def crawl_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_runs")


__all__ = [
    "RECORD_COLUMNS",
    "car_records",
    "catalog_pages",
    "crawl_runs",
    "read_table",
    "record_lines",
    "table_path",
    "with_record_types",
]
