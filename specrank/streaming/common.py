"""Stream sources over table folders, and idempotent micro-batch writes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from specrank.sources.tables import table_path


def table_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``file_pattern``.

    New files dropped into the folder arrive as new micro-batches; the
    schema is declared, so nothing is inferred while streaming.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stored_table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Stream the table ``name`` of a tables folder, stored as one file or as a folder of files."""
    path = table_path(tables_dir, name)
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(stored).isDirectory():
        return table_stream(spark, path, "*", schema)
    return table_stream(spark, tables_dir, stored.getName(), schema)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Paths of committed attempts (with ``_SUCCESS``), one per batch."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    found = []
    for batch in fs.listStatus(base):
        if not (batch.isDirectory() and batch.getPath().getName().startswith("batch_id=")):
            continue
        for attempt in sorted(fs.listStatus(batch.getPath()), key=lambda st: st.getPath().getName()):
            if attempt.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                found.append(attempt.getPath().toString())
                break
    return found


def write_batch_once(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch under ``folder/batch_id=<id>`` exactly once.

    Each attempt writes into its own ``attempt=<uuid>`` folder, and a batch
    that already has a committed attempt (with ``_SUCCESS``) is skipped, so
    a batch replayed after a restart adds nothing and nothing is deleted.
    Readers take the committed attempt of each batch (``read_batches``).
    """
    target = f"{folder.rstrip('/')}/batch_id={batch_id}"
    spark = df.sparkSession
    if any(p.rstrip("/").rsplit("/", 1)[0].endswith(f"batch_id={batch_id}") for p in _committed_attempts(spark, folder)):
        return
    df.write.mode("errorifexists").parquet(f"{target}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """All committed micro-batches of ``folder``, with their ``batch_id``;
    None when no batch has been committed yet."""
    paths = _committed_attempts(spark, folder)
    if not paths:
        return None
    return spark.read.option("basePath", folder).parquet(*paths).drop("attempt")


def run_available(query_builder, checkpoint: str):
    """Start a stream writer on everything available now and wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
