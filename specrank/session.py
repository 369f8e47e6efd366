"""Session-level helpers: the shared work folder, checkpoints and shipped code."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows that Python gets at once while a table is checkpointed. Larger batches of
# whole pages break up a worker's memory, which then grows with their number.
ROWS_IN_BATCH = 1_000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the setting is absent and Spark runs in local mode, a folder under
    the system temporary directory is created and set as the checkpoint
    folder. On a cluster the setting is required, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="specrank-checkpoints-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/specrank-runs/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Jobs that run Python inside tasks call this; the package is zipped and
    handed to ``SparkContext.addPyFile``, which copies it to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="specrank-pyfiles-")
    archive = os.path.join(out_dir, "specrank.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


@contextmanager
def rows_in_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run within send Python so many rows at once, ten thousand by default."""
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (see ``checkpoint_dir``),
    so lineage is cut with a reliable checkpoint that survives the loss of
    an executor.
    """
    checkpoint_dir(df.sparkSession)
    with rows_in_batch(df.sparkSession, ROWS_IN_BATCH):
        return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    This cuts lineage like a checkpoint does, survives lost executors, and
    gives Spark the true size of the table when it plans the joins on it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
