"""Tables replaced atomically by writing numbered versions side by side.

A table folder holds ``version=<n>`` sub-folders. Spark's commit protocol
writes ``_SUCCESS`` only once a version is complete, and readers take the
highest complete version, so a reader never sees a half-written table and
a failed write leaves the previous version current. Older versions are
left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, table: str) -> list[tuple[int, bool]]:
    fs, base, jvm = _fs(spark, table)
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            try:
                n = int(name.split("=", 1)[1])
            except ValueError:
                continue
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((n, done))
    return sorted(found)


def current_version(spark: SparkSession, table: str) -> int | None:
    done = [n for n, ok in _versions(spark, table) if ok]
    return done[-1] if done else None


def write_version(df: DataFrame, table: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> int:
    """Write ``df`` as the next version of ``table`` and return its number.

    Nothing is deleted: earlier versions stay until their owner removes
    them, and readers move to the new version once it is committed.
    """
    spark = df.sparkSession
    existing = _versions(spark, table)
    n = (existing[-1][0] + 1) if existing else 1
    df.write.mode("errorifexists").options(**(options or {})).format(fmt).save(current_path(table, n))
    return n


def current_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/version={version}"


def current_location(spark: SparkSession, table: str) -> str:
    """Folder of the current (highest committed) version of ``table``."""
    n = current_version(spark, table)
    if n is None:
        raise FileNotFoundError(f"no complete version of {table}")
    return current_path(table, n)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(current_location(spark, table))
