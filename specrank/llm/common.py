"""Reading, intermediate tables and small expressions the corpus operators share."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specrank.session import rows_in_batch, stored

HELD_OUT_FOLDS = 5
# Whole texts that Python gets at once, where rows are ten thousand by default.
TEXTS_IN_BATCH = 2_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder, by any path Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *names: str) -> tuple[str, ...]:
    """``names`` for columns to add, lengthened until ``df`` has none of them."""
    taken = set(map(str.lower, df.columns))
    while not taken.isdisjoint(names):
        names = tuple(f"{n}_" for n in names)
    return names


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a stored key of their own, and that column's name.

    Ids may be null, repeated or shared by different texts; keys are not.
    """
    (key,) = free_names(docs, "_row")
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents"), key


def whole_text(column: str = "text") -> Column:
    """The text with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def is_held_out(column: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned."""
    return F.crc32(F.col(column).cast("string")) % HELD_OUT_FOLDS == 0


def uniform(*columns: Column | str, seed: int) -> Column:
    """A reproducible number in [0, 1) drawn by hashing ``columns`` with ``seed``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits.cast("double") * F.lit(2.0**-53)


def first_by_hash(ids: DataFrame, most: int) -> DataFrame:
    """The ``most`` rows whose ``doc_id`` has the smallest hash; all while there are fewer.

    Where there are many more, only those below a bound that about twice as many
    rows meet are ordered, so that no task gets a sample from every other one.
    """
    share = 2 * most / max(1, ids.count())
    place = F.xxhash64("doc_id")
    if share < 1:
        ids = ids.where(place <= int(share * 2**64) - 2**63)
    return ids.orderBy(place, "doc_id").limit(most)


def smaller_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs run within get fewer rows at once in Python, which texts fill soon."""
    return rows_in_batch(spark, TEXTS_IN_BATCH)
