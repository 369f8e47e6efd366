"""Exact duplicates by content-defined chunk recipes, in DataFrame operations only.

A text is cut where its own content says so, so equal texts always cut
alike. Each chunk gets a 128-bit identifier. One pass moves every distinct
chunk's characters once and verifies that no two different chunks share an
identifier; if two do, all identifiers are drawn anew with another seed. From
then on only recipes, the ordered identifier lists, are moved and compared.
"""

from __future__ import annotations

import itertools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specrank.llm.common import whole_text, with_row_keys
from specrank.session import stored

# A chunk ends before white space followed by one of a few letters, once it has
# 512 characters; text without such a place is cut after 4,096 characters.
CHUNK = r"(?s).{512,4096}?(?=\s[a-e])|.{1,4096}"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def chunks(text: Column) -> Column:
    """The text's content-defined chunks, in order; together they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column, seed: int) -> Column:
    """Two independent 64-bit hashes, as an array."""
    return F.array(F.xxhash64(chunk, F.lit(seed)), F.xxhash64(F.lit(seed), chunk))


def verified_seed(docs: DataFrame, first_seed: int = 0) -> int:
    """The first seed under which every distinct chunk has its own identifier."""
    pieces = docs.select(F.explode(chunks(lower_ascii(whole_text()))).alias("chunk"))
    for seed in itertools.count(first_seed):
        ids = pieces.select(chunk_id(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if ids.groupBy("id").count().where("count > 1").isEmpty():
            return seed
    raise AssertionError("unreachable")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A to Z.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per document: ``doc_id``, ``keep_id`` (largest id of its group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text).

    A null text equals the empty text, and all empty texts form one group. A
    row repeated with the same id counts in ``group_size`` and is marked like
    its twin. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    seed = verified_seed(docs)
    text = lower_ascii(whole_text())
    recipes = stored(
        docs.select(
            "doc_id",
            F.flatten(F.transform(chunks(text), lambda c: chunk_id(c, seed))).alias("recipe"),
            F.sha2(text, 256).alias("text_sha256"),
        ),
        "chunk-recipes",
    )
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Most texts are unique, so only real groups are stored and joined; a huge
    # group is one row here and a splittable side of the join there.
    groups = stored(groups.where("group_size > 1"), "duplicate-groups")
    keep_id = F.coalesce("keep_id", "doc_id")
    return recipes.join(groups, "recipe", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    The row with the largest id stays, and one of them where that id is repeated.
    """
    rows, key = with_row_keys(docs)
    marked = exact_duplicates(rows.select(F.struct("doc_id", key).alias("doc_id"), "text"))
    dropped = stored(marked.where("not kept").select(F.col("doc_id")[key].alias(key)), "dropped-copies")
    return rows.join(dropped, key, "left_anti").select(docs.columns)
