"""Whole-table jobs of the corpus operators, each a function of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specrank.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    lexical_search,
    licenses,
    mixing,
    packing,
    pii,
    quality,
    quality_rules,
    toxicity,
)
from specrank.llm import repeated_passages as repeated
from specrank.llm.common import is_held_out, read_table


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the base spans, and all spans."""
    found = pii.personal_data(read_table(spark, folder, "documents"))
    kind = F.array(*map(F.lit, pii.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_sort(spans),
                lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"]),
            ),
            ",",
        )

    def count(index: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == index)).cast("long")

    counts = [count(i).alias(f"n_{name}") for i, name in enumerate(pii.KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated towards balanced source shares, in random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), copy_column="copy_no")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the fold that was never learned from marked."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return decided(toxicity.score_toxicity(docs, model), 0.5)


def decided(scores: DataFrame, threshold: float) -> DataFrame:
    """Scores with the held-out mark and the decision at ``threshold``."""
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def page_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every stored web page, declared on it or inherited from its directory."""
    return licenses.scan_licenses(read_table(spark, folder, "pages"), "page_id", "url", "html")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the fold that was never learned from marked."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit(docs, read_table(spark, folder, "labels"))
    return decided(quality.score_quality(docs, model), 0.3)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of packed 4,096-token sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its near-duplicate links and component."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of near copies and its class."""
    return jaccard_join.jaccard_join(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    kept = repeated.remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def rule_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality counts and whether the rules keep it."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return quality_rules.apply_rules(read_table(spark, folder, "documents"), vocabulary)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
