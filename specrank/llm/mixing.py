"""Mix sources to target weights by Poisson replication.

Every document is repeated as often as a Poisson draw says whose mean is the
repetition rate of its source. The draw inverts the distribution at a number
hashed from the document's id, so a rerun after a lost executor, or on other
partitions, repeats the same documents as often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specrank.llm.common import free_names, uniform, whole_text
from specrank.session import stored

DEFAULT_TEMPERATURE = 0.7


def poisson_cdf(rate: Column) -> Column:
    """Cumulative Poisson probabilities for 0, 1, ... far into the upper tail.

    Terms are summed from their logarithms, so rates in the thousands don't
    underflow. The last entry lies beyond twelve standard deviations.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(
        (-rate).alias("log_p"), F.exp(-rate).alias("cum"), F.array(F.exp(-rate)).alias("cdf")
    )

    def step(s: Column, k: Column) -> Column:
        log_p = s["log_p"] + F.log(rate) - F.log(k.cast("double"))
        cum = s["cum"] + F.exp(log_p)
        return F.struct(
            log_p.alias("log_p"), cum.alias("cum"), F.concat(s["cdf"], F.array(cum)).alias("cdf")
        )

    positive = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["cdf"])
    return F.when(rate > 0, positive).otherwise(F.array(F.lit(1.0)))


def source_rates(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = DEFAULT_TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Mean repetitions per source (``source``, ``characters``, ``share``, ``rate``).

    ``weights`` names the target share of characters per source (any positive
    scale; a source it leaves out gets none). Without it, shares follow each
    source's size to the power ``temperature``, which lifts small sources.
    The mixture holds ``epochs`` times the characters of the input.
    """
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(
        F.sum(F.length(whole_text())).cast("double").alias("characters")
    )
    if weights is None:
        wanted = F.pow("characters", F.lit(temperature))
    else:
        pairs = [F.lit(x) for name, w in weights.items() for x in (name, float(w))]
        named = F.create_map(*pairs)[F.col("source")] if pairs else F.lit(None).cast("double")
        wanted = F.coalesce(named, F.lit(0.0))
    sizes = stored(sizes.withColumn("wanted", wanted), "source-sizes")
    total = sizes.where("characters > 0").agg(F.sum("characters"), F.sum("wanted")).first()
    all_characters, all_wanted = (float(x or 0.0) for x in total)
    share = F.when(F.col("characters") > 0, F.col("wanted") / F.lit(all_wanted or 1.0))
    rate = F.lit(epochs * all_characters) * share / F.col("characters")
    return sizes.select(
        "source",
        "characters",
        F.coalesce(share, F.lit(0.0)).alias("share"),
        F.coalesce(rate, F.lit(0.0)).alias("rate"),
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = DEFAULT_TEMPERATURE,
    epochs: float = 1.0,
    seed: int = 17,
    copy_column: str | None = None,
) -> DataFrame:
    """Repeat each document by its Poisson count and shuffle all copies.

    Returns the columns of ``docs`` in random order; ``copy_column`` adds the
    number of the copy, from 0 (replacing an input column of that name). A
    null source counts as the empty one. Sources whose texts are all empty
    have no characters to weigh and get no copies. Rows that repeat an id get
    the same count each. An empty table gives an empty result.
    """
    rates = source_rates(docs, weights, temperature, epochs)
    source, cdf, draw, count, copy, order = free_names(
        docs, "_source", "_cdf", "_draw", "_count", "_copy", "_order"
    )
    # One small row per source, stored so that Spark knows its size and can
    # plan a join that leaves the texts where they are.
    cdfs = stored(
        rates.select(F.col("source").alias(source), poisson_cdf(F.col("rate")).alias(cdf)),
        "poisson-rates",
    )
    times = F.aggregate(cdf, F.lit(0), lambda n, c: n + F.when(c < F.col(draw), 1).otherwise(0))
    copies = (
        docs.withColumn(draw, uniform("doc_id", seed=seed))
        .join(cdfs, F.coalesce("source", F.lit("")) == F.col(source))
        .withColumn(count, times)
        .where(F.col(count) > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(0), F.col(count) - 1)))
        .withColumn(order, F.xxhash64(F.lit(seed + 1), "doc_id", copy))
    )
    shuffled = copies.repartition(order).sortWithinPartitions(order)
    if copy_column is None:
        return shuffled.select(docs.columns)
    others = [c for c in docs.columns if c != copy_column]
    return shuffled.select(*others, F.col(copy).alias(copy_column))
