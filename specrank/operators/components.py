"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrank.session import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of all linked nodes.

    ``edges`` has two columns of ids. Alternates the large-star and small-star
    steps of Kiveris et al. (2014), which hang every node under the smallest one
    nearby, until nothing changes; each round is stored, so that a lost executor
    costs one round. No step gathers a component in one task.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v")
    pairs = stored(pairs.distinct(), "component-edges")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).unionByName(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.min("v").alias("m")), "component-minima")
        large = both.join(least, "u").where("v > u").select(
            F.col("v").alias("u"), F.least("m", "u").alias("v")
        )
        large = stored(large.distinct(), "component-edges")
        least = stored(large.groupBy("u").agg(F.min("v").alias("m")), "component-minima")
        hung = large.join(least, "u")
        small = hung.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(
            small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "component-edges"
        )
