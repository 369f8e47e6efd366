"""Cars stored under several URLs, such as a withdrawn page and its successor."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specrank.operators.components import components
from specrank.session import stored

# Properties that must agree wherever both rows have them.
COMPARED = (
    "doors", "seats", "length", "width", "height", "trunk", "year_from",
    "cc", "hp", "vmax", "acc", "weight", "fuel",
)


def _digest(*columns: Column) -> Column:
    return F.sha2(F.to_json(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(columns)])), 256)


def same_car_groups(cars: DataFrame) -> DataFrame:
    """``url``, ``car_url`` and ``urls`` of every URL whose car has at least two.

    Two rows match if site and (non-empty) name are equal and every compared
    property is equal or missing in one of them; matches chain. Rows are not
    compared in pairs. Each distinct car description meets every set of known
    properties that occurs under its name: descriptions that agree on what both
    sets know share a bucket, where all of one set match all of the other, and
    each is linked to the bucket's first URL only.
    """
    values = [F.nullif("fuel", F.lit("")) if c == "fuel" else F.col(c) for c in COMPARED]
    known = reduce(add, [F.when(v.isNotNull(), 1 << i).otherwise(0) for i, v in enumerate(values)])
    rows = stored(
        cars.where("name <> '' and url is not null").select(
            "url",
            _digest(F.substring_index("url", "/", 3), F.col("name")).alias("named"),
            known.alias("known"),
            F.struct(*[v.alias(c) for v, c in zip(values, COMPARED, strict=True)]).alias("car"),
        ).withColumn("described", _digest(F.col("named"), F.col("car"))),
        "car-descriptions",
    )
    described = rows.groupBy("described").agg(
        F.min("url").alias("first"), *[F.any_value(c).alias(c) for c in ("named", "known", "car")]
    )
    links = rows.join(described.select("described", "first"), "described").select("url", "first")

    others = rows.select("named", F.col("known").alias("other")).distinct()
    both = F.col("known").bitwiseAND(F.col("other"))
    agreed = [F.when(both.bitwiseAND(F.lit(1 << i)) != 0, F.col("car")[c]) for i, c in enumerate(COMPARED)]
    met = described.join(others, "named").where("known <> other").select(
        "first",
        (F.col("known") < F.col("other")).alias("side"),
        _digest(F.col("named"), F.least("known", "other"), F.greatest("known", "other"), *agreed).alias("bucket"),
    )
    met = stored(met, "car-buckets")
    matched = met.groupBy("bucket").agg(
        F.min("first").alias("bucket_first"), F.count_if("side").alias("n"), F.count("*").alias("of")
    ).where("n > 0 and n < of")
    links = links.unionByName(
        met.join(matched, "bucket").select(F.col("bucket_first").alias("url"), "first")
    )
    found = stored(components(links), "same-cars")
    sizes = found.groupBy("component").agg(F.count("*").alias("urls"))
    return found.join(sizes, "component").select(
        F.col("node").alias("url"), F.col("component").alias("car_url"), "urls"
    )
