"""Brands and models compared: cars, and consumption and rating pooled over all reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pooled(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)


def model_overview(cars: DataFrame) -> DataFrame:
    """One row per site, brand and model, per site and brand, and per site.

    Site, brand and model are read from the URL (``site/segment/brand/model/``;
    '' where a segment is absent); ``model``, or both, are null on rows that
    pool them. Means are weighted by their report and rating counts, over rows
    that have both. Rows equal in all columns count once. Each URL is reduced
    to one row before the roll-up, so distinct URLs are a plain count.
    """
    parts = F.split("url", "/")

    def count(value: str, n: str) -> Column:
        return F.when(F.col(value).isNotNull() & (F.col(n) > 0), F.col(n)).otherwise(0)

    fuel, rating = count("fuel_avg", "fuel_reports_count"), count("rating", "rating_count")
    per_url = cars.distinct().groupBy("url").agg(
        F.sum(fuel).alias("fuel_reports"),
        F.sum(F.when(fuel > 0, F.col("fuel_avg") * fuel)).alias("fuel_total"),
        F.sum(rating).alias("ratings"),
        F.sum(F.when(rating > 0, F.col("rating") * rating)).alias("rating_total"),
    )
    named = per_url.select(
        F.substring_index("url", "/", 3).alias("site"),
        F.coalesce(F.get(parts, 4), F.lit("")).alias("brand"),
        F.coalesce(F.get(parts, 5), F.lit("")).alias("model"),
        *per_url.columns,
    )
    pooled = named.groupingSets(
        [["site", "brand", "model"], ["site", "brand"], ["site"]], "site", "brand", "model"
    ).agg(
        F.count("url").alias("cars"),
        *[F.sum(c).alias(c) for c in ("fuel_reports", "fuel_total", "ratings", "rating_total")],
    )
    return pooled.select(
        "site",
        "brand",
        "model",
        "cars",
        "fuel_reports",
        _pooled(F.col("fuel_total"), F.col("fuel_reports")).alias("fuel_avg"),
        "ratings",
        _pooled(F.col("rating_total"), F.col("ratings")).alias("rating"),
    )
