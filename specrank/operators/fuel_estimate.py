"""Expected fuel consumption of cars that nobody has reported on."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specrank.session import stored

FOLDS = 5
FEATURES = 256
NUMBERS = ("doors", "seats", "length", "width", "height", "trunk", "year_from", "cc", "hp", "vmax", "acc", "weight")


def estimate_fuel_use(cars: DataFrame) -> DataFrame:
    """``url``, ``fuel_avg`` and ``estimate`` (l/100 km) for every row of ``cars``.

    URLs are dealt into folds, and a row's estimate comes from a linear model of
    the other folds, so it never depends on what is known of its own URL. It
    stays between the least and the greatest consumption the model learned
    from. Numbers are centred on their typical value, missing ones count as
    typical and as missing; fuel type and brand are categories. Where no other
    fold knows a consumption, the mean over the other URLs is the estimate, and
    null if there are none.
    """
    known = F.when(~F.isnan("fuel_avg"), F.col("fuel_avg").cast("double"))
    rows = stored(
        cars.select(
            "url",
            "fuel_avg",
            known.alias("label"),
            F.pmod(F.xxhash64("url"), F.lit(FOLDS)).cast("int").alias("fold"),
            *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in NUMBERS],
            F.coalesce("fuel", F.lit("")).alias("fuel"),
            F.coalesce(F.get(F.split("url", "/"), 4), F.lit("")).alias("brand"),
        ),
        "fuel-use-rows",
    )
    typical = rows.agg(*[F.percentile_approx(c, [0.01, 0.5, 0.99]).alias(c) for c in NUMBERS]).first()
    columns = {}
    for c in NUMBERS:
        low, middle, high = typical[c] or (0.0, 0.0, 0.0)
        inside = F.least(F.greatest(F.col(c), F.lit(low)), F.lit(high))
        columns[c] = F.coalesce((inside - middle) / ((high - low) or 1.0), F.lit(0.0))
        columns[f"{c}_known"] = F.col(c).isNotNull().cast("string")
    hasher = FeatureHasher(inputCols=[*columns, "fuel", "brand"], outputCol="features", numFeatures=FEATURES)
    ready = hasher.transform(rows.withColumns(columns))

    per_fold = {r["fold"]: r for r in rows.where("label is not null").groupBy("fold").agg(
        F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")
    ).collect()}
    estimates = []
    for fold in range(FOLDS):
        mine, others = ready.where(F.col("fold") == fold), [r for f, r in per_fold.items() if f != fold]
        if others:
            model = LinearRegression(regParam=0.01, elasticNetParam=0.0, solver="l-bfgs").fit(
                ready.where((F.col("fold") != fold) & F.col("label").isNotNull())
            )
            low, high = min(r["low"] for r in others), max(r["high"] for r in others)
            estimate = F.least(F.greatest("prediction", F.lit(low)), F.lit(high))
            estimates.append(model.transform(mine).select("url", "fuel_avg", estimate.alias("estimate")))
        else:
            estimates.append(_mean_of_other_urls(mine))
    out = estimates[0]
    for e in estimates[1:]:
        out = out.unionByName(e)
    return out


def _mean_of_other_urls(rows: DataFrame) -> DataFrame:
    same_url = Window.partitionBy("url")
    total = rows.agg(F.sum("label").alias("sum"), F.count("label").alias("n")).first()
    others = F.lit(total["n"]) - F.count("label").over(same_url)
    rest = F.lit(total["sum"]).cast("double") - F.coalesce(F.sum("label").over(same_url), F.lit(0.0))
    return rows.select("url", "fuel_avg", F.when(others > 0, rest / others).alias("estimate"))
