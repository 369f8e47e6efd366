"""Percent ranks, criterion buckets, weighted score, ordering and numbering.

A global ``percent_rank().over(Window.orderBy(c))`` moves every row into a
single task. Here the same numbers come from a value histogram instead:
rows are reduced map-side to ``(criterion, value, count)``, a running sum
over that small table gives the number of rows strictly before each value,
and ``p = before / (n - 1)``. The histogram's size is bounded by the number
of distinct values of a column, not by the number of rows.

For the bucket scores only three tests per criterion matter
(``p >= 0.75``, ``p > 0.5``, ``p > 0.25``). Since ``p`` is monotone in the
value, each test is equivalent to comparing the value with one threshold,
so the wide table is scored by a projection with no join and no shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specrank import presets
from specrank.functions.buckets import bucket_by_name, bucket_from_tests
from specrank.presets import BUCKETS, Criterion, Term
from specrank.schema import RECORD_COLUMNS
from specrank.session import checkpointed, stored

_TESTS = (("ge75", 0.75, True), ("gt50", 0.5, False), ("gt25", 0.25, False))


def _stack_criteria(
    df: DataFrame, criteria: tuple[Criterion, ...], keep: list[str]
) -> DataFrame:
    """Long form: one row per input row and criterion, value cast to double."""
    pairs = ", ".join(f"'{c.column}', CAST(`{c.column}` AS DOUBLE)" for c in criteria)
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(criteria)}, {pairs}) AS (criterion, value)")


def _directions(criteria: tuple[Criterion, ...]) -> Column:
    """Column that is true when the current row's criterion ranks ascending."""
    expr = F.lit(None).cast("boolean")
    for c in criteria:
        expr = F.when(F.col("criterion") == c.column, F.lit(c.ascending)).otherwise(expr)
    return expr


def exclusive_prefix_sums(df: DataFrame, key_cols: list[str], order_col: str, count_col: str) -> DataFrame:
    """Add ``before``: the sum of ``count_col`` over earlier rows of the same key.

    Rows are range-partitioned on (key, ``order_col``; ascending, no nulls) and
    checkpointed; each partition's per-key totals are turned into offsets, and
    rows add their offset to a running sum inside their own partition, so no
    task ever holds more than one partition.
    """
    frame = (Window.unboundedPreceding, -1)
    tagged = checkpointed(
        df.repartitionByRange(*key_cols, order_col)
        .sortWithinPartitions(*key_cols, order_col)
        .withColumn("_pid", F.spark_partition_id())
    )
    totals = tagged.groupBy("_pid", *key_cols).agg(F.sum(count_col).alias("_part_total"))
    offsets = totals.select(
        "_pid",
        *key_cols,
        F.coalesce(
            F.sum("_part_total").over(Window.partitionBy(*key_cols).orderBy("_pid").rowsBetween(*frame)), F.lit(0)
        ).alias("_offset"),
    )
    inner = Window.partitionBy("_pid", *key_cols).orderBy(order_col).rowsBetween(*frame)
    local = tagged.withColumn("_local", F.coalesce(F.sum(count_col).over(inner), F.lit(0)))
    joined = local.join(offsets, ["_pid", *key_cols])
    return joined.withColumn("before", (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_pid", "_local", "_offset"
    )


def value_histogram(
    df: DataFrame, criteria: tuple[Criterion, ...] = presets.CRITERIA, group_cols: list[str] | None = None
) -> DataFrame:
    """Rows per (group, criterion, value), with rows strictly before and n.

    ``before`` follows Spark's default null order: nulls first when
    ascending and last when descending, with ties sharing the lower rank.
    The running sums over values are exact at any number of distinct values
    (see ``exclusive_prefix_sums``).
    """
    group_cols = list(group_cols or [])
    part = [*group_cols, "criterion"]
    stacked = _stack_criteria(df, criteria, group_cols)
    hist = checkpointed(stacked.groupBy(*part, "value").agg(F.count(F.lit(1)).cast("long").alias("cnt")))
    sizes = hist.groupBy(*part).agg(
        F.sum("cnt").alias("n"), F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(0)).alias("n_null")
    )
    lt = exclusive_prefix_sums(hist.where(F.col("value").isNotNull()), part, "value", "cnt")
    nulls = hist.where(F.col("value").isNull()).withColumn("before", F.lit(0).cast("long"))
    with_lt = lt.unionByName(nulls).join(sizes, part)
    asc = _directions(criteria)
    non_null = F.col("n") - F.col("n_null")
    before = (
        F.when(asc & F.col("value").isNull(), F.lit(0))
        .when(asc, F.col("n_null") + F.col("before"))
        .when(F.col("value").isNull(), non_null)
        .otherwise(non_null - F.col("before") - F.col("cnt"))
    )
    return with_lt.select(
        *part,
        "value",
        "cnt",
        asc.alias("ascending"),
        before.cast("long").alias("before"),
        F.col("n").cast("long").alias("n"),
    )


def _percent(before: Column, n: Column) -> Column:
    return F.when(n > 1, before.cast("double") / (n - 1).cast("double")).otherwise(F.lit(0.0))


def percent_rank_global(
    df: DataFrame,
    criteria: tuple[Criterion, ...] = presets.CRITERIA,
    key_cols: list[str] | None = None,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """One row per input row and criterion: keys, criterion, value and p.

    Equals ``percent_rank().over(Window.[partitionBy(group).]orderBy(c))``
    per criterion. The histogram is joined back null-safely.
    """
    key_cols = list(key_cols or ["url"])
    group_cols = list(group_cols or [])
    hist = value_histogram(df, criteria, group_cols).select(
        *group_cols, "criterion", F.col("value").alias("_hv"), _percent(F.col("before"), F.col("n")).alias("p")
    )
    stacked = _stack_criteria(df, criteria, [*dict.fromkeys(key_cols + group_cols)])
    # Stored, so that Spark knows how small it is and leaves the rows where they are.
    small = stored(hist, "value-ranks")
    cond = [stacked["criterion"] == small["criterion"], stacked["value"].eqNullSafe(small["_hv"])]
    cond += [stacked[g].eqNullSafe(small[g]) for g in group_cols]
    joined = stacked.join(small, cond, "inner")
    return joined.select(
        *[stacked[k] for k in dict.fromkeys(key_cols + group_cols)],
        stacked["criterion"],
        stacked["value"],
        small["p"],
    )


def bucket_rows(ranks: DataFrame, kind: str) -> DataFrame:
    """``url, criterion, p, bucket`` for rows of percent ranks."""
    return ranks.select("url", "criterion", "p", bucket_by_name(F.col("p"), kind).alias("bucket"))


def rank_thresholds(
    df: DataFrame, criteria: tuple[Criterion, ...] = presets.CRITERIA, group_cols: list[str] | None = None
) -> DataFrame:
    """Per (group, criterion) the value thresholds of the three bucket tests.

    For an ascending criterion, ``t_ge75`` is the smallest value whose
    percent rank is at least 0.75, so a row passes exactly when its value is
    at least ``t_ge75``; descending criteria use the largest such value and
    ``<=``. A null threshold means no row passes. ``null_*`` hold the test
    results for a null value.
    """
    group_cols = list(group_cols or [])
    hist = value_histogram(df, criteria, group_cols).withColumn(
        "p", _percent(F.col("before"), F.col("n"))
    )
    aggs = []
    for name, edge, inclusive in _TESTS:
        passes = (F.col("p") >= edge) if inclusive else (F.col("p") > edge)
        hit = F.when(passes & F.col("value").isNotNull(), F.col("value"))
        aggs.append(F.when(F.first("ascending"), F.min(hit)).otherwise(F.max(hit)).alias(f"t_{name}"))
        aggs.append(F.max(F.when(F.col("value").isNull(), passes)).alias(f"null_{name}"))
    return hist.groupBy(*group_cols, "criterion").agg(*aggs)


def _test_expr(value: Column, ascending: bool, threshold: Column, null_test: Column) -> Column:
    cmp = value >= threshold if ascending else value <= threshold
    return F.when(value.isNull(), F.coalesce(null_test, F.lit(False))).otherwise(F.coalesce(cmp, F.lit(False)))


def _score_columns(criteria: tuple[Criterion, ...], thresholds: dict[str, dict[str, Column]]) -> dict[str, Column]:
    cols = {}
    for c in criteria:
        t = thresholds[c.column]
        v = F.col(c.column).cast("double")
        tests = [_test_expr(v, c.ascending, t[f"t_{n}"], t[f"null_{n}"]) for n, _, _ in _TESTS]
        cols[c.score_column] = bucket_from_tests(*tests, BUCKETS[c.buckets])
    return cols


def criterion_scores(
    df: DataFrame, criteria: tuple[Criterion, ...] = presets.CRITERIA, group_cols: list[str] | None = None
) -> DataFrame:
    """Add one ``<column>_s`` bucket score per criterion.

    Ranks are taken over all rows of ``df`` (per group when ``group_cols``
    is given). Globally, the ten thresholds are brought to the driver as
    literals (a few dozen numbers); per group, they form a table with one
    row per group that is joined on the group keys.
    """
    group_cols = list(group_cols or [])
    thr = rank_thresholds(df, criteria, group_cols)
    if not group_cols:
        rows = {r["criterion"]: r.asDict() for r in thr.collect()}
        lits = {
            c.column: {k: F.lit(rows.get(c.column, {}).get(k)) for n, _, _ in _TESTS for k in (f"t_{n}", f"null_{n}")}
            for c in criteria
        }
        for c in criteria:
            for n, _, _ in _TESTS:
                lits[c.column][f"t_{n}"] = lits[c.column][f"t_{n}"].cast("double")
                lits[c.column][f"null_{n}"] = lits[c.column][f"null_{n}"].cast("boolean")
        return df.withColumns(_score_columns(criteria, lits))
    wide = thr.groupBy(*group_cols).pivot("criterion", [c.column for c in criteria]).agg(
        *[F.first(f"t_{n}").alias(f"t_{n}") for n, _, _ in _TESTS],
        *[F.first(f"null_{n}").alias(f"null_{n}") for n, _, _ in _TESTS],
    )
    renamed = wide.select(
        *[F.col(g).alias(f"_g_{g}") for g in group_cols],
        *[F.col(f"`{c.column}_{k}`").alias(f"_{c.column}__{k}") for c in criteria for n, _, _ in _TESTS for k in (f"t_{n}", f"null_{n}")],
    )
    small = renamed
    joined = df.join(small, [df[g].eqNullSafe(small[f"_g_{g}"]) for g in group_cols], "left")
    cols = {
        c.column: {k: F.col(f"_{c.column}__{k}") for n, _, _ in _TESTS for k in (f"t_{n}", f"null_{n}")}
        for c in criteria
    }
    scored = joined.withColumns(_score_columns(criteria, cols))
    return scored.drop(*[c for c in small.columns])


def score_terms(terms: tuple[Term, ...] = presets.SCORE_TERMS) -> dict[str, Column]:
    """The weighted terms of the score by name, in the order they are added."""
    out = {}
    for t in terms:
        out[t.name] = F.lit(float(t.weight)) * F.col(f"{t.column}_s")
        if t.multiplier:
            out[t.name] = out[t.name] * F.col(f"{t.multiplier}_s")
    return out


def weighted_score(df: DataFrame, terms: tuple[Term, ...] = presets.SCORE_TERMS) -> DataFrame:
    """Add ``score``, the weighted sum of the criterion scores.

    The terms are added in the order given, so that equal scores are equal in
    double precision.
    """
    return df.withColumn("score", reduce(add, score_terms(terms).values()))


def score_breakdown(scored: DataFrame) -> DataFrame:
    """Each scored car's score split into its seven weighted terms; adding
    the terms left to right gives ``score`` exactly."""
    return scored.select("url", "name", "score", *[c.alias(n) for n, c in score_terms().items()])


def order_columns(columns: list[str] | None = None) -> list[Column]:
    """Score descending, url ascending, then the other record columns
    ascending with nulls first, so rows that compare equal are identical."""
    rest = [c for c in (columns or RECORD_COLUMNS) if c != "url"]
    return [F.col("score").desc(), F.col("url").asc(), *[F.col(c).asc_nulls_first() for c in rest]]


def sort_by_score(df: DataFrame) -> DataFrame:
    """Total order, best first (a distributed range-partitioned sort)."""
    return df.orderBy(*order_columns())


def top_k(df: DataFrame, k: int = presets.TOP_K) -> DataFrame:
    """The first ``k`` rows of the score order: a per-task top-k and a merge."""
    return df.orderBy(*order_columns()).limit(k)


def number_top_rows(df: DataFrame) -> DataFrame:
    """Add ``no`` (from 1) to an already bounded set of rows, such as a top-k."""
    w = Window.orderBy(*order_columns())
    return df.withColumn("no", F.row_number().over(w).cast("long"))


def rank_all_rows(df: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Add ``no`` to every row by the score order, without a single-task window.

    The rows are range-partitioned and sorted (by ``group_cols`` first when
    given, numbering each group from 1); each row is tagged with its
    partition and its position inside it, and the table is checkpointed so
    the positions are fixed. A group's rows inside one partition are
    contiguous, so a row's number is the group's rows in earlier
    partitions plus its distance from the group's first row in its own
    partition. The offsets table has one row per partition and group.
    """
    group_cols = list(group_cols or [])
    tagged = checkpointed(
        df.orderBy(*[F.col(g).asc_nulls_first() for g in group_cols], *order_columns())
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", *group_cols, "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off")
    )
    keys = [tagged["_pid"] == offsets["_pid"]] + [tagged[g].eqNullSafe(offsets[g]) for g in group_cols]
    joined = tagged.join(offsets, keys).select(tagged["*"], offsets["_first"], offsets["_off"])
    no = F.col("_off") + (F.col("_mid") - F.col("_first")) + 1
    return joined.withColumn("no", no.cast("long")).drop("_pid", "_mid", "_off", "_first")


def _required_ranks(n: int) -> dict[str, int]:
    """Rows that must come strictly before a value for each bucket test."""
    import math

    return {
        "ge75": math.ceil(0.75 * (n - 1)),
        "gt50": math.floor(0.5 * (n - 1)) + 1,
        "gt25": math.floor(0.25 * (n - 1)) + 1,
    }


def approx_criterion_scores(
    df: DataFrame,
    criteria: tuple[Criterion, ...] = presets.CRITERIA,
    accuracy: int = 10000,
) -> DataFrame:
    """Bucket scores from approximate percent ranks, without a sort or join.

    A test such as ``p >= 0.75`` holds exactly when at least ``r`` rows come
    strictly before the value, that is when the value exceeds the ``r``-th
    smallest one. After counting the rows, one aggregation asks a
    ``percentile_approx`` sketch per criterion (descending criteria on the
    negated value) for the three needed ranks. The sketch's rank error is
    at most ``n / accuracy``, so a percent rank is off by about 0.0001 and
    only rows that close to a bucket edge can change bucket. The sketches
    are bounded summaries whatever the size of the table, and the scoring
    itself is a projection. Criterion columns are expected to be non-null,
    as after the shortlist.
    """
    n = df.count()
    ranks = _required_ranks(n)
    tests_wanted = [name for name, _, _ in _TESTS]
    probs = [min(1.0, max(ranks[name], 1) / n) if n else 0.0 for name in tests_wanted]
    aggs = []
    for c in criteria:
        v = F.col(c.column).cast("double")
        aggs.append(F.percentile_approx(v if c.ascending else -v, probs, accuracy).alias(c.column))
    row = df.agg(*aggs).collect()[0] if n > 1 else None
    cols = {}
    for c in criteria:
        v = F.col(c.column).cast("double")
        tests = []
        for i, name in enumerate(tests_wanted):
            if row is None or row[c.column] is None:
                tests.append(F.lit(False))
                continue
            if ranks[name] <= 0:
                tests.append(v.isNotNull())
                continue
            q = float(row[c.column][i])
            test = v > F.lit(q) if c.ascending else v < F.lit(-q)
            tests.append(F.coalesce(test, F.lit(False)))
        cols[c.score_column] = bucket_from_tests(*tests, BUCKETS[c.buckets])
    return df.withColumns(cols)


def rank_sensitivity(scored: DataFrame) -> DataFrame:
    """For every scored car and weighted term, its position without that term.

    Each car keeps its position ``no`` in the full score order; for each of
    the seven terms the score is recomputed without it (the other terms
    added in their usual order) and every car is numbered again with the
    same distributed numbering as ``rank_all_rows``, grouped by term so one
    sort serves all seven. ``moved`` is
    ``no - no_without``: how many places the car would gain without the
    term, so a large negative value marks a term that lifts the car.
    """
    numbered = rank_all_rows(scored)
    terms = score_terms()
    variants = None
    for name in terms:
        rest = [c for n, c in terms.items() if n != name]
        without = rest[0]
        for c in rest[1:]:
            without = without + c
        variant = numbered.select(
            *RECORD_COLUMNS,
            F.lit(name).alias("term"),
            F.col("no").alias("no_with"),
            F.col("score").alias("score_with"),
            without.alias("score"),
        )
        variants = variant if variants is None else variants.unionByName(variant)
    # One distributed sort numbers all seven variants, each from 1.
    out = rank_all_rows(variants, group_cols=["term"]).select(
        F.col("no_with").alias("no"),
        "url",
        "name",
        "term",
        F.col("score_with").alias("score"),
        F.col("score").alias("score_without"),
        F.col("no").alias("no_without"),
    )
    return out.withColumn("moved", F.col("no") - F.col("no_without"))
