"""Shortlist, percent ranks, buckets, score, ordering and the flagship report."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from specrank import presets
from specrank.functions.buckets import bucket, bucket_flat, bucket_standard, bucket_zero_floor
from specrank.operators import filters, ranking
from specrank.oracles import oracle_sql
from specrank.plans import report as report_plans
from specrank.presets import Criterion
from specrank.schema import RECORD_COLUMNS, RECORD_SCHEMA
from specrank.sources import tables

from .compare import same_bag, spark_rows, bag_diff


def _cars(spark, folder):
    return tables.car_records(spark, folder)


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root, "odd")):
        odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _window_scores(df, criteria=presets.CRITERIA):
    """Reference: the built-in global percent_rank window per criterion."""
    out = df
    for c in criteria:
        order = F.col(c.column).asc() if c.ascending else F.col(c.column).desc()
        p = F.percent_rank().over(Window.orderBy(order))
        out = out.withColumn(c.score_column, bucket(p, presets.BUCKETS[c.buckets]))
    return out


def test_criterion_scores_equal_window_form(spark, sf01):
    sl = filters.shortlist(_cars(spark, sf01))
    got = spark_rows(ranking.criterion_scores(sl))
    exp = spark_rows(_window_scores(sl))
    assert same_bag(got, exp), bag_diff(got, exp)


def test_percent_rank_global_equals_window(spark, sf01):
    sl = filters.shortlist(_cars(spark, sf01))
    got = ranking.percent_rank_global(sl)
    rows = []
    for c in presets.CRITERIA:
        order = F.col(c.column).asc() if c.ascending else F.col(c.column).desc()
        rows.append(
            sl.select(
                "url",
                F.lit(c.column).alias("criterion"),
                F.col(c.column).cast("double").alias("value"),
                F.percent_rank().over(Window.orderBy(order)).alias("p"),
            )
        )
    exp = rows[0]
    for r in rows[1:]:
        exp = exp.unionByName(r)
    assert same_bag(spark_rows(got), spark_rows(exp))


# Hand-worked ranks: (values, ascending, percent ranks, standard buckets).
RANK_CASES = [
    ([1, 2, 3, 4, 5], True, [0, 0.25, 0.5, 0.75, 1], [0.75, 0.75, 1, 1.5, 1.5]),
    ([1, 2, 2, 3], True, [0, 1 / 3, 1 / 3, 1], [0.75, 1, 1, 1.5]),
    ([1, 2, 3, 4], False, [1, 2 / 3, 1 / 3, 0], [1.5, 1.25, 1, 0.75]),
    ([7], True, [0], [0.75]),
    ([3, 3, 3], False, [0, 0, 0], [0.75, 0.75, 0.75]),
]


@pytest.mark.parametrize("values,ascending,ranks,buckets", RANK_CASES)
def test_hand_worked_ranks(spark, values, ascending, ranks, buckets):
    df = spark.createDataFrame([(f"u{i}", float(v)) for i, v in enumerate(values)], "url string, x double")
    crit = (Criterion("x", ascending, "standard"),)
    p = {r["url"]: r["p"] for r in ranking.percent_rank_global(df, crit).collect()}
    assert [round(p[f"u{i}"], 12) for i in range(len(values))] == [round(r, 12) for r in ranks]
    s = {r["url"]: r["x_s"] for r in ranking.criterion_scores(df, crit).collect()}
    assert [s[f"u{i}"] for i in range(len(values))] == buckets


def test_bucket_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.25,), (0.2500001,), (0.5,), (0.5000001,), (0.75,), (0.7499999,), (1.0,), (None,)], "p double")
    got = [
        (r[0], r[1], r[2], r[3])
        for r in df.select("p", bucket_standard(F.col("p")), bucket_flat(F.col("p")), bucket_zero_floor(F.col("p"))).collect()
    ]
    assert got == [
        (0.0, 0.75, 0.8, 0.0),
        (0.25, 0.75, 0.8, 0.0),
        (0.2500001, 1.0, 0.9, 1.0),
        (0.5, 1.0, 0.9, 1.0),
        (0.5000001, 1.25, 1.0, 1.25),
        (0.75, 1.5, 1.1, 1.5),
        (0.7499999, 1.25, 1.0, 1.25),
        (1.0, 1.5, 1.1, 1.5),
        (None, 0.75, 0.8, 0.0),
    ]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=6)), min_size=1, max_size=40),
    ascending=st.booleans(),
    parts=st.integers(min_value=1, max_value=5),
)
def test_histogram_ranks_equal_window_any_partitioning(spark, values, ascending, parts):
    rows = [(f"u{i:03d}", None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "url string, x double").repartition(parts)
    crit = (Criterion("x", ascending, "flat"),)
    got = {r["url"]: r["p"] for r in ranking.percent_rank_global(df, crit).collect()}
    order = F.col("x").asc() if ascending else F.col("x").desc()
    exp = {r["url"]: r["p"] for r in df.select("url", F.percent_rank().over(Window.orderBy(order)).alias("p")).collect()}
    assert got.keys() == exp.keys()
    assert all(abs(got[k] - exp[k]) < 1e-12 for k in got)
    scores = {r["url"]: r["x_s"] for r in ranking.criterion_scores(df, crit).collect()}
    exp_scores = {
        r["url"]: r["s"]
        for r in df.select("url", bucket_flat(F.percent_rank().over(Window.orderBy(order))).alias("s")).collect()
    }
    assert scores == exp_scores


def _scored(spark, folder):
    return report_plans.scored_shortlist(_cars(spark, folder))


def test_rank_all_rows_equals_row_number(spark, sf01):
    scored = _scored(spark, sf01).repartition(7)
    got = {(r["url"], r["no"]) for r in ranking.rank_all_rows(scored).select("url", "no").collect()}
    w = Window.orderBy(*ranking.order_columns())
    exp = {(r["url"], r["no"]) for r in scored.select("url", F.row_number().over(w).alias("no")).collect()}
    assert got == exp


def test_rank_all_rows_numbers_repeats_consecutively(spark):
    rows = [tuple([f"u{i % 3}"] + [None] * 21) for i in range(9)]
    df = spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("score", F.lit(1.0))
    got = sorted((r["url"], r["no"]) for r in ranking.rank_all_rows(df.repartition(4)).collect())
    assert [n for _, n in got] == list(range(1, 10))
    assert [u for u, _ in got] == ["u0"] * 3 + ["u1"] * 3 + ["u2"] * 3


def test_weighted_score_range_and_single_car(spark, sf01):
    scored = _scored(spark, sf01)
    lo, hi = scored.agg(F.min("score"), F.max("score")).first()
    assert 6.9 <= lo <= hi <= 18.225
    one = _cars(spark, sf01).join(filters.shortlist(_cars(spark, sf01)).select("url").limit(1), "url")
    rep = report_plans.ranked_shortlist(one).collect()
    assert len(rep) == 1 and rep[0]["score"] == "6.90" and rep[0]["no"] == 1


def test_empty_shortlist_gives_empty_report(spark):
    empty = spark.createDataFrame([], RECORD_SCHEMA)
    assert report_plans.ranked_shortlist(empty).collect() == []


def test_shortlist_rejections_brute_force(spark, sf01):
    cars = _cars(spark, sf01)
    got = {r["condition"]: (r["failed"], r["only_reason"]) for r in filters.shortlist_rejections(cars).collect()}
    conds = filters.shortlist_conditions()
    assert len(got) == 28
    flags = cars.select(*[(~c.passes).alias(c.name) for c in conds]).collect()
    for c in conds:
        failed = sum(1 for r in flags if r[c.name])
        only = sum(1 for r in flags if r[c.name] and sum(bool(x) for x in r) == 1)
        assert got[c.name] == (failed, only), c.name


def _formatted_plan(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_filter_pushdown_and_no_python_in_flagship(spark, sf01):
    plan = _formatted_plan(spark, report_plans.ranked_shortlist(_cars(spark, sf01)))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for fragment in ("EqualTo(seats,5)", "LessThanOrEqual(cc,1850)", "Not(StringContains(name,Sedan))", "GreaterThanOrEqual(vmax,180)"):
        assert fragment in pushed
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "PythonMapInArrow"):
        assert node not in plan
    assert "TakeOrderedAndProject" in plan


def test_per_site_ranking_equals_global_for_one_site(spark, sf01):
    cars = _cars(spark, sf01)
    per_site = spark_rows(report_plans.ranked_shortlist_per_site(cars).drop("site").orderBy("no"))
    overall = spark_rows(report_plans.ranked_shortlist(cars))
    assert per_site == overall


def test_per_site_ranking_separates_sites(spark, sf01):
    cars = _cars(spark, sf01)
    other = cars.withColumn("url", F.regexp_replace("url", "^https://[^/]+", "https://other.example"))
    both = report_plans.ranked_shortlist_per_site(cars.unionByName(other))
    counts = {r["site"]: r["count"] for r in both.groupBy("site").count().collect()}
    single = report_plans.ranked_shortlist(cars).count()
    assert sorted(counts.values()) == [single, single]


def test_approx_scores_differ_only_near_edges(spark, sf01):
    sl = filters.shortlist(_cars(spark, sf01))
    approx = {r["url"]: r for r in ranking.approx_criterion_scores(sl).collect()}
    ranks = ranking.percent_rank_global(sl).collect()
    exact = {r["url"]: r for r in ranking.criterion_scores(sl).collect()}
    for r in ranks:
        sc = f"{r['criterion']}_s"
        if approx[r["url"]][sc] != exact[r["url"]][sc]:
            assert min(abs(r["p"] - e) for e in (0.25, 0.5, 0.75)) <= 0.005


def test_record_columns_kept_in_scores(spark, sf01):
    out = ranking.criterion_scores(filters.shortlist(_cars(spark, sf01)))
    assert out.columns[:22] == RECORD_COLUMNS


def test_distributed_prefix_sums_equal_window(spark):
    import random

    rnd = random.Random(7)
    rows = [(k, float(v), rnd.randint(1, 5)) for k in ("a", "b", "c") for v in rnd.sample(range(5000), 400)]
    df = spark.createDataFrame(rows, "k string, v double, c long").repartition(5)
    got = {(r["k"], r["v"]): r["before"] for r in ranking.exclusive_prefix_sums(df, ["k"], "v", "c").collect()}
    exp = {}
    for k in ("a", "b", "c"):
        total = 0
        for _, v, c in sorted(r for r in rows if r[0] == k):
            exp[(k, v)] = total
            total += c
    assert got == exp


def test_score_breakdown_adds_up(spark, sf01):
    rows = ranking.score_breakdown(_scored(spark, sf01)).collect()
    assert rows
    for r in rows:
        total = r["year_from_term"]
        for t in ("weight_term", "acc_term", "cc_term", "fuel_term", "trunk_term", "rating_term"):
            total += r[t]
        assert total == r["score"]
        assert 1.8 - 1e-9 <= r["fuel_term"] <= 4.95 + 1e-9 and 2.1 - 1e-9 <= r["rating_term"] <= 5.775 + 1e-9


def test_ranking_plans_never_gather_rows_into_one_partition(spark, sf01):
    cars = _cars(spark, sf01)
    plans = {
        "report": report_plans.ranked_shortlist(cars),
        "per_site": report_plans.ranked_shortlist_per_site(cars),
        "scores": ranking.criterion_scores(filters.shortlist(cars)),
        "approx": ranking.approx_criterion_scores(filters.shortlist(cars)),
    }
    for name, df in plans.items():
        assert "SinglePartition" not in _formatted_plan(spark, df), name
    # The full numbering (not checked here) sends only its offsets table,
    # one row per partition, through a single task.


def test_rank_sensitivity_brute_force(spark, sf01):
    from collections import Counter

    scored = _scored(spark, sf01)
    got = ranking.rank_sensitivity(scored).collect()
    terms = list(ranking.score_terms())
    rows = [r.asDict() for r in scored.select("*", *[c.alias(n) for n, c in ranking.score_terms().items()]).collect()]
    rest = [c for c in RECORD_COLUMNS if c != "url"]

    def key(r, score):
        return (-score, r["url"], *[(0,) if r[c] is None else (1, r[c]) for c in rest])

    expected = Counter()
    for t in terms:
        others = [x for x in terms if x != t]
        scores = []
        for r in rows:
            s = r[others[0]]
            for x in others[1:]:
                s = s + r[x]
            scores.append(s)
        order = sorted(range(len(rows)), key=lambda i: key(rows[i], scores[i]))
        for pos, i in enumerate(order, start=1):
            expected[(rows[i]["url"], t, pos)] += 1
    assert Counter((r["url"], r["term"], r["no_without"]) for r in got) == expected
    assert all(r["moved"] == r["no"] - r["no_without"] for r in got)
    assert len(got) == len(rows) * len(terms)


def test_grouped_numbering_equals_row_number_per_group(spark, sf01):
    scored = _scored(spark, sf01)
    groups = scored.withColumn("g", F.when(F.col("doors") == 5, F.lit("five")).when(F.col("hp") > 100, F.lit("strong")))
    groups = groups.unionByName(groups.where(F.col("g") == "five").limit(3)).repartition(6)
    got = sorted((r["g"], r["url"], r["no"]) for r in ranking.rank_all_rows(groups, group_cols=["g"]).collect())
    w = Window.partitionBy("g").orderBy(*ranking.order_columns())
    exp = sorted((r["g"], r["url"], r["no"]) for r in groups.select("g", "url", F.row_number().over(w).alias("no")).collect())
    assert got == exp
