"""Model overview, unbeaten cars, repeated cars, fuel estimates and custom rankings."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from specrank import jobs, presets
from specrank.operators.filters import shortlist
from specrank.operators.fuel_estimate import estimate_fuel_use
from specrank.operators.overview import model_overview
from specrank.operators.same_cars import COMPARED, same_car_groups
from specrank.operators.unbeaten import LESS_IS_BETTER, MORE_IS_BETTER, unbeaten, unbeaten_cars
from specrank.plans.report import ranked_shortlist
from specrank.schema import RECORD_COLUMNS, RECORD_SCHEMA
from specrank.sources.tables import car_records
from tests.compare import same_bag, spark_rows

SITE = "https://kat.example/dane-techniczne"


def _cars(spark, rows: list[dict]):
    """Made-up car records; columns that a row doesn't name are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in RECORD_COLUMNS) for r in rows], RECORD_SCHEMA)


def test_overview_pools_cars_not_means(spark):
    a = {"url": f"{SITE}/b/m1/e1/", "fuel_avg": 6.0, "fuel_reports_count": 1, "rating": 4.0, "rating_count": 0}
    rows = [
        a, a,
        {"url": f"{SITE}/b/m1/e2/", "fuel_avg": 8.0, "fuel_reports_count": 3, "rating_count": 7},
        {"url": f"{SITE}/b/m2/e3/", "fuel_avg": 10.0, "fuel_reports_count": 4, "rating": 5.0, "rating_count": 2},
        {"url": "https://kat.example"},
    ]
    site = "https://kat.example"
    assert set(spark_rows(model_overview(_cars(spark, rows)))) == {
        (site, "b", "m1", 2, 4, 7.5, 0, None),
        (site, "b", "m2", 1, 4, 10.0, 2, 5.0),
        (site, "", "", 1, 0, None, 0, None),
        (site, "b", None, 3, 8, 8.75, 2, 5.0),
        (site, "", None, 1, 0, None, 0, None),
        (site, None, None, 4, 8, 8.75, 2, 5.0),
    }


@pytest.mark.parametrize("block", [50_000, 7])
def test_unbeaten_cars_match_all_pairs(spark, block):
    rng = random.Random(3)
    criteria = [*LESS_IS_BETTER, *MORE_IS_BETTER]
    rows = [{"url": f"u{i % 50}", **{c: rng.randint(1, 4) for c in criteria}} for i in range(60)]
    rows = [r | {c: float(r[c]) for c in ("fuel_avg", "acc", "rating")} for r in rows + rows[:5]]

    def beats(a, b):
        pairs = [(a[c], b[c]) for c in LESS_IS_BETTER] + [(b[c], a[c]) for c in MORE_IS_BETTER]
        return all(x <= y for x, y in pairs) and any(x < y for x, y in pairs)

    expected = [r for r in rows if not any(beats(o, r) for o in rows)]
    got = spark_rows(unbeaten_cars(_cars(spark, rows), block))
    assert same_bag(got, spark_rows(_cars(spark, expected)))
    assert len(expected) < len(rows)


def test_unbeaten_points_of_nothing():
    assert unbeaten(np.zeros((0, 3))).tolist() == []


def _groups(rows: list[dict]) -> set[tuple]:
    """All pairs compared, then links followed."""

    def match(a, b):
        values = [(a.get(c) or None, b.get(c) or None) for c in COMPARED]
        return a["name"] and a["name"] == b["name"] and all(x is None or y is None or x == y for x, y in values)

    near = defaultdict(set)
    for a in rows:
        for b in rows:
            if match(a, b):
                near[a["url"]].add(b["url"])
    out = set()
    for start in near:
        seen, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        if len(seen) > 1:
            out.add((start, min(seen), len(seen)))
    return out


def test_same_cars_match_all_pairs(spark):
    rng = random.Random(5)
    rows = [
        {
            "url": f"{SITE}/b/m/e{rng.randint(0, 60):02}/", "name": rng.choice(["", *"ABCDEFGHIJKL"]),
            "doors": rng.choice([None, 3, 5]), "cc": rng.choice([None, 1200, 1400, 1600]),
            "acc": rng.choice([None, 9.5, 10.5]), "fuel": rng.choice(["", "diesel", "benzynowy"]), "hp": rng.randint(1, 3),
        }
        for _ in range(70)
    ]
    expected = _groups(rows)
    assert set(spark_rows(same_car_groups(_cars(spark, rows)))) == expected
    assert len({e[1] for e in expected}) > 3


def test_long_chain_of_same_cars(spark):
    # Neighbours share a car description; each URL also holds the next one's.
    rows = [{"url": f"{SITE}/{i + d:03}/", "name": f"n{i}", "doors": 5, "fuel": ""} for i in range(40) for d in (0, 1)]
    assert set(spark_rows(same_car_groups(_cars(spark, rows)))) == {
        (f"{SITE}/{i:03}/", f"{SITE}/000/", 41) for i in range(41)
    }


def test_estimates_ignore_their_own_url(spark, sf01):
    cars = car_records(spark, sf01)
    rows = [r.asDict() for r in cars.collect()]
    first = {r["url"]: r["estimate"] for r in estimate_fuel_use(cars).collect()}
    known = [r for r in rows if r["fuel_avg"] is not None]
    mean = sum(r["fuel_avg"] for r in known) / len(known)
    error = sum(abs(first[r["url"]] - r["fuel_avg"]) for r in known)
    assert error <= 0.85 * sum(abs(mean - r["fuel_avg"]) for r in known)
    url = known[0]["url"]
    changed = [r | {"fuel_avg": 90.0} if r["url"] == url else r for r in rows]
    again = {r["url"]: r["estimate"] for r in estimate_fuel_use(_cars(spark, changed)).collect()}
    assert again[url] == pytest.approx(first[url], abs=1e-6)


def test_estimates_of_few_cars(spark):
    def estimates(*rows):
        return spark_rows(estimate_fuel_use(_cars(spark, [{"url": u, "fuel_avg": f, "fuel": ""} for u, f in rows])))

    assert estimates(("a", 5.0), ("a", 7.0)) == [("a", 5.0, None), ("a", 7.0, None)]
    assert same_bag(estimates(("a", 5.0), ("b", None), (None, None)), [("a", 5.0, None), ("b", None, 5.0), (None, None, 5.0)])
    assert estimates() == []


def test_ranking_by_own_conditions_and_weights(spark):
    car = {"fuel": "diesel", "seats": 5, "trunk": 450, "rating_count": 9, "fuel_reports_count": 9, "rating": 4.0, "fuel_avg": 5.0}
    rows = [
        car | {"url": "old", "name": "Kombi", "year_from": 1999},
        car | {"url": "new", "name": "Kombi", "year_from": 2015},
        car | {"url": "frugal", "name": "x", "year_from": 1999, "fuel_avg": 4.0},
        car | {"url": "small", "name": "x", "year_from": 2015, "trunk": 399},
        car | {"url": "unknown year", "name": "x"},
    ]
    got = ranked_shortlist(_cars(spark, rows), presets.ROOMY_DIESELS, ["url"]).collect()
    # Only the best value of a criterion has percent rank 1 here; all others have 0.
    # 4 * 0.75 * 0.8 + 2 * 0.75 * 0.8 + 2 * 0 + 0.75 = 4.35
    assert [(r["no"], r["url"], r["score"]) for r in got] == [(1, "frugal", "6.75"), (2, "new", "5.10"), (3, "old", "4.35")]


def test_ranking_defaults_are_the_shortlist(spark, sf01):
    cars = car_records(spark, sf01)
    own = ranked_shortlist(cars, presets.Ranking(top_k=7))
    assert spark_rows(own) == spark_rows(jobs.ranked_shortlist(spark, sf01))[:7]
    assert shortlist(cars).count() > 7
