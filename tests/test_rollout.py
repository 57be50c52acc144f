"""A/B assignment, shadow check, canary lists and drift."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from spendcast.operators import drift as dr
from spendcast.operators import experiments as ex


def scores(spark, rows):
    return spark.createDataFrame(rows, "CustomerID bigint, p double")


def test_ab_assignment_is_seeded_and_balanced(spark):
    ids = spark.range(1, 20001).withColumnRenamed("id", "CustomerID")
    a = ex.ab_assignment(ids.repartition(7))
    b = ex.ab_assignment(ids.union(ids).coalesce(1))
    assert sorted(a.collect()) == sorted(b.collect())
    control = a.where(F.col("group") == "control").count()
    assert abs(control - 10000) < 400


def test_shadow_compare(spark):
    champ = scores(spark, [(1, 100.0), (2, 100.0)])
    r = ex.shadow_compare(champ, scores(spark, [(1, 114.0)])).first()
    assert r.passed is True and r.percent_diff == pytest.approx(0.14)
    assert ex.shadow_compare(champ, scores(spark, [(1, 115.0)])).first().passed is False
    neg = ex.shadow_compare(scores(spark, [(1, -5.0)]), scores(spark, [(1, -5.0)])).first()
    assert neg.percent_diff is None and neg.passed is False
    none = ex.shadow_compare(champ, scores(spark, [(1, float("nan"))])).first()
    assert none.challenger_mean is None and none.passed is False


def test_top_customers_ties_and_short_runs(spark):
    s = scores(spark, [(5, 10.0), (3, 10.0), (4, 9.0), (1, 1.0)])
    top = [(r.CustomerID, r.rank) for r in ex.top_customers(s, 2).orderBy("rank").collect()]
    assert top == [(3, 1), (5, 2)]
    assert ex.top_customers(s, 100).count() == 4


@pytest.mark.parametrize("values", [lambda r: r.random() ** 9 * 1e6, lambda r: r.randint(0, 3), lambda r: 7, lambda r: r.choice([-1e300, 0.5, 1e300, float("inf")])])
def test_top_customers_equal_sorting_everyone(spark, values):
    rng = random.Random(5)
    rows = [(i, float(values(rng))) for i in range(3000)]
    for n in (1, 40, 2999):
        top = sorted((r["rank"], r["CustomerID"], r["score"]) for r in ex.top_customers(scores(spark, rows), n).collect())
        assert top == [(k, i, p) for k, (p, i) in enumerate(sorted(((-p, i) for i, p in rows))[:n], 1) for p in [-p]]


def test_canary_lists(spark):
    champ = scores(spark, [(i, float(i)) for i in range(1, 41)])
    chall = scores(spark, [(i, float(100 - i)) for i in range(1, 41)])
    seg = ex.canary_segments(champ, chall, 20)
    counts = {r.segment: r["count"] for r in seg.groupBy("segment").count().collect()}
    assert counts == {"control": 20, "canary": 1}
    disjoint = ex.canary_segments(champ, scores(spark, [(40, 1000.0)]), 20, disjoint=True)
    control = {r.CustomerID for r in disjoint.where("segment = 'control'").collect()}
    assert 40 not in control and len(control) == 20


def test_psi(spark):
    base = scores(spark, [(i, float(i % 50)) for i in range(1000)])
    edges = dr.exact_edges(base)
    assert edges == [4.0, 9.0, 14.0, 19.0, 24.0, 29.0, 34.0, 39.0, 44.0]
    shares = dr.baseline_shares(base, edges)
    runs = base.select(F.lit("r").alias("run_id"), "CustomerID", "p",
                       F.current_timestamp().alias("scored_at"))
    same = dr.psi_by_run(runs, edges, shares).first()
    assert same.psi == pytest.approx(0.0, abs=1e-12)
    const = scores(spark, [(1, 3.0), (2, 3.0)])
    assert dr.exact_edges(const) == [3.0]


@pytest.mark.parametrize("psi,level", [(0.25, "medium"), (0.2501, "high"), (0.1, "none"), (0.11, "medium"),
                                       (None, "none")])
def test_severity(spark, psi, level):
    df = spark.createDataFrame([(psi,)], "psi double")
    assert df.select(dr.severity(F.col("psi"))).first()[0] == level
