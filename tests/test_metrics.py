"""Evaluation metrics, thresholds and the global rank helper."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from spendcast.operators import evaluation as ev


def scored(spark, rows, with_country=False):
    if with_country:
        return spark.createDataFrame(rows, "CustomerID bigint, p double, y double, country string")
    return spark.createDataFrame(rows, "CustomerID bigint, p double, y double")


def test_worked_gini_example(spark):
    df = scored(spark, [(1, 0.1, 0.0), (2, 0.4, 0.0), (3, 0.35, 1.0), (4, 0.8, 1.0)])
    r = ev.gini(df).first()
    assert r.n == 4 and r.gini == pytest.approx(0.5)
    # Removing the +1/n bias of this definition gives 0.25 for the same rows.
    assert r.gini - 1 / r.n == pytest.approx(0.25)


def test_mean_predictor(spark):
    df = scored(spark, [(1, 2.25, 1.0), (2, 2.25, 2.0), (3, 2.25, 3.0), (4, 2.25, 3.0)]).withColumn(
        "split", F.lit("test"))
    r = ev.holdout_metrics(df).first()
    assert r.rmse == pytest.approx(math.sqrt(0.6875))
    assert r.gini == pytest.approx(0.25)


@pytest.mark.parametrize("rows,expected", [
    ([], 0.0),
    ([(1, 1.0, 0.0), (2, 2.0, 0.0)], 0.0),
    ([(1, 3.0, 5.0)], 1.0),
    ([(1, 1.0, 1.0), (2, 1.0, 2.0), (3, 1.0, 3.0)], 1 / 3),
])
def test_gini_edges(spark, rows, expected):
    assert ev.gini(scored(spark, rows)).first().gini == pytest.approx(expected)


def brute_gini(rows):
    n, s = len(rows), sum(y for _, _, y in rows)
    if n == 0 or s == 0:
        return 0.0
    ry = 0.0
    for _, p, y in rows:
        greater = sum(1 for _, q, _ in rows if q > p)
        equal = sum(1 for _, q, _ in rows if q == p)
        ry += (greater + (equal + 1) / 2) * y
    return 2 * ((n + 1) * s - ry) / (n * s) - 1


def test_gini_matches_brute_force_and_is_rank_invariant(spark):
    rnd = random.Random(7)
    rows = [(i, float(rnd.randint(0, 30)), float(rnd.randint(0, 9))) for i in range(300)]
    df = scored(spark, rows)
    g = ev.gini_table(df)
    assert g.first().gini == pytest.approx(brute_gini(rows), rel=1e-12)
    moved = df.withColumn("p", F.exp(F.col("p") / 10) * 3 + 1)
    assert ev.gini(moved).first().gini == pytest.approx(brute_gini(rows), rel=1e-12)


def test_cumulative_gains(spark):
    df = scored(spark, [(1, 1.0, 1.0), (2, 3.0, 2.0), (3, 3.0, 3.0), (4, 0.0, 4.0)])
    rows = {r.CustomerID: r for r in ev.cumulative_gains(df).collect()}
    assert [rows[k].rank for k in (2, 3, 1, 4)] == [1, 2, 3, 4]
    assert rows[4].cum_share == pytest.approx(1.0) and rows[2].cum_share == pytest.approx(0.2)
    zero = scored(spark, [(1, 1.0, 0.0)])
    assert ev.cumulative_gains(zero).first().cum_share is None


@pytest.mark.parametrize("n,expected", [(0, 0), (1, 1), (5, 1), (15, 3), (16, 4), (1496, 300)])
def test_exact_test_size(n, expected):
    assert ev.test_count(n) == expected


def test_split_sizes_survive_repartitioning(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "CustomerID")
    a = ev.assign_split(df.repartition(13))
    b = ev.assign_split(df.coalesce(1))
    assert a.where("split = 'test'").count() == 200
    assert sorted(a.collect()) == sorted(b.collect())


def test_overfitting_and_thresholds(spark):
    rows = [(1, 0.0, 5.0, "train"), (2, 0.0, -5.0, "train"), (3, 0.0, 6.0, "test")]
    df = spark.createDataFrame(rows, "CustomerID bigint, p double, y double, split string")
    r = ev.overfitting_check(df).first()
    assert r.ratio == 1.2 and r.overfitting is False
    worse = df.withColumn("y", F.when(F.col("split") == "test", F.lit(6.5)).otherwise(F.col("y")))
    assert ev.overfitting_check(worse).first().overfitting is True
    none = spark.createDataFrame([(1, 1.0, 1.0, "train")], "CustomerID bigint, p double, y double, split string")
    assert ev.overfitting_check(none).first().overfitting is True


def test_release_gate_boundaries():
    assert ev.release_gate(250.0, 0.3, True)["accepted"] is True
    assert ev.release_gate(250.0001, 0.3, True)["accepted"] is False
    assert ev.release_gate(100.0, 0.2999, True)["accepted"] is False
    assert ev.release_gate(100.0, 0.5, False)["accepted"] is False
    assert ev.release_gate(float("nan"), 0.5, True)["accepted"] is False
    assert ev.release_gate(None, 0.5, True)["accepted"] is False


def test_disparate_impact(spark):
    df = scored(spark, [(1, 8.0, 0.0, "DE"), (2, 10.0, 0.0, "FR"), (3, 5.0, 0.0, None)], with_country=True)
    r = ev.disparate_impact(df).first()
    assert (r.min_group, r.max_group, r.ratio, r.passed) == ("DE", "FR", 0.8, False)
    neg = scored(spark, [(1, -8.0, 0.0, "DE"), (2, -10.0, 0.0, "FR")], with_country=True)
    assert ev.disparate_impact(neg).first().passed is False
    tie = ev.disparate_impact(scored(spark, [(1, 5.0, 0.0, "FR"), (2, 5.0, 0.0, "AT")], with_country=True)).first()
    assert (tie.min_group, tie.max_group, tie.ratio, tie.passed) == ("AT", "AT", 1.0, True)


def test_critical_slice(spark):
    df = scored(spark, [(1, 1.0, 1.0, "FR")], with_country=True)
    r = ev.critical_slice_check(df, "DE").first()
    assert (r.value, r.n, r.gini, r.passed) == ("DE", 0, None, None)
    r = ev.critical_slice_check(df, "FR").first()
    assert (r.n, r.gini, r.passed) == (1, 1.0, True)


def test_calibration_bins(spark):
    df = scored(spark, [(1, 0.0, 1.0), (2, 1.0, 2.0), (3, 10.0, 3.0), (4, 5.0, 4.0)])
    bins = {r.bin: r.n for r in ev.calibration_curve(df).collect()}
    assert bins == {0: 2, 4: 1, 9: 1}
    same = scored(spark, [(1, 2.0, 1.0), (2, 2.0, 2.0)])
    assert [(r.bin, r.n) for r in ev.calibration_curve(same).collect()] == [(0, 2)]


def test_regression_suite(spark):
    cases = spark.createDataFrame([(1, 10.0, 1.0), (2, 10.0, 1.0), (3, 10.0, 1.0)],
                                  "CustomerID bigint, expected_clv double, tolerance double")
    preds = spark.createDataFrame([(1, 10.5), (2, 12.0), (3, float("nan"))], "CustomerID bigint, p double")
    r = ev.regression_suite(cases, preds).first()
    assert (r.cases, r.passed, r.bugs_reintroduced, r.missing, r.verdict) == (3, 1, 1, 1, "failed")
    empty = ev.regression_suite(cases.where("false"), preds).first()
    assert empty.verdict == "skipped"
