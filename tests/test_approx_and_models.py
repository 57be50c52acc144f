"""Queries whose result is bounded rather than fixed: sketch-based drift and
quantiles, and the model-based jobs."""

from __future__ import annotations

import math
import os

import pytest

from oracle import duck
from spendcast.plans import drift, training

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_psi_within_tolerance(spark, tables_root, scale):
    d = os.path.join(tables_root, scale)
    exact = {r.run_id: r for r in drift.prediction_drift_monitor(spark, d).collect()}
    approx = {r.run_id: r for r in drift.approx_prediction_psi(spark, d).collect()}
    assert set(exact) == set(approx)
    for run, a in approx.items():
        e = exact[run]
        assert a.n == e.n
        if e.psi is None:
            assert a.psi is None
            continue
        assert abs(a.psi - e.psi) <= 0.01
        near = min(abs(e.psi - 0.1), abs(e.psi - 0.25)) <= 0.01
        assert near or a.severity == e.severity


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantile_ranks_within_one_percent(spark, tables_root, scale):
    d = os.path.join(tables_root, scale)
    con = duck(d)
    rows = con.sql("""
        SELECT run_id, list(p ORDER BY p) FROM (
          SELECT DISTINCT run_id, CustomerID, CLV_Prediction AS p FROM prediction_log)
        WHERE p IS NOT NULL AND NOT isnan(p) GROUP BY run_id""").fetchall()
    values = {run: ps for run, ps in rows}
    for r in drift.approx_score_quantiles(spark, d).collect():
        ps = values.get(r.run_id, [])
        assert r.n == len(ps)
        for q, got in ((0.01, r.p01), (0.1, r.p10), (0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not ps:
                assert got is None
                continue
            lo = sum(1 for v in ps if v < got) + 1
            hi = sum(1 for v in ps if v <= got)
            target = math.ceil(q * len(ps))
            assert lo - 0.01 * len(ps) - 1e-9 <= target <= hi + 0.01 * len(ps) + 1e-9


def test_model_jobs(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    same = training.model_roundtrip(spark, d)
    assert same.count() > 0 and same.where("NOT identical").count() == 0
    scored = training.train_gbt(spark, d, trees=10)
    assert scored.columns == ["CustomerID", "split", "target_12m_spend", "CLV_Prediction"]
    r = training.robustness_check(spark, d, trees=10).first()
    assert r.clean_rmse is not None and r.noisy_rmse is not None
    run = training.clv_training_run(spark, d, trees=10).first()
    assert run.release_gate.accepted == (run.model_path is not None)
    assert run.holdout.n > 0 and run.regression_suite.cases > 0


def test_feature_drift_monitor(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    rows = drift.feature_drift_monitor(spark, d).collect()
    first = min(r.EventTime for r in rows)
    assert all(r.psi == pytest.approx(0.0, abs=1e-12) for r in rows if r.EventTime == first)
    assert all(r.psi >= -1e-12 for r in rows)
    assert len({r.feature for r in rows}) == 11
