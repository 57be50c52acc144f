"""Late data against served features, on a few made-up lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from spendcast.plans import monitoring
from spendcast.sources.tables import TRANSACTIONS, WEB_EVENTS


def test_late_lines_and_events_change_the_snapshots_they_missed(spark, scratch):
    def at(day, hour=0):
        return dt.datetime(2023, 5, day, hour, tzinfo=dt.timezone.utc)

    lines = [(1, "A", 1, "2023-04-20 10:00:00", "S", "d", 1, 10.0, dt.date(2023, 4, 21)),
             (2, "B", 1, "2023-04-21 10:00:00", "S", "d", 1, 30.0, dt.date(2023, 5, 3)),   # late for 1 May
             (3, "C", 2, "2023-04-22 10:00:00", "S", "d", 1, 5.0, dt.date(2023, 5, 8))]    # known on 8 May
    spark.createDataFrame(lines, TRANSACTIONS).write.parquet(f"{scratch}/transactions.parquet")
    events = [("e", 1, "s", at(1), 60, "add_to_cart", "/", at(1, 23)), ("e", 1, "s", at(1), 60, "add_to_cart", "/", at(9)),
              ("f", 1, "t", at(1), 60, "page_view", "/", at(2))]                           # late for 1 May
    spark.createDataFrame(events, WEB_EVENTS).write.parquet(f"{scratch}/web_events.parquet")
    audit = monitoring.late_data_feature_audit(spark, scratch, "2023-04-17", "2023-05-08").collect()
    assert len(audit) == 4 * 11
    found = {(r.cutoff.day, r.feature): (r.customers, r.changed, r.mean_change) for r in audit}
    assert found[17, "frequency"] == (0, 0, None)
    assert found[1, "frequency"] == (2, 2, 1.0)
    assert found[1, "monetary"] == (2, 2, 7.5)
    assert found[1, "total_sessions_90d"] == (2, 1, 0.5)
    assert found[1, "add_to_cart_count_90d"] == (2, 0, 0.0)
    assert all(found[8, f][1] == 0 for f in ("frequency", "monetary", "total_sessions_90d"))


@pytest.mark.parametrize("severity", ["none", "high"])
def test_retraining_follows_an_alert_and_keeps_no_rejected_model(spark, tables_root, scratch, monkeypatch, severity):
    run = "score-20230703-v7"
    found = spark.createDataFrame([(run, 0.3, severity)], "run_id string, psi double, severity string")
    judged = spark.createDataFrame([(run, dt.date(2023, 7, 3), False)], "run_id string, run_date date, degraded boolean")
    monkeypatch.setattr(monitoring, "prediction_drift_monitor", lambda *_: found)
    monkeypatch.setattr(monitoring, "model_performance_monitor", lambda *_: judged)
    monkeypatch.setattr(monitoring.ev.release_gate, "__defaults__", (0.0, 1.0))  # no model passes
    row = monitoring.automated_retraining(spark, os.path.join(tables_root, "sf0.001"), trees=2, model_dir=f"{scratch}/model").first()
    assert (row["severity"], row["degraded"], row["retrained"]) == (severity, False, severity == "high")
    assert not os.path.exists(f"{scratch}/model")
    if severity == "none":
        assert row["test_rmse"] is None and row["accepted"] is None and row["ready_for_canary"] is None
    else:
        assert row["test_rmse"] > 0 and row["challenger_mean"] is not None
        assert (row["accepted"], row["ready_for_canary"]) == (False, False)
