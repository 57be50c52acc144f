"""Jobs that write: empty days, reruns that find nothing, reloads under another date, failure switches."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from spendcast.plans import drift, feature_store, ingest
from spendcast.sources.files import write_partitioned
from spendcast.sources.tables import TRANSACTIONS, WEB_EVENTS

DAY = dt.date(2023, 5, 1)


def tables(spark, folder, lines):
    """lines: (LineID, CustomerID, InvoiceDate, SalePrice)."""
    rows = [(i, f"I{i}", c, t, "S", "d", 1, p, DAY) for i, c, t, p in lines]
    spark.createDataFrame(rows, TRANSACTIONS).write.mode("overwrite").parquet(f"{folder}/transactions.parquet")
    spark.createDataFrame([], WEB_EVENTS).write.mode("overwrite").parquet(f"{folder}/web_events.parquet")
    return folder


def test_a_day_without_rows_passes_every_rule_and_clears_older_rows(spark, scratch):
    zone = f"{scratch}/zone"
    d = tables(spark, f"{scratch}/t", [(1, 1, "2023-04-30 10:00:00", 2.0)])
    assert ingest.transaction_ingest_validated(spark, d, DAY, zone).count() == 5
    assert spark.read.parquet(zone).count() == 1
    d = tables(spark, f"{scratch}/u", [])
    report = ingest.transaction_ingest_validated(spark, d, DAY, zone).collect()
    assert [(r.violations, r.passed) for r in report] == [(0, True)] * 5
    assert spark.read.parquet(zone).count() == 0


def test_a_violated_rule_fails_the_run_unless_switched_off(spark, scratch):
    d = tables(spark, scratch, [(1, None, "2023-04-30 10:00:00", 2.0)])
    with pytest.raises(ingest.ValidationFailed):
        ingest.transaction_ingest_validated(spark, d, DAY)
    assert ingest.transaction_ingest_validated(spark, d, DAY, fail_on_violation=False).count() == 5


def test_a_cutoff_before_the_first_sale_gives_no_rows(spark, scratch):
    d = tables(spark, f"{scratch}/t", [(1, 1, "2023-04-30 10:00:00", 2.0)])
    store = f"{scratch}/store"
    assert feature_store.daily_feature_publish(spark, d, "2023-05-01", store).count() == 1
    assert feature_store.feature_history_backfill(spark, d, "2023-04-24", "2023-05-01", store).count() == 1
    assert feature_store.daily_feature_publish(spark, d, "2020-01-01").count() == 0
    none = tables(spark, f"{scratch}/u", [])
    assert feature_store.daily_feature_publish(spark, none, "2023-05-01", store).count() == 0


def test_a_drift_report_reads_only_runs_without_a_sketch(spark, tables_root, scratch):
    d, store = f"{tables_root}/sf0.001", f"{scratch}/sketches"
    log = spark.read.parquet(f"{d}/prediction_log.parquet")
    exact = {r["run_id"]: r for r in drift.prediction_drift_monitor(spark, d).collect()}
    last = max(exact)
    log.where(F.col("run_id") != last).write.parquet(f"{scratch}/old/prediction_log.parquet")
    log.where(F.col("run_id") == last).write.parquet(f"{scratch}/new/prediction_log.parquet")
    assert drift.approx_prediction_psi(spark, f"{scratch}/old", store=store).count() == len(exact) - 1
    for runs in (None, [last]):
        found = {r["run_id"]: r for r in drift.approx_prediction_psi(spark, f"{scratch}/new", store=store, new_runs=runs).collect()}
        assert {k: r["n"] for k, r in found.items()} == {k: r["n"] for k, r in exact.items()}
        assert all(abs(r["psi"] - exact[k]["psi"]) < 0.01 for k, r in found.items())


def test_latest_features_equal_those_of_the_stored_history(spark, tables_root, scratch):
    d = f"{tables_root}/sf0.001"
    feature_store.feature_history_backfill(spark, d, store=scratch)
    for job in (feature_store.feature_table_latest, feature_store.feature_table_as_of):
        built, stored = (job(spark, d, store=s).collect() for s in (None, scratch))
        assert len(built) > 0
        assert_same_rows(built, stored)


def test_a_partition_gets_few_files(spark, scratch):
    rows = spark.range(2000).repartition(8).select("id", (F.col("id") % 5).alias("day"))
    assert write_partitioned(rows, scratch, ["day"], covers=[1, 9]) == 2000
    for day in range(5):
        assert len(glob.glob(f"{scratch}/day={day}/*.parquet")) == 1
    assert spark.read.parquet(scratch).where("day = 9").count() == 0
