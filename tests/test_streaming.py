"""Streaming jobs: the final result equals the batch definition, also after a
restart with new files and after a rerun with nothing new."""

from __future__ import annotations

import os
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from spendcast.streaming import alarms, events


def _split_source(spark, tables_root, scratch, name, order_col):
    """Copy a table into a folder table written as two batches of files."""
    src = spark.read.parquet(os.path.join(tables_root, "sf0.001", f"{name}.parquet"))
    cut = src.approxQuantile(order_col, [0.5], 0.0)[0]
    folder = os.path.join(scratch, "tables")
    first = src.where(F.col(order_col) <= cut)
    second = src.where(F.col(order_col) > cut)
    return folder, first, second


def _duck_over(folder, name):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return con


@pytest.mark.parametrize("job,sql,keys", [
    (events.event_stream_landing, events.EVENT_STREAM_LANDING_SQL, None),
    (events.windowed_event_counts, events.WINDOWED_EVENT_COUNTS_SQL, None),
    (events.streaming_behavioral_summary, events.STREAMING_BEHAVIORAL_SUMMARY_SQL, None),
])
def test_event_stream_restart(spark, tables_root, scratch, job, sql, keys):
    folder, first, second = _split_source(spark, tables_root, scratch, "event_payloads", "seq_no")
    target = f"{folder}/event_payloads.parquet"
    first.write.mode("append").parquet(target)
    out = os.path.join(scratch, "out")
    job(spark, folder, output_dir=out)
    second.write.mode("append").parquet(target)
    result = job(spark, folder, output_dir=out)
    con = _duck_over(folder, "event_payloads")
    assert_same_rows(result.collect(), con.sql(sql).fetchall())
    again = job(spark, folder, output_dir=out)
    assert_same_rows(again.collect(), con.sql(sql).fetchall())


def test_failure_alarm_restart_with_out_of_order_runs(spark, tables_root, scratch):
    folder, first, second = _split_source(spark, tables_root, scratch, "job_runs", "job_run_id")
    target = f"{folder}/job_runs.parquet"
    # The later half arrives first: runs come in out of time order.
    second.write.mode("append").parquet(target)
    out = os.path.join(scratch, "out")
    alarms.job_failure_alarm(spark, folder, output_dir=out)
    first.write.mode("append").parquet(target)
    result = alarms.job_failure_alarm(spark, folder, output_dir=out)
    con = _duck_over(folder, "job_runs")
    assert_same_rows(result.collect(), con.sql(alarms.JOB_FAILURE_ALARM_SQL).fetchall())
    assert os.path.isdir(os.path.join(out, "alerts"))


def test_quarantine_keeps_bad_records(spark, scratch):
    # Made-up records for the test: one good object, one truncated, one not JSON.
    rows = [(1, "2024-06-21 00:00:00", '{"event_id":"a","CustomerID":"12","event_timestamp":"2024-06-21T00:00:01.5Z"}'),
            (2, "2024-06-21 00:00:01", '{"event_id":"b","CustomerID":1'),
            (3, "2024-06-21 00:00:02", "event_type=page_view;CustomerID=1")]
    df = spark.createDataFrame(rows, "seq_no bigint, arrival_ts string, payload string").withColumn(
        "arrival_ts", F.to_timestamp("arrival_ts"))
    folder = os.path.join(scratch, "tables")
    df.write.parquet(f"{folder}/event_payloads.parquet")
    out = os.path.join(scratch, "out")
    landed = events.event_stream_landing(spark, folder, output_dir=out).collect()
    assert [(r.seq_no, r.CustomerID, r.event_timestamp.microsecond) for r in landed] == [(1, 12, 500000)]
    bad = spark.read.parquet(f"{out}/quarantine").orderBy("seq_no").collect()
    assert [r.seq_no for r in bad] == [2, 3] and bad[1].raw.startswith("event_type")


def test_compacted_update_log_reads_the_same(spark, tables_root, scratch):
    from spendcast.streaming.sinks import compact

    folder, first, second = _split_source(spark, tables_root, scratch, "event_payloads", "seq_no")
    target = f"{folder}/event_payloads.parquet"
    first.write.mode("append").parquet(target)
    out = os.path.join(scratch, "out")
    events.windowed_event_counts(spark, folder, output_dir=out)
    assert compact(spark, f"{out}/updates", ["window_start", "event_type"]) is not None
    second.write.mode("append").parquet(target)
    result = events.windowed_event_counts(spark, folder, output_dir=out)
    con = _duck_over(folder, "event_payloads")
    assert_same_rows(result.collect(), con.sql(events.WINDOWED_EVENT_COUNTS_SQL).fetchall())


def test_bounded_state_options_keep_the_result_when_nothing_is_too_late(spark, tables_root, scratch):
    d = os.path.join(tables_root, "sf0.001")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql(f"CREATE VIEW event_payloads AS SELECT * FROM read_parquet('{d}/event_payloads.parquet')")
    counts = events.windowed_event_counts(spark, d, output_dir=os.path.join(scratch, "a"),
                                          dedup_horizon="60 days", late_tolerance="60 days")
    assert_same_rows(counts.collect(), con.sql(events.WINDOWED_EVENT_COUNTS_SQL).fetchall())
    summary = events.streaming_behavioral_summary(spark, d, output_dir=os.path.join(scratch, "b"),
                                                  dedup_horizon="60 days")
    assert_same_rows(summary.collect(), con.sql(events.STREAMING_BEHAVIORAL_SUMMARY_SQL).fetchall())


@pytest.mark.parametrize("job,table,written", [
    (events.event_stream_landing, "event_payloads", "events"),
    (events.windowed_event_counts, "event_payloads", "updates"),
    (events.streaming_behavioral_summary, "event_payloads", "updates"),
    (alarms.job_failure_alarm, "job_runs", "updates"),
])
def test_live_jobs_run_until_stopped(spark, tables_root, scratch, job, table, written):
    folder = os.path.join(scratch, "tables")
    spark.read.parquet(os.path.join(tables_root, "sf0.001", f"{table}.parquet")).write.parquet(f"{folder}/{table}.parquet")
    out = os.path.join(scratch, "out")
    queries = job(spark, folder, output_dir=out, available_now=False)
    try:
        limit = time.monotonic() + 60
        while not all(q.lastProgress for q in queries) and time.monotonic() < limit:
            time.sleep(0.2)
        assert all(q.isActive and q.lastProgress["numInputRows"] > 0 for q in queries)
        assert spark.read.parquet(f"{out}/{written}").count() > 0
    finally:
        for query in queries:
            query.stop()
