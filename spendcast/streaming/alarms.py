"""Streaming failure alarm over the job-run log.

Failed runs are counted per UTC clock hour of their end time (start time
while no end is recorded). Counts are kept in the query state with no
watermark, so runs that arrive out of time order still count in their own
hour; every micro-batch publishes an alert row for each hour whose count it
changed to at least the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.session import fresh_dir
from spendcast.streaming.payloads import stream_table
from spendcast.streaming.sinks import current_rows, run_to_end

FAILED = "Failed"


def failures_by_hour(runs: DataFrame, job_name: str | None = None, late_tolerance: str | None = None) -> DataFrame:
    """(window_start, window_end, failures) per hour holding a failed run.

    With ``late_tolerance`` a watermark bounds the state kept for old hours;
    runs reported later than that are then no longer counted.
    """
    failed = runs.where(F.col("status") == F.lit(FAILED))
    if job_name is not None:
        failed = failed.where(F.col("job_name") == F.lit(job_name))
    failed = failed.withColumn("failed_at", F.coalesce(F.col("ended_at"), F.col("started_at")))
    if late_tolerance:
        failed = failed.withWatermark("failed_at", late_tolerance)
    return (failed.groupBy(F.window("failed_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures"))


def job_failure_alarm(spark: SparkSession, tables_dir: str, job_name: str | None = None, threshold: int = 1,
                      output_dir: str | None = None, late_tolerance: str | None = None,
                      available_now: bool = True) -> DataFrame | list[StreamingQuery]:
    """Read job runs as a stream; one row per hour with failures and its alarm flag.

    Alerts are appended to ``<output>/alerts`` per micro-batch (idempotent
    per batch id). With ``available_now=False`` the running query is returned
    instead of the rows.
    """
    out = output_dir or fresh_dir(spark, "failure-alarm")
    counts = failures_by_hour(stream_table(spark, tables_dir, "job_runs"), job_name, late_tolerance)

    def publish(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.where(F.col("failures") >= threshold).withColumn("alarm", F.lit(True))
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")

    query = run_to_end(counts, f"{out}/_checkpoint", f"{out}/updates", ["window_start"], extra=publish, available_now=available_now)
    if not available_now:
        return [query]
    rows = current_rows(spark, f"{out}/updates", ["window_start"])
    return rows.select("window_start", "window_end", "failures",
                       (F.col("failures") >= F.lit(threshold)).alias("alarm"))


# DuckDB statement of the final result (the batch definition).
JOB_FAILURE_ALARM_SQL = r"""
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', coalesce(ended_at, started_at))) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', coalesce(ended_at, started_at))) + INTERVAL 1 HOUR AS window_end,
       count(*) AS failures, count(*) >= 1 AS alarm
FROM job_runs WHERE status = 'Failed'
GROUP BY ALL"""
