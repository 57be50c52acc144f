"""Structured Streaming jobs over the raw event stream.

- ``event_stream_landing``: typed Parquet partitioned by event date, with a
  quarantine for records that are not JSON objects, both from one read of the
  stream.
- ``windowed_event_counts``: events per UTC hour and event type.
- ``streaming_behavioral_summary``: per-customer counters.

The counters count a record with an ``event_id`` once however often it is
redelivered (streaming de-duplication keyed by event_id) and a record
without one every time. No watermark is set by default, so late records
still count in their own hour and the final result equals the batch
definition; pass ``dedup_horizon`` to bound de-duplication state when
redeliveries are known to arrive within that delay.

Each job reads all available records and returns its result. With
``available_now=False`` it starts on a 300-second trigger and returns the
running queries instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.session import fresh_dir
from spendcast.streaming.landing import landed_events, landing_writer
from spendcast.streaming.payloads import parsed_records, stream_table
from spendcast.streaming.sinks import current_rows, run_to_end


def _parsed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parsed_records(stream_table(spark, tables_dir, "event_payloads", max_files_per_trigger))


def event_stream_landing(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> DataFrame | list[StreamingQuery]:
    """Land the raw stream as typed Parquet by event date; quarantine bad records.

    Returns the landed rows, or with ``available_now=False`` the running query.
    """
    out = output_dir or fresh_dir(spark, "event-landing")
    writer = (_parsed_stream(spark, tables_dir, max_files_per_trigger).writeStream.foreachBatch(landing_writer(out))
              .option("checkpointLocation", f"{out}/_checkpoint"))
    if not available_now:
        return [writer.trigger(processingTime="300 seconds").start()]
    writer.trigger(availableNow=True).start().awaitTermination()
    return landed_events(spark, out)


def _counted_once(parsed: DataFrame, dedup_horizon: str | None, event_time_watermark: bool = False) -> DataFrame:
    """Records with an event_id once per id, plus every record without one.

    With ``event_time_watermark`` the input already carries a watermark on
    event time, which then also bounds the de-duplication state.
    """
    keys = ["event_id", "_alone"]
    records = parsed.withColumn("_alone", F.when(F.col("event_id").isNull(), F.col("seq_no")))
    if event_time_watermark:
        return records.dropDuplicatesWithinWatermark(keys)
    if dedup_horizon:
        return records.withWatermark("arrival_ts", dedup_horizon).dropDuplicatesWithinWatermark(keys)
    return records.dropDuplicates(keys)


def windowed_event_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          dedup_horizon: str | None = None, late_tolerance: str | None = None,
                          available_now: bool = True) -> DataFrame | list[StreamingQuery]:
    """Events per (UTC hour of event time, event type), late records included.

    With ``late_tolerance`` (e.g. ``"7 days"``) an event-time watermark lets
    Spark drop the state of hours, and of seen event ids, older than that;
    records arriving later than the tolerance are then no longer counted.
    """
    out = output_dir or fresh_dir(spark, "event-counts")
    parsed = _parsed_stream(spark, tables_dir).where("well_formed").where(F.col("event_timestamp").isNotNull())
    if late_tolerance:
        parsed = parsed.withWatermark("event_timestamp", late_tolerance)
    counted = _counted_once(parsed, dedup_horizon, event_time_watermark=bool(late_tolerance))
    counts = (counted.groupBy(F.window("event_timestamp", "1 hour").start.alias("window_start"), "event_type")
              .agg(F.count(F.lit(1)).alias("events")))
    query = run_to_end(counts, f"{out}/_checkpoint", f"{out}/updates", ["window_start", "event_type"], available_now=available_now)
    if not available_now:
        return [query]
    return current_rows(spark, f"{out}/updates", ["window_start", "event_type"]).select(
        "window_start", "event_type", "events")


def streaming_behavioral_summary(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                                 dedup_horizon: str | None = None,
                                 available_now: bool = True) -> DataFrame | list[StreamingQuery]:
    """Per-customer events, distinct sessions, add-to-cart and last event time.

    Distinct sessions come from a second de-duplicated branch of
    (customer, session) pairs, so no per-customer set is kept in state and
    a very active customer does not grow one state row.
    """
    out = output_dir or fresh_dir(spark, "behaviour-counters")
    parsed = _parsed_stream(spark, tables_dir).where("well_formed").where(F.col("CustomerID").isNotNull())
    events = _counted_once(parsed, dedup_horizon).select(
        "CustomerID", F.lit(1).alias("ev"), (F.col("event_type") == "add_to_cart").cast("int").alias("atc"),
        "event_timestamp", F.lit(0).alias("sess"))
    pairs = parsed.where(F.col("session_id").isNotNull()).select("CustomerID", "session_id", "arrival_ts")
    if dedup_horizon:
        pairs = pairs.withWatermark("arrival_ts", dedup_horizon).dropDuplicatesWithinWatermark(
            ["CustomerID", "session_id"])
    else:
        pairs = pairs.dropDuplicates(["CustomerID", "session_id"])
    sessions = pairs.select("CustomerID", F.lit(0).alias("ev"), F.lit(0).alias("atc"),
                            F.lit(None).cast("timestamp").alias("event_timestamp"), F.lit(1).alias("sess"))
    summary = events.unionByName(sessions).groupBy("CustomerID").agg(
        F.sum("ev").cast("bigint").alias("events"),
        F.sum("sess").cast("bigint").alias("sessions"),
        F.sum("atc").cast("bigint").alias("add_to_cart"),
        F.max("event_timestamp").alias("last_event_timestamp"))
    query = run_to_end(summary, f"{out}/_checkpoint", f"{out}/updates", ["CustomerID"], available_now=available_now)
    if not available_now:
        return [query]
    return current_rows(spark, f"{out}/updates", ["CustomerID"]).select(
        "CustomerID", "events", "sessions", "add_to_cart", "last_event_timestamp")


# DuckDB statements of the final results (the batch definitions).

PARSED_EVENTS_SQL = r"""
j AS (
  SELECT seq_no, arrival_ts, payload,
         CASE WHEN json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
              THEN payload END AS doc
  FROM event_payloads
),
parsed AS (
  SELECT seq_no, arrival_ts, payload, doc IS NOT NULL AS well_formed,
         CASE WHEN json_type(doc, '$.event_id') = 'VARCHAR' THEN json_extract_string(doc, '$.event_id') END AS event_id,
         CASE WHEN json_type(doc, '$.CustomerID') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.CustomerID') AS BIGINT)
              WHEN json_type(doc, '$.CustomerID') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(doc, '$.CustomerID'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(doc, '$.CustomerID') AS BIGINT) END AS CustomerID,
         CASE WHEN json_type(doc, '$.session_id') = 'VARCHAR' THEN json_extract_string(doc, '$.session_id') END AS session_id,
         CASE WHEN regexp_full_match(json_extract_string(doc, '$.event_timestamp'),
                                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)')
              THEN TRY_CAST(json_extract_string(doc, '$.event_timestamp') AS TIMESTAMPTZ) END AS event_timestamp,
         CASE WHEN json_type(doc, '$.session_duration_seconds') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(doc, '$.session_duration_seconds') AS BIGINT) END AS session_duration_seconds,
         CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR' THEN json_extract_string(doc, '$.event_type') END AS event_type,
         CASE WHEN json_type(doc, '$.page') = 'VARCHAR' THEN json_extract_string(doc, '$.page') END AS page
  FROM j
),
counted AS (
  SELECT * FROM (SELECT * FROM parsed WHERE well_formed AND event_id IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq_no) = 1)
  UNION ALL
  SELECT * FROM parsed WHERE well_formed AND event_id IS NULL
)"""

EVENT_STREAM_LANDING_SQL = "WITH " + PARSED_EVENTS_SQL + r"""
SELECT seq_no, timezone('UTC', arrival_ts) AS arrival_ts, event_id, CustomerID, session_id,
       timezone('UTC', event_timestamp) AS event_timestamp, session_duration_seconds,
       event_type, page, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date
FROM parsed WHERE well_formed"""

WINDOWED_EVENT_COUNTS_SQL = "WITH " + PARSED_EVENTS_SQL + r"""
SELECT date_trunc('hour', timezone('UTC', event_timestamp)) AS window_start, event_type, count(*) AS events
FROM counted WHERE event_timestamp IS NOT NULL
GROUP BY ALL"""

STREAMING_BEHAVIORAL_SUMMARY_SQL = "WITH " + PARSED_EVENTS_SQL + r""",
c AS (SELECT * FROM counted WHERE CustomerID IS NOT NULL),
s AS (SELECT CustomerID, count(DISTINCT session_id) AS sessions FROM parsed
      WHERE well_formed AND CustomerID IS NOT NULL GROUP BY CustomerID)
SELECT c.CustomerID, count(*) AS events, coalesce(any_value(s.sessions), 0) AS sessions,
       count(*) FILTER (WHERE c.event_type = 'add_to_cart') AS add_to_cart,
       timezone('UTC', max(c.event_timestamp)) AS last_event_timestamp
FROM c LEFT JOIN s USING (CustomerID)
GROUP BY c.CustomerID"""
