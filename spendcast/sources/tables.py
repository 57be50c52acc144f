"""Declared schemas of the raw tables and a reader for a folder of tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reading with
a declared schema keeps column types stable across files and lets the
Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("LineID", T.LongType()),
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("InvoiceDate", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("SalePrice", T.DoubleType()),
    T.StructField("LoadDate", T.DateType()),
])

WEB_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("session_duration_seconds", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

EVENT_PAYLOADS = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

CUSTOMER_PROFILES = T.StructType([
    T.StructField("CustomerID", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("signup_ts", T.TimestampType()),
    T.StructField("marketing_opt_in", T.BooleanType()),
])

SCORING_REQUESTS = T.StructType([
    T.StructField("request_line_id", T.LongType()),
    T.StructField("request_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("CLV_Prediction", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

REGRESSION_CASES = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("expected_clv", T.DoubleType()),
    T.StructField("tolerance", T.DoubleType()),
    T.StructField("note", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

JOB_RUNS = T.StructType([
    T.StructField("job_run_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("failure_reason", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "transactions": TRANSACTIONS,
    "web_events": WEB_EVENTS,
    "event_payloads": EVENT_PAYLOADS,
    "customer_profiles": CUSTOMER_PROFILES,
    "scoring_requests": SCORING_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "regression_cases": REGRESSION_CASES,
    "job_runs": JOB_RUNS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
