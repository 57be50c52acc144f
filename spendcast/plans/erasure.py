"""Erasure of customers from every stored table, with a receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.erasure import erasure_receipt, records_without_customers, with_named_customers, without_customers
from spendcast.operators.feature_store import SNAPSHOT_PARTITION, read_history, read_latest_table, update_latest
from spendcast.operators.purchase_sums import SUMS_SCHEMA, stored_days
from spendcast.session import fresh_dir
from spendcast.sources.files import write_partitioned
from spendcast.sources.requests import accepted_request_lines, parse_request_lines
from spendcast.sources.tables import read_table, table_path

DEFAULT_REQUEST_FILE = "active_customers_2024-06-03.jsonl"
# Tables that hold customers, by their names in the receipt.
HOLDING = {"sale_lines": "transactions", "web_events": "web_events", "stream_records": "event_payloads", "profiles": "customer_profiles",
           "predictions": "prediction_log", "regression_cases": "regression_cases"}


def customer_erasure(spark: SparkSession, tables_dir: str, request_file: str = DEFAULT_REQUEST_FILE,
                     cleaned_dir: str | None = None, store: str | None = None) -> DataFrame:
    """Erase the customers whom ``request_file`` lists; returns how many rows of each every table held.

    The raw tables stay untouched: each is written without the customers' rows
    to ``cleaned_dir`` (a fresh folder when not given), to take the place of the
    old ones. There, ``feature_store`` is the cleaned feature store of ``store``,
    if one is given, with its snapshots, purchase sums and latest features, and
    ``erasure_receipt`` holds the receipt. A file with a bad line
    is rejected as a whole: nothing is written, and there are no rows.
    """
    target = (cleaned_dir or fresh_dir(spark, "erased")).rstrip("/")
    lines = read_table(spark, tables_dir, "scoring_requests").where(F.col("request_file") == request_file)
    folder = fresh_dir(spark, "erasure-requests")
    accepted_request_lines(parse_request_lines(lines)).select("CustomerID").distinct().write.parquet(folder)
    listed = spark.read.schema("CustomerID bigint").parquet(folder)
    tables = {name: read_table(spark, tables_dir, table) for name, table in HOLDING.items() if name != "stream_records"}

    # Records are parsed once, for the receipt and the cleaned table.
    parsed = fresh_dir(spark, "named-customers")
    records = read_table(spark, tables_dir, "event_payloads")
    if listed.isEmpty():
        return erasure_receipt({name: listed for name in HOLDING}, listed)
    with_named_customers(records).write.parquet(parsed)
    records = spark.read.parquet(parsed)

    customers = {name: tables[name] if name in tables else records.select(F.explode("named").alias("CustomerID")) for name in HOLDING}
    erasure_receipt(customers, listed).write.parquet(f"{target}/erasure_receipt")
    for name, rows in tables.items():
        without_customers(rows, listed).write.parquet(table_path(target, HOLDING[name]))
    records_without_customers(records, listed).write.parquet(table_path(target, "event_payloads"))
    if store:
        history = without_customers(read_history(spark, f"{store}/snapshots"), listed)
        sums = without_customers(spark.read.schema(SUMS_SCHEMA).parquet(f"{store}/purchases"), listed)
        write_partitioned(history, f"{target}/feature_store/snapshots", [SNAPSHOT_PARTITION])
        write_partitioned(sums, f"{target}/feature_store/purchases", ["load_day"], covers=stored_days(spark, f"{store}/purchases"))
        latest = read_latest_table(spark, f"{store}/latest")
        if latest:
            update_latest(without_customers(latest, listed), f"{target}/feature_store/latest")
    return spark.read.parquet(f"{target}/erasure_receipt")


# The receipt in DuckDB SQL.
CUSTOMER_ERASURE_SQL = r"""
WITH texts AS (
  SELECT body AS text, 'request' AS origin FROM scoring_requests WHERE request_file = 'active_customers_2024-06-03.jsonl'
  UNION ALL SELECT payload, 'stream' FROM event_payloads
),
documents AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM texts),
parsed AS (
  SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(doc) = 'OBJECT' THEN
           CASE WHEN json_type(doc, '$.CustomerID') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.CustomerID') AS BIGINT)
                WHEN json_type(doc, '$.CustomerID') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.CustomerID'), '[0-9]+')
                  THEN TRY_CAST(json_extract_string(doc, '$.CustomerID') AS BIGINT)
           END
         END AS id
  FROM documents
),
listed AS (
  SELECT DISTINCT id AS CustomerID FROM parsed
  WHERE origin = 'request' AND NOT EXISTS (SELECT 1 FROM parsed WHERE origin = 'request' AND id IS NULL)
),
held AS (
  SELECT CustomerID, 'sale_lines' AS t FROM transactions
  UNION ALL SELECT CustomerID, 'web_events' FROM web_events
  UNION ALL SELECT CustomerID, 'profiles' FROM customer_profiles
  UNION ALL SELECT CustomerID, 'predictions' FROM prediction_log
  UNION ALL SELECT CustomerID, 'regression_cases' FROM regression_cases
  UNION ALL SELECT id, 'stream_records' FROM parsed WHERE origin = 'stream' AND is_object
  UNION ALL SELECT CustomerID, 'stream_records' FROM parsed JOIN listed
    ON regexp_matches(text, '(^|[^A-Za-z0-9])' || CustomerID || '($|[^A-Za-z0-9])') WHERE origin = 'stream' AND NOT is_object
)
SELECT l.CustomerID,
       count(*) FILTER (WHERE t = 'sale_lines') AS sale_lines, count(*) FILTER (WHERE t = 'web_events') AS web_events,
       count(*) FILTER (WHERE t = 'stream_records') AS stream_records, count(*) FILTER (WHERE t = 'profiles') AS profiles,
       count(*) FILTER (WHERE t = 'predictions') AS predictions, count(*) FILTER (WHERE t = 'regression_cases') AS regression_cases
FROM listed l LEFT JOIN held h ON l.CustomerID = h.CustomerID
GROUP BY l.CustomerID"""
