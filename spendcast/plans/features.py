"""Customer feature jobs over a folder of raw tables.

Each job reads ``transactions`` and/or ``web_events`` from ``tables_dir``
and returns the feature DataFrame for one cutoff. The ``*_SQL`` constants
state the same results in DuckDB SQL over the raw tables (default
parameters) and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import features as feat
from spendcast.sources.sale_lines import sale_lines, typed_transactions
from spendcast.sources.tables import read_table
from spendcast.sources.web_events import FIRST_COPY_SQL

DEFAULT_AS_OF = "2023-07-01T00:00:00+00:00"
DEFAULT_OBSERVED_UNTIL = "2024-07-01T00:00:00+00:00"


def load_sale_lines(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Cleaned sale lines; ``since``/``until`` prune by sale date at the scan."""
    return sale_lines(read_table(spark, tables_dir, "transactions"), since, until)


def _label_end(as_of):
    from spendcast.functions.time import add_months, as_utc

    return add_months(as_utc(as_of), 12)


def typed_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw sale lines with InvoiceDate as a UTC timestamp and a validity flag."""
    return typed_transactions(read_table(spark, tables_dir, "transactions"))


def customer_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First/last purchase, distinct invoices and total spend per customer up to a cutoff."""
    return feat.customer_summary(load_sale_lines(spark, tables_dir, until=as_of), as_of)


def rfmt_features(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency, monetary value and age per customer up to a cutoff."""
    return feat.rfmt_features(load_sale_lines(spark, tables_dir, until=as_of), as_of)


def trailing_purchase_window(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct invoices and spend in the 30 and 90 days up to a cutoff."""
    return feat.trailing_purchase_window(load_sale_lines(spark, tables_dir, until=as_of), as_of)


def behavioral_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions, mean session duration and add-to-cart events in the 90 days up to a cutoff."""
    return feat.behavioral_summary(read_table(spark, tables_dir, "web_events"), as_of)


def customer_features(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The eleven purchase and behaviour features per customer as of a cutoff."""
    return feat.customer_features(load_sale_lines(spark, tables_dir, until=as_of),
                                  read_table(spark, tables_dir, "web_events"), as_of)


def forward_spend_label(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        observed_until=DEFAULT_OBSERVED_UNTIL) -> DataFrame:
    """Next-12-month spend per customer active by the cutoff."""
    return feat.forward_spend_label(load_sale_lines(spark, tables_dir, until=_label_end(as_of)), as_of,
                                    observed_until)


def training_rows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                  observed_until=DEFAULT_OBSERVED_UNTIL) -> DataFrame:
    """Features as of the cutoff with the next-12-month label, unlabelled rows dropped."""
    rows = feat.training_rows(load_sale_lines(spark, tables_dir, until=_label_end(as_of)),
                              read_table(spark, tables_dir, "web_events"), as_of, observed_until)
    return rows.na.drop(subset=["target_12m_spend"])


# DuckDB statements of the same results, at the default cutoff 2023-07-01 UTC.

CLEAN_SALE_LINES_SQL = r"""
lines AS (
  SELECT DISTINCT LineID, CustomerID, InvoiceNo,
         try_strptime(replace(InvoiceDate, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN NOT isnan(SalePrice) THEN SalePrice END AS amount
  FROM transactions
  WHERE CustomerID IS NOT NULL
    AND regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
    AND try_strptime(replace(InvoiceDate, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

PURCHASES_SQL = CLEAN_SALE_LINES_SQL + r""",
past AS (SELECT * FROM lines WHERE ts <= TIMESTAMP '2023-07-01 00:00:00'),
purchases AS (
  SELECT CustomerID,
         min(ts) AS first_purchase, max(ts) AS last_purchase,
         count(DISTINCT InvoiceNo) AS frequency, sum(amount) AS total_spend,
         count(DISTINCT InvoiceNo) FILTER (WHERE ts >= TIMESTAMP '2023-06-01 00:00:00') AS purchase_count_30d,
         coalesce(sum(amount) FILTER (WHERE ts >= TIMESTAMP '2023-06-01 00:00:00'), 0) AS spend_30d,
         count(DISTINCT InvoiceNo) FILTER (WHERE ts >= TIMESTAMP '2023-04-02 00:00:00') AS purchase_count_90d,
         coalesce(sum(amount) FILTER (WHERE ts >= TIMESTAMP '2023-04-02 00:00:00'), 0) AS spend_90d
  FROM past GROUP BY CustomerID
)"""

BEHAVIOUR_SQL = r"""
events AS (
  SELECT event_id, CustomerID, session_id, event_timestamp, session_duration_seconds, event_type
  FROM web_events
  WHERE CustomerID IS NOT NULL
    AND event_timestamp >= TIMESTAMPTZ '2023-04-02 00:00:00+00'
    AND event_timestamp <= TIMESTAMPTZ '2023-07-01 00:00:00+00'
  """ + FIRST_COPY_SQL + r"""
),
behaviour AS (
  SELECT CustomerID,
         count(DISTINCT session_id) AS total_sessions_90d,
         avg(session_duration_seconds) AS avg_session_duration_90d,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_count_90d
  FROM events GROUP BY CustomerID
)"""

CUSTOMER_SUMMARY_SQL = "WITH " + PURCHASES_SQL + r"""
SELECT CustomerID,
       timezone('UTC', first_purchase) AS first_purchase,
       timezone('UTC', last_purchase) AS last_purchase,
       frequency, CAST(total_spend AS DOUBLE) AS total_spend
FROM purchases"""

RFMT_COLUMNS_SQL = r"""
       CAST(date_diff('day', CAST(first_purchase AS DATE), CAST(last_purchase AS DATE)) AS BIGINT) AS recency,
       frequency,
       CAST(total_spend AS DOUBLE) / frequency AS monetary,
       CAST(date_diff('day', CAST(first_purchase AS DATE), DATE '2023-07-01') AS BIGINT) AS T"""

RFMT_FEATURES_SQL = "WITH " + PURCHASES_SQL + "\nSELECT CustomerID," + RFMT_COLUMNS_SQL + "\nFROM purchases"

TRAILING_PURCHASE_WINDOW_SQL = "WITH " + PURCHASES_SQL + r"""
SELECT CustomerID,
       purchase_count_30d, CAST(spend_30d AS DOUBLE) AS total_spend_30d,
       purchase_count_90d, CAST(spend_90d AS DOUBLE) AS total_spend_90d
FROM purchases"""

BEHAVIORAL_SUMMARY_SQL = "WITH " + BEHAVIOUR_SQL + "\nSELECT * FROM behaviour"

FEATURE_ROW_SQL = r"""
SELECT p.CustomerID,""" + RFMT_COLUMNS_SQL.replace("CAST(total_spend AS DOUBLE) / frequency", "coalesce(CAST(total_spend AS DOUBLE) / frequency, 0)") + r""",
       purchase_count_30d, CAST(spend_30d AS DOUBLE) AS total_spend_30d,
       purchase_count_90d, CAST(spend_90d AS DOUBLE) AS total_spend_90d,
       coalesce(b.total_sessions_90d, 0) AS total_sessions_90d,
       coalesce(b.avg_session_duration_90d, 0) AS avg_session_duration_90d,
       coalesce(b.add_to_cart_count_90d, 0) AS add_to_cart_count_90d,
       TIMESTAMP '2023-07-01 00:00:00' AS EventTime"""

CUSTOMER_FEATURES_SQL = "WITH " + PURCHASES_SQL + "," + BEHAVIOUR_SQL + FEATURE_ROW_SQL + r"""
FROM purchases p LEFT JOIN behaviour b USING (CustomerID)"""

FORWARD_SPEND_LABEL_SQL = "WITH " + CLEAN_SALE_LINES_SQL + r"""
SELECT CustomerID,
       CAST(coalesce(sum(amount) FILTER (WHERE ts > TIMESTAMP '2023-07-01 00:00:00'
                                          AND ts <= TIMESTAMP '2024-07-01 00:00:00'), 0) AS DOUBLE) AS target_12m_spend
FROM lines
GROUP BY CustomerID
HAVING count(*) FILTER (WHERE ts <= TIMESTAMP '2023-07-01 00:00:00') > 0"""

TRAINING_ROWS_SQL = "WITH " + PURCHASES_SQL + "," + BEHAVIOUR_SQL + r""",
label AS (""" + FORWARD_SPEND_LABEL_SQL.replace("WITH " + CLEAN_SALE_LINES_SQL, "") + ")" + FEATURE_ROW_SQL + r""",
       l.target_12m_spend
FROM purchases p LEFT JOIN behaviour b USING (CustomerID) JOIN label l USING (CustomerID)"""

TYPED_TRANSACTIONS_SQL = r"""
SELECT LineID, InvoiceNo, CustomerID,
       CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
            THEN try_strptime(replace(InvoiceDate, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS InvoiceDate,
       StockCode, Description, Quantity, SalePrice, LoadDate,
       CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
            THEN try_strptime(replace(InvoiceDate, 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NOT NULL AS date_valid
FROM transactions"""
