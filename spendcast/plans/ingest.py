"""Raw-zone jobs: daily transaction landing with validation, late-line
restatement, typed reads, event de-duplication and the warehouse load of
batch scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.time import weekly_cutoffs
from spendcast.operators import ingest as ing
from spendcast.operators import feature_store as fs
from spendcast.operators.feature_history import feature_history
from spendcast.operators.price_errors import judge_prices
from spendcast.plans.feature_store import FIRST_CUTOFF, LAST_CUTOFF
from spendcast.plans.features import load_sale_lines, typed_sale_lines
from spendcast.session import checkpointed, fresh_dir
from spendcast.sources.files import write_json_lines, write_partitioned
from spendcast.sources.sale_lines import distinct_lines
from spendcast.sources.tables import TRANSACTIONS, read_table
from spendcast.sources.web_events import FIRST_COPY_SQL, first_copies

DEFAULT_LOAD_DAY = dt.date(2024, 6, 26)
DEFAULT_RESTATEMENT_DAY = dt.date(2023, 5, 28)
VALIDATION_SCHEMA = "rule string, violations bigint, passed boolean"


class ValidationFailed(RuntimeError):
    """A landed extract broke at least one validation rule."""


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def transaction_ingest_validated(spark: SparkSession, tables_dir: str, load_day=DEFAULT_LOAD_DAY,
                                 raw_zone: str | None = None, report_dir: str | None = None,
                                 fail_on_violation: bool = True) -> DataFrame:
    """Land one load day unchanged under ``LoadDate=D``, validate it and report.

    Rerunning a day replaces only that partition. The report is written
    first; a violated rule then raises ``ValidationFailed``, unless
    ``fail_on_violation`` is off.
    """
    day = _as_date(load_day)
    raw = read_table(spark, tables_dir, "transactions").where(F.col("LoadDate") == F.lit(day))
    zone = raw_zone or fresh_dir(spark, "raw-transactions")
    write_partitioned(raw, zone, ["LoadDate"], covers=[day])
    landed = spark.read.schema(TRANSACTIONS).parquet(zone).where(F.col("LoadDate") == F.lit(day))
    report = ing.validate_sale_lines(landed)
    out = report_dir or fresh_dir(spark, "ingest-report")
    write_json_lines(report.coalesce(1), out)
    written = spark.read.schema(VALIDATION_SCHEMA).json(out)
    if fail_on_violation and written.where(~F.col("passed")).count() > 0:
        raise ValidationFailed(f"load day {day} broke a validation rule")
    return written


def late_line_restatement(spark: SparkSession, tables_dir: str, load_day=DEFAULT_RESTATEMENT_DAY,
                          store: str | None = None, first=FIRST_CUTOFF, last=LAST_CUTOFF) -> DataFrame:
    """Weekly snapshots changed by a load day's late lines, per customer.

    The affected snapshot dates are then rebuilt in ``store`` (a fresh
    folder when not given) with dynamic partition overwrite, and its latest
    table takes their rows where it has none newer.
    """
    day = _as_date(load_day)
    cutoffs = weekly_cutoffs(first, last)
    raw_day = read_table(spark, tables_dir, "transactions").where(F.col("LoadDate") == F.lit(day))
    impact = ing.late_line_impact(raw_day, day, cutoffs)
    affected = sorted({r["cutoff"] for r in impact.select("cutoff").distinct().collect()})
    if affected:
        rebuilt = feature_history(load_sale_lines(spark, tables_dir, until=max(affected)),
                                  read_table(spark, tables_dir, "web_events"), affected)
        root = store or fresh_dir(spark, "feature-store")
        fs.write_snapshots(rebuilt, f"{root}/snapshots", affected)
        if store:
            history = fs.read_history(spark, f"{root}/snapshots")
            fs.update_latest(fs.latest_per_customer(fs.snapshots_between(history, affected[0], affected[-1])), f"{root}/latest")
    return impact


def typed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale line with InvoiceDate as a UTC timestamp and a validity flag."""
    return typed_sale_lines(spark, tables_dir)


def price_error_quarantine(spark: SparkSession, tables_dir: str, factor: float = 10.0, output_dir: str | None = None) -> DataFrame:
    """Sale lines that cost over ``factor`` times what their product usually does.

    They are written to ``<output>/quarantine`` with both prices, and all
    other lines, each once and unchanged, to ``<output>/cleaned``, from which
    features and labels can be built. Returns the quarantined lines.
    """
    out, columns = output_dir or fresh_dir(spark, "price-errors"), TRANSACTIONS.fieldNames()
    judged = checkpointed(judge_prices(distinct_lines(read_table(spark, tables_dir, "transactions")), factor))
    judged.where("not suspect").select(*columns).write.mode("overwrite").parquet(f"{out}/cleaned")
    judged.where("suspect").select(*columns, "unit_price", "usual_price").write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("LineID", "InvoiceNo", "CustomerID", "StockCode", "SalePrice", "unit_price", "usual_price")


def event_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed web events once per event_id, keeping the first arrival."""
    return first_copies(read_table(spark, tables_dir, "web_events"))


def prediction_warehouse_load(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load all score files into the warehouse table partitioned by run date.

    Partitions are (run_date, run_id), so reloading a run replaces only its
    own rows even when two runs share a date.
    """
    path = table or fresh_dir(spark, "prediction-warehouse")
    ing.load_runs(read_table(spark, tables_dir, "prediction_log"), path)
    return ing.read_warehouse(spark, path)


TRANSACTION_INGEST_VALIDATED_SQL = r"""
WITH d AS (SELECT * FROM transactions WHERE LoadDate = DATE '2024-06-26'),
c AS (
  SELECT count(*) FILTER (WHERE CustomerID IS NULL) AS customer_not_null,
         count(*) FILTER (WHERE InvoiceNo IS NULL OR InvoiceNo = '') AS invoice_not_empty,
         count(*) FILTER (WHERE InvoiceDate IS NULL
                          OR NOT regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                          OR try_strptime(replace(InvoiceDate, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL) AS date_parseable,
         count(*) FILTER (WHERE SalePrice IS NULL OR isnan(SalePrice) OR isinf(SalePrice)) AS price_finite,
         count(*) - count(DISTINCT LineID) AS line_unique
  FROM d
)
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM (UNPIVOT c ON customer_not_null, invoice_not_empty, date_parseable, price_finite, line_unique
      INTO NAME rule VALUE violations)"""

LATE_LINE_RESTATEMENT_SQL = r"""
WITH l AS (
  SELECT DISTINCT LineID, CustomerID, try_strptime(replace(InvoiceDate, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts
  FROM transactions
  WHERE LoadDate = DATE '2023-05-28' AND CustomerID IS NOT NULL
    AND regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
),
cutoffs AS (
  SELECT CAST(range AS TIMESTAMP) AS A
  FROM range(TIMESTAMP '2023-01-02 00:00:00', TIMESTAMP '2023-07-04 00:00:00', INTERVAL 7 DAY)
)
SELECT c.A AS cutoff, l.CustomerID, count(*) AS lines
FROM l JOIN cutoffs c ON l.ts <= c.A AND CAST(c.A AS DATE) < DATE '2023-05-28'
WHERE l.ts IS NOT NULL
GROUP BY c.A, l.CustomerID"""

PRICE_ERROR_QUARANTINE_SQL = r"""
WITH p AS (
  SELECT DISTINCT LineID, InvoiceNo, CustomerID, StockCode, SalePrice, abs(SalePrice) / abs(Quantity) AS unit_price
  FROM transactions WHERE Quantity <> 0 AND SalePrice IS NOT NULL AND NOT isnan(SalePrice) AND NOT isinf(SalePrice)
),
u AS (
  SELECT StockCode, unit_price AS usual_price FROM p
  QUALIFY row_number() OVER (PARTITION BY StockCode ORDER BY unit_price) = (count(*) OVER (PARTITION BY StockCode) + 1) // 2
)
SELECT p.*, usual_price FROM p JOIN u USING (StockCode) WHERE usual_price > 0 AND unit_price > 10 * usual_price"""

EVENT_REDELIVERY_DEDUP_SQL = r"""
SELECT event_id, CustomerID, session_id, timezone('UTC', event_timestamp) AS event_timestamp, session_duration_seconds,
       event_type, page, timezone('UTC', received_at) AS received_at
FROM web_events
""" + FIRST_COPY_SQL

PREDICTION_WAREHOUSE_LOAD_SQL = r"""
WITH r AS (SELECT DISTINCT run_id, model_version, CustomerID, CLV_Prediction, scored_at FROM prediction_log)
SELECT run_id, model_version, CustomerID, CLV_Prediction, timezone('UTC', scored_at) AS scored_at,
       CAST(timezone('UTC', min(scored_at) OVER (PARTITION BY run_id)) AS DATE) AS run_date FROM r"""
