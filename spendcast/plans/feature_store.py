"""Feature-store jobs: daily publish, history backfill, latest/as-of reads,
latest-table merge, record encoding, lookup for scoring and skipped report.

Jobs that publish take ``store``, a folder on shared storage; when omitted a
fresh folder under the session's checkpoint root is used. Jobs that read the
latest features take the ``store`` that a publishing job wrote; without one
they build the one snapshot that holds the answer from the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.time import as_utc, ts_literal, weekly_cutoffs
from spendcast.operators import feature_store as fs
from spendcast.operators import purchase_sums
from spendcast.operators.feature_history import feature_history
from spendcast.operators.features import FEATURE_ROW_COLUMNS, customer_features
from spendcast.plans.features import DEFAULT_AS_OF, load_sale_lines
from spendcast.session import checkpointed, fresh_dir, small_tasks
from spendcast.sources.requests import accepted_request_lines, parse_request_lines
from spendcast.sources.tables import read_table
from spendcast.sources.web_events import FIRST_COPY_SQL

FIRST_CUTOFF = "2023-01-02T00:00:00+00:00"
LAST_CUTOFF = "2023-07-03T00:00:00+00:00"
DEFAULT_POINT_IN_TIME = "2023-04-15T00:00:00+00:00"
PUBLISH_LOG_SCHEMA = "snapshot_date date, rows bigint, published_at timestamp"


def _store(spark: SparkSession, store: str | None, name: str) -> str:
    return store or fresh_dir(spark, name)


def daily_feature_publish(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                          store: str | None = None) -> DataFrame:
    """Compute features as of a cutoff and publish them as that day's snapshot.

    Only sale lines loaded since the store's last run are read; they are added
    to the purchase sums in ``<store>/purchases``, from which the features
    come, so the result equals one from all lines. Re-running a date replaces
    only its partition. The snapshot is merged into the latest table, and the
    number of published rows is appended to ``<store>/_publish_log``.
    """
    root = _store(spark, store, "feature-store")
    purchase_sums.add_new_lines(read_table(spark, tables_dir, "transactions"), f"{root}/purchases")
    feats = customer_features(purchase_sums.read_sums(spark, f"{root}/purchases"),
                              read_table(spark, tables_dir, "web_events"), as_of, copies=False)
    rows = fs.write_snapshots(feats, f"{root}/snapshots", [as_of])
    day = as_utc(as_of).date()
    published = fs.read_history(spark, f"{root}/snapshots").where(F.col(fs.SNAPSHOT_PARTITION) == F.lit(day))
    fs.update_latest(published, f"{root}/latest")
    log = spark.createDataFrame([(day, rows, dt.datetime.now(dt.timezone.utc))], PUBLISH_LOG_SCHEMA)
    log.write.mode("append").parquet(f"{root}/_publish_log")
    return published.select(*FEATURE_ROW_COLUMNS)


def weekly_history(spark: SparkSession, tables_dir: str, first=FIRST_CUTOFF, last=LAST_CUTOFF) -> DataFrame:
    """The weekly snapshots from ``first`` to ``last`` computed in one pass (not written)."""
    return feature_history(load_sale_lines(spark, tables_dir, until=last),
                           read_table(spark, tables_dir, "web_events"), weekly_cutoffs(first, last))


def feature_history_backfill(spark: SparkSession, tables_dir: str, first=FIRST_CUTOFF, last=LAST_CUTOFF,
                             store: str | None = None) -> DataFrame:
    """Rebuild one snapshot partition per weekly cutoff; reruns replace only those dates.

    Their newest rows are merged into the store's latest table.
    """
    root = _store(spark, store, "feature-store")
    fs.write_snapshots(weekly_history(spark, tables_dir, first, last), f"{root}/snapshots", weekly_cutoffs(first, last))
    rebuilt = fs.snapshots_between(fs.read_history(spark, f"{root}/snapshots"), first, last).select(*FEATURE_ROW_COLUMNS)
    if store:
        fs.update_latest(fs.latest_per_customer(rebuilt), f"{root}/latest")
    return rebuilt


def latest_features(spark: SparkSession, tables_dir: str, as_of=None, store: str | None = None) -> DataFrame:
    """Each customer's newest snapshot row, or the newest at or before ``as_of``.

    With a ``store`` the newest rows are read from its latest table, and those
    of an earlier time from the snapshot history. Without one the newest weekly
    cutoff is built from the raw tables, and materialised; a customer in one
    snapshot is in every later one, so it holds them all.
    """
    if store and as_of is None:
        latest = fs.read_latest_table(spark, f"{store}/latest")
        return latest if latest else fs.latest_per_customer(fs.read_history(spark, f"{store}/snapshots"))
    if store:
        return fs.as_of_rows(fs.read_history(spark, f"{store}/snapshots"), as_of)
    as_of = as_of or LAST_CUTOFF
    cutoffs = [c for c in weekly_cutoffs(FIRST_CUTOFF, LAST_CUTOFF) if c <= as_utc(as_of)]
    newest = (cutoffs or [as_utc(FIRST_CUTOFF)])[-1]
    lines, events = load_sale_lines(spark, tables_dir, until=newest), read_table(spark, tables_dir, "web_events")
    rows = customer_features(lines, events, newest)
    if not cutoffs:
        return rows.where(F.lit(False))
    with small_tasks(spark, lines, events):
        return checkpointed(rows)


def feature_table_latest(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Each customer's newest row over the weekly snapshot history."""
    return latest_features(spark, tables_dir, store=store)


def feature_table_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_POINT_IN_TIME,
                        store: str | None = None) -> DataFrame:
    """Each customer's newest snapshot row at or before ``as_of``."""
    return latest_features(spark, tables_dir, as_of, store)


def feature_latest_merge(spark: SparkSession, tables_dir: str, table: str | None = None,
                         snapshot_as_of=LAST_CUTOFF) -> DataFrame:
    """Upsert the snapshot at ``snapshot_as_of`` into the latest-features table.

    The stored latest table is replaced by a new complete version; the merged
    table is returned as read from that version. When ``table`` has no
    version yet, the previous latest table is the weekly snapshot before the
    new cutoff; both are then computed in one pass over the raw tables.
    """
    root = table or fresh_dir(spark, "latest-features")
    cutoff = ts_literal(snapshot_as_of)
    previous = fs.read_latest_table(spark, root)
    if previous is None:
        new = as_utc(snapshot_as_of)
        cuts = [c for c in weekly_cutoffs(FIRST_CUTOFF, new) if c < new][-1:] + [new]
        history = checkpointed(feature_history(load_sale_lines(spark, tables_dir, until=new),
                                               read_table(spark, tables_dir, "web_events"), cuts))
        previous = history.where(F.col("EventTime") < cutoff)
        snapshot = history.where(F.col("EventTime") == cutoff)
    else:
        snapshot = customer_features(load_sale_lines(spark, tables_dir, until=snapshot_as_of),
                                     read_table(spark, tables_dir, "web_events"), snapshot_as_of)
    return fs.read_version(spark, fs.write_version(fs.merge_latest(previous, snapshot), root))


def feature_record_encode(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The latest feature rows as (CustomerID, FeatureName, ValueAsString) records."""
    return fs.encode_records(latest_features(spark, tables_dir, store=store))


def feature_record_decode(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Records decoded back to ordered numeric rows; bad customers left out."""
    return fs.decode_records(feature_record_encode(spark, tables_dir, store))


def accepted_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_request_lines(parse_request_lines(read_table(spark, tables_dir, "scoring_requests")))


def feature_lookup(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Latest feature row for every accepted request line; unknown IDs give no row."""
    return accepted_requests(spark, tables_dir).join(
        latest_features(spark, tables_dir, store=store), "CustomerID").select("request_line_id", *FEATURE_ROW_COLUMNS)


def skipped_customers(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Requested customers that cannot be scored, with the reason, per request file."""
    from spendcast.operators.scoring import skipped_report

    records = feature_record_encode(spark, tables_dir, store)
    return skipped_report(accepted_requests(spark, tables_dir), fs.record_status(records))


def scoring_request_parse(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Customer IDs of every line of the request files without bad lines.

    Each file's verdict (lines, bad lines, passed) is written as JSON lines to
    ``report_dir`` (a fresh folder when not given), so rejected files are
    reported with their number of bad lines.
    """
    from spendcast.sources.files import write_json_lines
    from spendcast.sources.requests import request_file_report as report

    parsed = parse_request_lines(read_table(spark, tables_dir, "scoring_requests"))
    write_json_lines(report(parsed), report_dir or fresh_dir(spark, "request-report"))
    return accepted_request_lines(parsed)


def request_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request file: lines, bad lines and whether it passes."""
    from spendcast.sources.requests import request_file_report as report

    return report(parse_request_lines(read_table(spark, tables_dir, "scoring_requests")))


# DuckDB statements of the same results with default parameters.

def _history_sql(first: str = "2023-01-02", last: str = "2023-07-03") -> str:
    from spendcast.plans.features import CLEAN_SALE_LINES_SQL

    return "WITH " + CLEAN_SALE_LINES_SQL + f""",
cutoffs AS (
  SELECT CAST(range AS TIMESTAMP) AS A
  FROM range(TIMESTAMP '{first} 00:00:00', TIMESTAMP '{last} 00:00:00' + INTERVAL 1 DAY, INTERVAL 7 DAY)
),
past AS (SELECT c.A, l.* FROM lines l JOIN cutoffs c ON l.ts <= c.A),
purchases AS (
  SELECT A, CustomerID, min(ts) AS f, max(ts) AS l, count(DISTINCT InvoiceNo) AS frequency, fsum(amount) AS spend,
         count(DISTINCT InvoiceNo) FILTER (WHERE ts >= A - INTERVAL 30 DAY) AS pc30,
         coalesce(fsum(amount) FILTER (WHERE ts >= A - INTERVAL 30 DAY), 0) AS s30,
         count(DISTINCT InvoiceNo) FILTER (WHERE ts >= A - INTERVAL 90 DAY) AS pc90,
         coalesce(fsum(amount) FILTER (WHERE ts >= A - INTERVAL 90 DAY), 0) AS s90
  FROM past GROUP BY A, CustomerID
),
events AS (
  SELECT event_id, CustomerID, session_id, timezone('UTC', event_timestamp) AS ts, session_duration_seconds, event_type
  FROM web_events
  WHERE CustomerID IS NOT NULL AND timezone('UTC', event_timestamp) >= TIMESTAMP '{first} 00:00:00' - INTERVAL 90 DAY
    AND timezone('UTC', event_timestamp) <= TIMESTAMP '{last} 00:00:00'
  {FIRST_COPY_SQL}
),
behaviour AS (
  SELECT c.A, e.CustomerID, count(DISTINCT e.session_id) AS sessions, avg(e.session_duration_seconds) AS dur,
         count(*) FILTER (WHERE e.event_type = 'add_to_cart') AS atc
  FROM events e JOIN cutoffs c ON e.ts >= c.A - INTERVAL 90 DAY AND e.ts <= c.A
  GROUP BY c.A, e.CustomerID
),
history AS (
  SELECT p.CustomerID,
         CAST(date_diff('day', CAST(f AS DATE), CAST(l AS DATE)) AS BIGINT) AS recency,
         frequency,
         coalesce(CAST(spend AS DOUBLE) / frequency, 0) AS monetary,
         CAST(date_diff('day', CAST(f AS DATE), CAST(p.A AS DATE)) AS BIGINT) AS T,
         pc30 AS purchase_count_30d, CAST(s30 AS DOUBLE) AS total_spend_30d,
         pc90 AS purchase_count_90d, CAST(s90 AS DOUBLE) AS total_spend_90d,
         coalesce(b.sessions, 0) AS total_sessions_90d,
         coalesce(b.dur, 0) AS avg_session_duration_90d,
         coalesce(b.atc, 0) AS add_to_cart_count_90d,
         p.A AS EventTime
  FROM purchases p LEFT JOIN behaviour b ON b.A = p.A AND b.CustomerID = p.CustomerID
)"""


FEATURE_HISTORY_BACKFILL_SQL = _history_sql() + "\nSELECT * FROM history"

FEATURE_TABLE_LATEST_SQL = _history_sql() + r""",
latest AS (SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY EventTime DESC) = 1)
SELECT * FROM latest"""

FEATURE_TABLE_AS_OF_SQL = _history_sql() + r"""
SELECT * FROM history WHERE EventTime <= TIMESTAMP '2023-04-15 00:00:00'
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY EventTime DESC) = 1"""

FEATURE_LATEST_MERGE_SQL = _history_sql() + r"""
SELECT * FROM history
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY EventTime DESC) = 1"""

_ENCODE_SQL = r""",
records AS (
  UNPIVOT (
    SELECT CustomerID AS _key, CAST(CustomerID AS VARCHAR) AS CustomerID,
           CAST(recency AS VARCHAR) AS recency, CAST(frequency AS VARCHAR) AS frequency,
           CAST(CAST(round(monetary, 6) AS DECIMAL(38,6)) AS VARCHAR) AS monetary,
           CAST(T AS VARCHAR) AS T,
           CAST(purchase_count_30d AS VARCHAR) AS purchase_count_30d,
           CAST(CAST(round(total_spend_30d, 6) AS DECIMAL(38,6)) AS VARCHAR) AS total_spend_30d,
           CAST(purchase_count_90d AS VARCHAR) AS purchase_count_90d,
           CAST(CAST(round(total_spend_90d, 6) AS DECIMAL(38,6)) AS VARCHAR) AS total_spend_90d,
           CAST(total_sessions_90d AS VARCHAR) AS total_sessions_90d,
           CAST(CAST(round(avg_session_duration_90d, 6) AS DECIMAL(38,6)) AS VARCHAR) AS avg_session_duration_90d,
           CAST(add_to_cart_count_90d AS VARCHAR) AS add_to_cart_count_90d,
           strftime(EventTime, '%Y-%m-%dT%H:%M:%SZ') AS EventTime
    FROM latest)
  ON COLUMNS(* EXCLUDE (_key)) INTO NAME FeatureName VALUE ValueAsString
)"""

FEATURE_RECORD_ENCODE_SQL = FEATURE_TABLE_LATEST_SQL.replace("\nSELECT * FROM latest", "") + _ENCODE_SQL + r"""
SELECT _key AS CustomerID, FeatureName, ValueAsString FROM records"""

FEATURE_RECORD_DECODE_SQL = FEATURE_TABLE_LATEST_SQL.replace("\nSELECT * FROM latest", "") + r"""
SELECT CustomerID, CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
       CAST(CAST(round(monetary, 6) AS DECIMAL(38,6)) AS DOUBLE) AS monetary, CAST(T AS DOUBLE) AS T,
       CAST(purchase_count_30d AS DOUBLE) AS purchase_count_30d,
       CAST(CAST(round(total_spend_30d, 6) AS DECIMAL(38,6)) AS DOUBLE) AS total_spend_30d,
       CAST(purchase_count_90d AS DOUBLE) AS purchase_count_90d,
       CAST(CAST(round(total_spend_90d, 6) AS DECIMAL(38,6)) AS DOUBLE) AS total_spend_90d,
       CAST(total_sessions_90d AS DOUBLE) AS total_sessions_90d,
       CAST(CAST(round(avg_session_duration_90d, 6) AS DECIMAL(38,6)) AS DOUBLE) AS avg_session_duration_90d,
       CAST(add_to_cart_count_90d AS DOUBLE) AS add_to_cart_count_90d
FROM latest"""


def with_requests(sql: str) -> str:
    from spendcast.sources.requests import PARSED_REQUESTS_SQL

    return sql.replace("WITH ", "WITH " + PARSED_REQUESTS_SQL + ",", 1)


SCORING_REQUEST_PARSE_SQL = with_requests("WITH x AS (SELECT 1)\nSELECT request_line_id, request_file, line_no, CustomerID FROM accepted")

FEATURE_LOOKUP_SQL = with_requests(FEATURE_TABLE_LATEST_SQL.replace("\nSELECT * FROM latest", "")) + r"""
SELECT a.request_line_id, l.* FROM accepted a JOIN latest l USING (CustomerID)"""

SKIPPED_CUSTOMERS_SQL = with_requests(FEATURE_TABLE_LATEST_SQL.replace("\nSELECT * FROM latest", "")) + r"""
SELECT a.request_file, a.CustomerID, 'no_record' AS reason, count(*) AS lines
FROM accepted a LEFT JOIN latest l USING (CustomerID)
WHERE l.CustomerID IS NULL
GROUP BY a.request_file, a.CustomerID"""
