"""Point-in-time customer features as of one cutoff.

Purchase features come from one pass over the de-duplicated sale lines:
re-sent copies are removed by a distinct that combines copies map-side,
lines are grouped by (customer, invoice), which spreads a very large
customer over its invoices, then by customer; every step is a partial
aggregate, so hot keys are combined before they are shuffled.
Distinct invoice counts fall out of the first grouping, so no
``count(DISTINCT ...)`` expansion is planned.

Behaviour features come from web events in the 90 days up to the cutoff,
grouped first by (customer, session) and then by customer.

Definitions (days are UTC calendar days; windows include both ends):

- recency: days from first to last purchase (0 for a single day)
- frequency: distinct InvoiceNo (credit notes included)
- monetary: total spend / frequency
- T: days from first purchase to the cutoff
- purchase_count_Nd, total_spend_Nd: invoices and spend in [A - N days, A]
- total_sessions_90d: distinct sessions; avg_session_duration_90d: mean
  session_duration_seconds over event rows; add_to_cart_count_90d
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numeric import quotient, total
from spendcast.functions.time import add_months, as_utc, ts_literal, utc_day
from spendcast.sources.sale_lines import distinct_lines
from spendcast.sources.web_events import first_copies

FEATURE_COLUMNS = [
    "recency", "frequency", "monetary", "T",
    "purchase_count_30d", "total_spend_30d", "purchase_count_90d", "total_spend_90d",
    "total_sessions_90d", "avg_session_duration_90d", "add_to_cart_count_90d",
]
PURCHASE_WINDOWS = (30, 90)
BEHAVIOUR_DAYS = 90
ADD_TO_CART = "add_to_cart"
EVENT_COLUMNS = ["event_id", "received_at", "event_timestamp", "CustomerID", "session_id", "session_duration_seconds", "event_type"]

FEATURE_TYPES = {
    "recency": "bigint", "frequency": "bigint", "monetary": "double", "T": "bigint",
    "purchase_count_30d": "bigint", "total_spend_30d": "double",
    "purchase_count_90d": "bigint", "total_spend_90d": "double",
    "total_sessions_90d": "bigint", "avg_session_duration_90d": "double",
    "add_to_cart_count_90d": "bigint",
}
FEATURE_ROW_COLUMNS = ["CustomerID", *FEATURE_COLUMNS, "EventTime"]


def purchase_summary(lines: DataFrame, as_of, windows=PURCHASE_WINDOWS, label_months: int | None = None,
                     copies: bool = True) -> DataFrame:
    """Per customer with a line at or before ``as_of``: raw purchase aggregates.

    ``lines`` is the output of ``sale_lines``; without ``copies``, of
    ``purchase_sums.read_sums``, where no row repeats another.
    Columns: CustomerID, first_purchase, last_purchase, frequency,
    total_spend (null when every price is null), and for each
    window N purchase_count_{N}d and spend_{N}d. With
    ``label_months`` also ``future_spend``: spend in (A, A + months].
    """
    a = as_utc(as_of)
    upper = add_months(a, label_months) if label_months else a
    d = lines.where(F.col("ts") <= ts_literal(upper))
    d = distinct_lines(d) if copies else d
    past = F.col("ts") <= ts_literal(a)
    invoice_aggs = [
        F.min(F.when(past, F.col("ts"))).alias("first_ts"),
        F.max(F.when(past, F.col("ts"))).alias("last_ts"),
        total(F.when(past, F.col("amount"))).alias("spend"),
        F.max(past).alias("has_past"),
    ]
    for n in windows:
        inside = past & (F.col("ts") >= ts_literal(a - dt.timedelta(days=n)))
        invoice_aggs += [
            F.max(inside).alias(f"in_{n}d"),
            total(F.when(inside, F.col("amount"))).alias(f"spend_{n}d"),
        ]
    if label_months:
        invoice_aggs.append(total(F.when(F.col("ts") > ts_literal(a), F.col("amount"))).alias("future"))
    invoices = d.groupBy("CustomerID", "InvoiceNo").agg(*invoice_aggs)

    customer_aggs = [
        F.min("first_ts").alias("first_purchase"),
        F.max("last_ts").alias("last_purchase"),
        F.count_if("has_past").alias("frequency"),
        total("spend").alias("total_spend"),
    ]
    for n in windows:
        customer_aggs += [
            F.count_if(f"in_{n}d").alias(f"purchase_count_{n}d"),
            total(f"spend_{n}d").alias(f"spend_{n}d"),
        ]
    if label_months:
        customer_aggs.append(total("future").alias("future_spend"))
    return invoices.groupBy("CustomerID").agg(*customer_aggs).where(F.col("frequency") > 0)


def customer_summary(lines: DataFrame, as_of) -> DataFrame:
    """First and last purchase, distinct invoices and total spend up to ``as_of``."""
    s = purchase_summary(lines, as_of, windows=())
    return s.select(
        "CustomerID", "first_purchase", "last_purchase", "frequency",
        F.col("total_spend").cast("double").alias("total_spend"),
    )


def _rfmt_columns(as_of) -> list:
    a_day = F.lit(utc_day_number(as_of))
    return [
        (utc_day("last_purchase") - utc_day("first_purchase")).alias("recency"),
        F.col("frequency"),
        quotient("total_spend", "frequency").alias("monetary"),
        (a_day - utc_day("first_purchase")).alias("T"),
    ]


def utc_day_number(value) -> int:
    """Days since 1970-01-01 of the UTC date of an instant."""
    return (as_utc(value).date() - dt.date(1970, 1, 1)).days


def rfmt_features(lines: DataFrame, as_of) -> DataFrame:
    """Recency, frequency, monetary value and age T per customer."""
    return purchase_summary(lines, as_of, windows=()).select("CustomerID", *_rfmt_columns(as_of))


def _window_columns(windows=PURCHASE_WINDOWS) -> list:
    out = []
    for n in windows:
        out += [
            F.col(f"purchase_count_{n}d"),
            F.coalesce(F.col(f"spend_{n}d").cast("double"), F.lit(0.0)).alias(f"total_spend_{n}d"),
        ]
    return out


def trailing_purchase_window(lines: DataFrame, as_of, windows=PURCHASE_WINDOWS) -> DataFrame:
    """Distinct invoices and spend in each trailing window [A - N days, A]."""
    return purchase_summary(lines, as_of, windows=windows).select("CustomerID", *_window_columns(windows))


def behavioral_summary(events: DataFrame, as_of, days: int = BEHAVIOUR_DAYS) -> DataFrame:
    """Sessions, mean session duration and add-to-cart events in [A - days, A].

    ``events`` are landed web events; of the copies of an event in the window,
    the one received first counts. The time filter is pushed to the Parquet
    scan.
    """
    a = as_utc(as_of)
    in_window = (
        F.col("CustomerID").isNotNull()
        & (F.col("event_timestamp") >= ts_literal(a - dt.timedelta(days=days)))
        & (F.col("event_timestamp") <= ts_literal(a))
    )
    # Copies are combined within each task before they move; the later groupings
    # are partial aggregates too, so neither a hot customer nor a hot session
    # gathers its raw events in one task.
    sessions = first_copies(events.where(in_window).select(*EVENT_COLUMNS)).groupBy("CustomerID", "session_id").agg(
        F.sum("session_duration_seconds").alias("duration_sum"),
        F.count("session_duration_seconds").alias("duration_n"),
        F.count_if(F.col("event_type") == F.lit(ADD_TO_CART)).alias("add_to_cart"),
    )
    return sessions.groupBy("CustomerID").agg(
        F.count("session_id").alias("total_sessions_90d"),
        F.try_divide(F.sum("duration_sum").cast("double"), F.sum("duration_n")).alias("avg_session_duration_90d"),
        F.sum("add_to_cart").alias("add_to_cart_count_90d"),
    )


def feature_rows(purchases: DataFrame, behaviour: DataFrame, as_of, keep: tuple = ()) -> DataFrame:
    """Join purchase aggregates and behaviour into the 13-column feature row.

    Customers with events but no purchase are left out; missing or null
    features become 0. Columns named in ``keep`` pass through after the row.
    """
    joined = purchases.join(behaviour, "CustomerID", "left")
    cols = [F.col("CustomerID"), *_rfmt_columns(as_of), *_window_columns(),
            F.col("total_sessions_90d"), F.col("avg_session_duration_90d"), F.col("add_to_cart_count_90d")]
    row = joined.select(*cols, *[F.col(c) for c in keep])
    filled = row.select(
        "CustomerID",
        *[F.coalesce(F.col(c).cast(FEATURE_TYPES[c]), F.lit(0).cast(FEATURE_TYPES[c])).alias(c)
          for c in FEATURE_COLUMNS],
        ts_literal(as_of).alias("EventTime"),
        *[F.col(c) for c in keep],
    )
    return filled


def customer_features(lines: DataFrame, events: DataFrame, as_of, copies: bool = True) -> DataFrame:
    """Each customer's eleven features as of ``as_of`` (the daily snapshot)."""
    return feature_rows(purchase_summary(lines, as_of, copies=copies), behavioral_summary(events, as_of), as_of)


def forward_spend_label(lines: DataFrame, as_of, observed_until=None, months: int = 12) -> DataFrame:
    """Spend in (A, A + months] for each customer with a line at or before A.

    0 when the customer bought nothing in the horizon; null for everyone when
    ``observed_until`` falls short of the horizon.
    """
    s = purchase_summary(lines, as_of, windows=(), label_months=months)
    return s.select("CustomerID", _label_column(s, as_of, observed_until, months))


def _label_column(frame: DataFrame, as_of, observed_until, months: int):
    horizon = add_months(as_utc(as_of), months)
    complete = observed_until is None or as_utc(observed_until) >= horizon
    label = F.coalesce(F.col("future_spend").cast("double"), F.lit(0.0))
    if not complete:
        label = F.lit(None).cast("double")
    return label.alias("target_12m_spend")


def training_rows(lines: DataFrame, events: DataFrame, as_of, observed_until=None, months: int = 12) -> DataFrame:
    """Feature row plus ``target_12m_spend``, from one pass over the lines."""
    s = purchase_summary(lines, as_of, label_months=months)
    s = s.withColumn("target_12m_spend", _label_column(s, as_of, observed_until, months))
    return feature_rows(s, behavioral_summary(events, as_of), as_of, keep=("target_12m_spend",))
