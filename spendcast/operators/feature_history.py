"""Feature snapshots for many cutoffs in one pass.

Rebuilding a history of weekly snapshots one cutoff at a time would read
every sale line once per cutoff. Here each line and event is read once. The
bounds of all windows cut time into *spans*; everything in one span belongs
to the same windows, so lines are first summed per (customer, invoice, span)
and events per (customer, session, span), and only those sums are copied to
the cutoffs that need them:

- cumulative features (first and last purchase, invoices, spend) are summed
  per customer and *cutoff bucket* (the first cutoff at or after the span)
  and then carried forward to every later cutoff;
- trailing-window features and behaviour join each sum only to the cutoffs
  whose 90-day window holds its span, at most ``90 / step`` of them.

Times are compared as microseconds since 1970, so a day has 24 hours
whatever the session's time zone. The result equals
``features.customer_features`` at every cutoff.

Lines and events may carry ``known_day``, the UTC day on which they arrived;
a cutoff then sees only what had arrived by the end of its own day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.numeric import quotient, total
from spendcast.functions.time import MICROS_PER_DAY, as_utc, ts_literal, utc_day
from spendcast.operators.features import (
    ADD_TO_CART,
    BEHAVIOUR_DAYS,
    EVENT_COLUMNS,
    FEATURE_COLUMNS,
    FEATURE_TYPES,
    PURCHASE_WINDOWS,
)
from spendcast.session import checkpointed
from spendcast.sources.sale_lines import distinct_lines
from spendcast.sources.web_events import first_copies

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros(instant: dt.datetime) -> int:
    return (instant - _EPOCH) // dt.timedelta(microseconds=1)


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("bigint") for v in values])


def _span(micros: Column, cuts: list[int], days: tuple[int, ...]) -> Column:
    """Number of window bounds passed at ``micros``; windows include both ends."""
    bounds = {c + 1 for c in cuts} | {c - n * MICROS_PER_DAY for c in cuts for n in days}
    return F.size(F.filter(_longs(sorted(bounds)), lambda b: b <= micros))


def _holding(micros: Column, cuts: list[int], days: int) -> Column:
    """The cutoffs from number ``known`` on whose window of ``days`` holds ``micros``."""
    return F.filter(_longs(cuts), lambda a, i: (
        (a >= micros) & (a - F.lit(days * MICROS_PER_DAY) <= micros) & (i >= F.col("known"))))


def _known(rows: DataFrame, cuts: list[int]) -> Column:
    """Number of the first cutoff that sees a row."""
    if "known_day" not in rows.columns:
        return F.lit(0)
    return F.size(F.filter(_longs([c // MICROS_PER_DAY for c in cuts]), lambda day: day < F.col("known_day")))


def feature_history(lines: DataFrame, events: DataFrame, cutoffs) -> DataFrame:
    """One feature row per (customer, cutoff); ``EventTime`` is the cutoff."""
    instants = sorted({as_utc(c) for c in cutoffs})
    if not instants:
        raise ValueError("at least one cutoff is needed")
    cuts = [_micros(c) for c in instants]
    us = F.unix_micros("ts")

    # Both the cumulative and the trailing-window branches read these sums, so
    # they are materialised once rather than shuffling the sale lines twice.
    spans = checkpointed(
        distinct_lines(lines.where(F.col("ts") <= ts_literal(instants[-1])))
        .groupBy("CustomerID", "InvoiceNo", _span(us, cuts, PURCHASE_WINDOWS).alias("span"),
                 _known(lines, cuts).alias("known"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), total("amount").alias("spend"))
        .withColumn("us", F.unix_micros("first_ts")))

    # Cumulative part: bucket = index of the first cutoff at or after the span.
    bucket = F.greatest(F.size(F.filter(_longs(cuts), lambda a: a < F.col("us"))), F.col("known"))
    sums = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), total("spend").alias("spend")]
    first_bucket = F.min("b").over(Window.partitionBy("CustomerID", "InvoiceNo"))
    by_bucket = (spans.groupBy("CustomerID", "InvoiceNo", bucket.alias("b")).agg(*sums)
                 .withColumn("new_invoice", (F.col("b") == first_bucket).cast("int"))
                 .where(F.col("b") < len(cuts))
                 .groupBy("CustomerID", "b").agg(*sums, F.sum("new_invoice").alias("new_invoices")))
    carried = by_bucket.withColumn("j", F.explode(F.sequence(F.col("b"), F.lit(len(cuts) - 1))))
    cumulative = carried.groupBy("CustomerID", _longs(cuts)[F.col("j")].alias("cut")).agg(
        F.min("first_ts").alias("first_purchase"), F.max("last_ts").alias("last_purchase"),
        F.sum("new_invoices").alias("frequency"), total("spend").alias("total_spend"))

    # Trailing windows: each sum meets only the cutoffs whose window holds it.
    touched = spans.withColumn("cut", F.explode(_holding(F.col("us"), cuts, max(PURCHASE_WINDOWS))))
    per_invoice_aggs, per_customer_aggs = [], []
    for n in PURCHASE_WINDOWS:
        inside = F.col("us") >= F.col("cut") - F.lit(n * MICROS_PER_DAY)
        per_invoice_aggs += [F.max(inside).alias(f"in_{n}d"), total(F.when(inside, F.col("spend"))).alias(f"s_{n}d")]
        per_customer_aggs += [F.count_if(f"in_{n}d").alias(f"purchase_count_{n}d"),
                              F.coalesce(total(f"s_{n}d"), F.lit(0.0)).alias(f"total_spend_{n}d")]
    trailing = (touched.groupBy("CustomerID", "cut", "InvoiceNo").agg(*per_invoice_aggs)
                .groupBy("CustomerID", "cut").agg(*per_customer_aggs))

    rows = cumulative.join(trailing, ["CustomerID", "cut"], "left").join(
        _behaviour_history(events, instants, cuts), ["CustomerID", "cut"], "left").withColumn(
        "EventTime", F.timestamp_micros("cut"))
    derived = {
        "recency": utc_day("last_purchase") - utc_day("first_purchase"),
        "monetary": quotient("total_spend", "frequency"),
        "T": utc_day("EventTime") - utc_day("first_purchase"),
    }
    return rows.select("CustomerID", *[
        F.coalesce(derived.get(c, F.col(c)).cast(FEATURE_TYPES[c]), F.lit(0).cast(FEATURE_TYPES[c])).alias(c)
        for c in FEATURE_COLUMNS], "EventTime")


def _behaviour_history(events: DataFrame, instants: list[dt.datetime], cuts: list[int]) -> DataFrame:
    us = F.unix_micros("event_timestamp")
    earliest = ts_literal(instants[0] - dt.timedelta(days=BEHAVIOUR_DAYS))
    in_range = (F.col("CustomerID").isNotNull() & (F.col("event_timestamp") >= earliest)
                & (F.col("event_timestamp") <= ts_literal(instants[-1])))
    spans = (first_copies(events.where(in_range).select(*EVENT_COLUMNS, _known(events, cuts).alias("known")))
             .groupBy("CustomerID", "session_id", _span(us, cuts, (BEHAVIOUR_DAYS,)).alias("span"), "known")
             .agg(F.min(us).alias("us"),
                  F.sum("session_duration_seconds").alias("duration_sum"),
                  F.count("session_duration_seconds").alias("duration_n"),
                  F.count_if(F.col("event_type") == F.lit(ADD_TO_CART)).alias("add_to_cart")))
    sessions = (spans.withColumn("cut", F.explode(_holding(F.col("us"), cuts, BEHAVIOUR_DAYS)))
                .groupBy("CustomerID", "session_id", "cut")
                .agg(*[F.sum(c).alias(c) for c in ("duration_sum", "duration_n", "add_to_cart")]))
    return sessions.groupBy("CustomerID", "cut").agg(
        F.count("session_id").alias("total_sessions_90d"),
        F.try_divide(F.sum("duration_sum").cast("double"), F.sum("duration_n")).alias("avg_session_duration_90d"),
        F.sum("add_to_cart").alias("add_to_cart_count_90d"))
