"""Typing and cleaning of raw sale lines.

Raw lines carry ``InvoiceDate`` as text and may repeat: an overlapping
extract re-sends a line as an exact copy with the same ``LineID``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numeric import number_or_null
from spendcast.functions.time import parse_utc_time, sale_time_text_bounds

RAW_COLUMNS = ["LineID", "InvoiceNo", "CustomerID", "InvoiceDate", "StockCode",
               "Description", "Quantity", "SalePrice", "LoadDate"]


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Every raw line with ``InvoiceDate`` as a UTC timestamp and ``date_valid``.

    Nothing is dropped and copies stay; unreadable times become null.
    """
    typed = raw.select(*[
        parse_utc_time("InvoiceDate").alias("InvoiceDate") if c == "InvoiceDate" else F.col(c)
        for c in RAW_COLUMNS
    ])
    return typed.withColumn("date_valid", F.col("InvoiceDate").isNotNull())


def sale_lines(raw: DataFrame, since=None, until=None, keep: tuple = ()) -> DataFrame:
    """Lines usable for customer metrics, not yet de-duplicated.

    Keeps lines with a customer and a readable time. Columns: CustomerID,
    InvoiceNo, LineID, ts (UTC timestamp) and amount (SalePrice; NaN
    and null prices are null). ``since``/``until`` add a text pre-filter
    that the Parquet scan can use; it keeps a superset of the lines with
    time in [since, until], so callers still apply their exact bounds. Columns in ``keep`` follow.
    """
    ts = parse_utc_time("InvoiceDate")
    rows = raw.where(F.col("CustomerID").isNotNull())
    bounds = sale_time_text_bounds(since, until)
    if bounds is not None:
        rows = rows.where(bounds)
    return (
        rows.select("CustomerID", "InvoiceNo", "LineID", ts.alias("ts"), number_or_null("SalePrice").alias("amount"),
                    *keep)
        .where(F.col("ts").isNotNull())
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop re-sent copies.

    Copies are identical rows, so a plain ``distinct`` removes them. It is
    planned as a partial aggregate: each task collapses the copies it holds
    before the shuffle, so even a line re-sent a huge number of times moves
    once per task, and the shuffle key (all columns) spreads a customer with
    a large share of all lines over many tasks. No explicit repartition is
    used, because it would ship every copy before any combining.
    """
    return lines.distinct()
