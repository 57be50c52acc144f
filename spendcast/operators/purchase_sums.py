"""Purchases summed once, as their sale lines are loaded.

A daily feature run must not read years of sale lines again. The store keeps
one row for each customer, invoice and sale time, in a partition for the day on
which the lines were loaded. A run reads the sale lines loaded since, sums them
and adds their partitions; a line that was sold long ago but arrived late is in
the partition of its load day like any other. Features for every cutoff come
from the stored rows, which hold all that features need of a line.

The newest stored day may have been incomplete when it was summed, so each run
sums that day again and replaces it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.numeric import total
from spendcast.sources.files import subfolders, write_partitioned
from spendcast.sources.sale_lines import distinct_lines, sale_lines

SUMS_SCHEMA = "CustomerID bigint, InvoiceNo string, ts timestamp, amount double, load_day date"
HISTORY = dt.date(1970, 1, 1)  # partition of all that the first run finds, but for its newest day


def stored_days(spark: SparkSession, folder: str) -> list[dt.date]:
    """Load days with a partition, in order; the first is ``HISTORY``."""
    return sorted(dt.date.fromisoformat(name.split("=")[1]) for name in subfolders(spark, folder, "load_day="))


def add_new_lines(raw: DataFrame, folder: str, since: dt.date | None = None) -> None:
    """Sum the lines of ``raw`` loaded since the last run and store them.

    Copies of a line carry the same load day, so they are removed within it.
    Pass ``since`` to sum again from an earlier load day, after lines were
    added to or removed from days already stored; days before the second
    stored one are in one partition and are summed again together.
    """
    spark = raw.sparkSession
    days = stored_days(spark, folder)
    start = days[-1] if days else HISTORY
    if days and since and since < start:
        start = max((d for d in days if d <= since), default=HISTORY)
    if start > HISTORY:
        raw = raw.where(F.col("LoadDate") >= F.lit(start))
    newest = raw.agg(F.max("LoadDate")).first()[0]
    day = F.col("LoadDate") if start > HISTORY else F.when(F.col("LoadDate") == F.lit(newest), F.col("LoadDate")).otherwise(F.lit(HISTORY))
    sums = distinct_lines(sale_lines(raw, keep=("LoadDate",))).groupBy("CustomerID", "InvoiceNo", "ts", day.alias("load_day")).agg(total("amount").alias("amount"))
    write_partitioned(sums, folder, ["load_day"], covers=sorted({d for d in days if d >= start} | {start, newest or start}))


def read_sums(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows (CustomerID, InvoiceNo, ts, amount), in place of distinct sale lines."""
    return spark.read.schema(SUMS_SCHEMA).parquet(folder).drop("load_day")
