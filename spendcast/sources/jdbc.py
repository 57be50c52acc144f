"""Daily extract of sale lines from the source database over JDBC.

The extract is read in parallel: the numeric key range is split into
``partitions`` strides and each task reads one stride, so the database is
never read through a single connection. The day's rows are then landed
like any other extract (``plans.ingest.transaction_ingest_validated`` works
on the landed table).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendcast.sources.tables import TRANSACTIONS


def read_extract(spark: SparkSession, url: str, table: str, load_day: dt.date, key: str = "LineID",
                 lower: int = 0, upper: int = 10**12, partitions: int = 64,
                 properties: dict | None = None) -> DataFrame:
    """Rows of ``table`` loaded on ``load_day``, read by key strides.

    The day filter is sent to the database with each stride query.
    """
    query = f"(SELECT * FROM {table} WHERE LoadDate = DATE '{load_day.isoformat()}') day_extract"
    df = spark.read.jdbc(url=url, table=query, column=key, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in TRANSACTIONS.fields])
