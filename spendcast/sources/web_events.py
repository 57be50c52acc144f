"""Landed web events, each once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of an event received at the same time go by these columns; nulls come last.
TIES = ["event_timestamp", "session_id", "CustomerID", "event_type", "session_duration_seconds", "page"]


def first_copies(events: DataFrame) -> DataFrame:
    """The copy of each event that was received first, with its columns as they are.

    Every job that counts events takes its copies by this rule, also where
    redelivered copies differ.
    """
    ties = [c for name in TIES if name in events.columns for c in (F.col(name).isNull(), F.col(name))]
    order = F.struct(*[c.alias(f"o{i}") for i, c in enumerate([F.col("received_at"), *ties])])
    row = F.struct(*[F.col(c) for c in events.columns])
    return events.groupBy("event_id").agg(F.min_by(row, order).alias("_row")).select("_row.*")


# The same rule in DuckDB SQL.
FIRST_COPY_SQL = """QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY received_at, event_timestamp NULLS LAST, session_id NULLS LAST, CustomerID NULLS LAST,
      event_type NULLS LAST, session_duration_seconds NULLS LAST, page NULLS LAST) = 1"""
