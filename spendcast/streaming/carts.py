"""Visits in the live event stream that filled a cart and bought nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.functions.numeric import is_number
from spendcast.session import fresh_dir
from spendcast.sources.tables import read_table
from spendcast.streaming.events import PARSED_EVENTS_SQL
from spendcast.streaming.payloads import parsed_records, stream_table
from spendcast.streaming.sinks import current_rows, run_to_end

VISIT = ["session_id", "CustomerID"]


def latest_predictions(prediction_log: DataFrame, model_version: str) -> DataFrame:
    """(CustomerID, CLV_Prediction): each customer's newest usable prediction of a model."""
    usable = prediction_log.where((F.col("model_version") == model_version) & is_number(F.col("CLV_Prediction")))
    return usable.groupBy("CustomerID").agg(
        F.max(F.struct("scored_at", "CLV_Prediction"))["CLV_Prediction"].alias("CLV_Prediction"))


def abandoned_cart_targets(spark: SparkSession, tables_dir: str, model_version: str = "clv-gbt-v7",
                           output_dir: str | None = None,
                           available_now: bool = True) -> DataFrame | list[StreamingQuery]:
    """Abandoned visits with their cart events, last event time and the customer's predicted value.

    Counters per visit are kept in the stream's state without a time limit,
    so a purchase that arrives late still removes its visit. A redelivered
    cart event counts once. With ``available_now=False`` the running query is
    returned instead of the rows.
    """
    out = output_dir or fresh_dir(spark, "abandoned-carts")
    records = parsed_records(stream_table(spark, tables_dir, "event_payloads")).where(
        F.col("session_id").isNotNull() & F.col("CustomerID").isNotNull())
    in_cart = records.where(F.col("event_type") == "add_to_cart")
    once = in_cart.where(F.col("event_id").isNotNull()).dropDuplicates([*VISIT, "event_id"])
    carts = once.unionByName(in_cart.where(F.col("event_id").isNull())).select(
        *VISIT, F.lit(1).alias("cart"), F.lit(0).alias("bought"), F.lit(None).cast("timestamp").alias("at"))
    seen = records.select(*VISIT, F.lit(0).alias("cart"),
                          F.coalesce((F.col("event_type") == "purchase").cast("int"), F.lit(0)).alias("bought"),
                          F.col("event_timestamp").alias("at"))
    visits = seen.unionByName(carts).groupBy(*VISIT).agg(
        F.sum("cart").cast("bigint").alias("cart_events"), F.max("bought").alias("bought"),
        F.max("at").alias("last_event_timestamp"))
    query = run_to_end(visits, f"{out}/_checkpoint", f"{out}/updates", VISIT, available_now=available_now)
    if not available_now:
        return [query]
    abandoned = current_rows(spark, f"{out}/updates", VISIT).where("cart_events > 0 AND bought = 0")
    predicted = latest_predictions(read_table(spark, tables_dir, "prediction_log"), model_version)
    return abandoned.join(predicted, "CustomerID", "left").select(
        *VISIT, "cart_events", "last_event_timestamp", "CLV_Prediction")


# DuckDB statement of the final result.
ABANDONED_CART_TARGETS_SQL = "WITH " + PARSED_EVENTS_SQL + r""",
v AS (
  SELECT session_id, CustomerID,
         count(DISTINCT event_id) FILTER (WHERE event_type = 'add_to_cart')
           + count(*) FILTER (WHERE event_type = 'add_to_cart' AND event_id IS NULL) AS cart_events,
         count(*) FILTER (WHERE event_type = 'purchase') AS bought, timezone('UTC', max(event_timestamp)) AS last_event_timestamp
  FROM parsed WHERE well_formed AND session_id IS NOT NULL AND CustomerID IS NOT NULL GROUP BY ALL
),
p AS (
  SELECT CustomerID, CLV_Prediction FROM prediction_log
  WHERE model_version = 'clv-gbt-v7' AND CLV_Prediction IS NOT NULL AND NOT isnan(CLV_Prediction)
  QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY scored_at DESC, CLV_Prediction DESC) = 1
)
SELECT session_id, CustomerID, cart_events, last_event_timestamp, CLV_Prediction
FROM v LEFT JOIN p USING (CustomerID) WHERE cart_events > 0 AND bought = 0"""
