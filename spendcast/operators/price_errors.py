"""Sale lines whose amount is wrong by a large factor, such as a lost decimal point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_number
from spendcast.operators.ranking import exclusive_running_sums
from spendcast.session import checkpointed


def with_unit_price(lines: DataFrame) -> DataFrame:
    """``lines`` with ``unit_price``, the amount for one unit without its sign; null where there is none."""
    price, units = F.abs("SalePrice"), F.abs(F.col("Quantity").cast("bigint"))
    return lines.withColumn("unit_price", F.when(is_number(price) & (price < float("inf")) & (units > 0), price / units))


def usual_prices(priced: DataFrame) -> DataFrame:
    """(StockCode, usual_price): the lower median of each product's unit prices.

    Equal prices of a product are counted first and then summed up in ranges of
    prices, so a product with a large share of all lines is never sorted in one task.
    """
    counts = checkpointed(priced.where("unit_price is not null").groupBy("StockCode", "unit_price").agg(F.count(F.lit(1)).alias("lines")))
    sums = exclusive_running_sums(counts, "unit_price", ["lines"], descending=False, partition_by=["StockCode"])
    half = counts.groupBy("StockCode").agg(F.ceil(F.sum("lines") / 2).alias("half"))
    return sums.join(half, "StockCode").where(F.col("before_lines") + F.col("lines") >= F.col("half")).groupBy("StockCode").agg(
        F.min("unit_price").alias("usual_price"))


def judge_prices(lines: DataFrame, factor: float = 10.0) -> DataFrame:
    """``lines`` with unit_price, usual_price and ``suspect``: whether one unit costs over ``factor`` times the usual."""
    priced = with_unit_price(lines)
    judged = priced.join(usual_prices(priced), "StockCode", "left")
    suspect = (F.col("usual_price") > 0) & (F.col("unit_price") > factor * F.col("usual_price"))
    return judged.withColumn("suspect", F.coalesce(suspect, F.lit(False)))
