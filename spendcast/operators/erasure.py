"""Removing customers from stored tables on their request.

``listed`` is always a table of distinct customer IDs. Rows without a customer
stay, and so do all columns as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.json import id_field, with_json_object


def without_customers(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """``rows`` (CustomerID, any others) without those of listed customers."""
    return rows.join(listed, "CustomerID", "left_anti").select(*rows.columns)


def with_named_customers(records: DataFrame) -> DataFrame:
    """Raw event records with ``named``: the IDs that each ``payload`` may name, as an array.

    A JSON object names its CustomerID. Text that is not a JSON object, such as
    a record cut short, may name a customer anywhere, so every number in it
    counts that has no ASCII letter or digit beside it.
    """
    numbers = F.filter(F.split("payload", "[^A-Za-z0-9]+"), lambda word: word.rlike(r"^(0|[1-9][0-9]*)\z"))
    in_text = F.transform(numbers, lambda word: word.try_cast("bigint"))
    named = F.when(F.col("_doc").isNotNull(), F.array(id_field(F.col("_doc"), "CustomerID"))).otherwise(in_text)
    named = F.coalesce(F.array_distinct(F.array_compact(named)), F.array().cast("array<bigint>"))
    return with_json_object(records, "payload", "_doc").select(*records.columns, named.alias("named"))


def records_without_customers(records: DataFrame, listed: DataFrame) -> DataFrame:
    """``records`` (from ``with_named_customers``) that name no listed customer, without ``named``."""
    columns = [c for c in records.columns if c != "named"]
    one = records.where(F.size("named") <= 1).withColumn("CustomerID", F.get("named", F.lit(0)))
    many = records.where(F.size("named") > 1)
    naming = many.select("payload", F.explode("named").alias("CustomerID")).join(listed, "CustomerID", "left_semi").select("payload").distinct()
    return without_customers(one, listed).select(*columns).unionAll(many.join(naming, "payload", "left_anti").select(*columns))


def erasure_receipt(customers: dict[str, DataFrame], listed: DataFrame) -> DataFrame:
    """For each listed customer, the number of its rows in every table of ``customers``, by name; 0 if none.

    Each table is given by the CustomerID of its rows. Rows are counted before
    they move, so a customer with very many costs no more than any other.
    """
    found = listed.select("CustomerID", F.lit(None).cast("string").alias("held_in"))
    for name, rows in customers.items():
        found = found.unionAll(rows.select("CustomerID").join(listed, "CustomerID", "left_semi").select("CustomerID", F.lit(name).alias("held_in")))
    return found.groupBy("CustomerID").agg(*[F.count_if(F.coalesce(F.col("held_in") == name, F.lit(False))).alias(name) for name in customers])
