"""What customers went on to spend: A/B read-outs and value by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.time import ts_literal, utc_date
from spendcast.plans.experiments import assigned_customers
from spendcast.plans.features import CLEAN_SALE_LINES_SQL, load_sale_lines
from spendcast.session import checkpointed
from spendcast.sources.requests import PARSED_REQUESTS_SQL
from spendcast.sources.sale_lines import distinct_lines
from spendcast.sources.tables import read_table


def ab_test_readout(spark: SparkSession, tables_dir: str, request_file: str = "active_customers_2024-06-03.jsonl",
                    start="2024-06-03", end="2024-07-01", seed: int = 42) -> DataFrame:
    """Mean spend of control and treatment customers in [start, end), and whether it differs.

    Customers who bought nothing count with 0. ``significant`` means a
    difference of more than 1.96 standard errors; it and the standard error
    are null while a group has fewer than two customers.
    """
    lines = load_sale_lines(spark, tables_dir, since=start, until=end).where(
        (F.col("ts") >= ts_literal(start)) & (F.col("ts") < ts_literal(end)))
    spend = distinct_lines(lines).groupBy("CustomerID").agg(F.sum("amount").alias("y"))
    y = F.coalesce("y", F.lit(0.0))
    sides = {side: F.col("group") == side for side in ("control", "treatment")}
    stats = assigned_customers(spark, tables_dir, request_file, seed).join(spend, "CustomerID", "left").agg(
        *[F.count_if(mine).alias(f"n_{side}") for side, mine in sides.items()],
        *[F.avg(F.when(mine, y)).alias(f"mean_{side}") for side, mine in sides.items()],
        *[F.var_samp(F.when(mine, y)).alias(f"var_{side}") for side, mine in sides.items()])
    error = F.sqrt(F.try_divide("var_control", "n_control") + F.try_divide("var_treatment", "n_treatment"))
    return stats.select(
        "n_control", "n_treatment", "mean_control", "mean_treatment",
        (F.col("mean_treatment") - F.col("mean_control")).alias("difference"), error.alias("std_error"),
    ).withColumn("significant", F.abs("difference") > F.lit(1.96) * F.col("std_error"))


def cohort_value_curve(spark: SparkSession, tables_dir: str, as_of="2024-07-01") -> DataFrame:
    """Spend per acquired customer by months since the first purchase, per acquisition channel.

    A cohort is the UTC calendar month of a customer's first sale line up to
    ``as_of``. Every cohort and channel has a row for each month up to the
    newest month with a sale, also for months in which it bought nothing.
    """
    lines = load_sale_lines(spark, tables_dir, until=as_of).where(F.col("ts") <= ts_literal(as_of))
    months = distinct_lines(lines).groupBy("CustomerID", F.trunc(utc_date("ts"), "month").alias("month")).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("spend"))
    first = F.min("month").over(Window.partitionBy("CustomerID"))
    profiles = read_table(spark, tables_dir, "customer_profiles").select("CustomerID", "acquisition_channel")
    group = ["cohort_month", "acquisition_channel"]
    cells = checkpointed(months.withColumn("cohort_month", first).join(profiles, "CustomerID", "left").groupBy(
        *group, _months_between("month", "cohort_month").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spend").alias("spend")))
    newest = cells.agg(F.max(F.add_months("cohort_month", F.col("month_offset")))).first()[0]
    # Months without sales come in as zeros, so a null channel needs no join.
    every_month = F.sequence(F.lit(0), _months_between(F.lit(newest), "cohort_month"))
    zeros = cells.where("month_offset = 0").select(
        *group, F.explode(every_month).alias("month_offset"), F.lit(0).cast("bigint").alias("active_customers"),
        F.lit(0.0).alias("spend"))
    filled = cells.unionByName(zeros).groupBy(*group, "month_offset").agg(
        F.sum("active_customers").alias("active_customers"), F.sum("spend").alias("spend"))
    so_far = Window.partitionBy(*group).orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    customers = F.first("active_customers").over(so_far)
    return filled.select(*group, "month_offset", customers.alias("customers"), "active_customers", "spend",
                         (F.sum("spend").over(so_far) / customers).alias("value_per_customer"))


def _months_between(later, earlier):
    """Whole months between two first days of a month."""
    return F.months_between(later, earlier).cast("int")


AB_TEST_READOUT_SQL = "WITH " + PARSED_REQUESTS_SQL + "," + CLEAN_SALE_LINES_SQL + r""",
groups AS (
  SELECT DISTINCT CustomerID,
         (CAST('0x' || substr(md5('ab:42:' || CAST(CustomerID AS VARCHAR)), 1, 8) AS BIGINT) + 0.5) / 4294967296.0 < 0.5 AS control
  FROM parsed WHERE request_file = 'active_customers_2024-06-03.jsonl'
),
spend AS (
  SELECT CustomerID, sum(amount) AS y FROM lines
  WHERE ts >= TIMESTAMP '2024-06-03' AND ts < TIMESTAMP '2024-07-01' GROUP BY CustomerID
),
s AS (SELECT control, coalesce(y, 0) AS y FROM groups LEFT JOIN spend USING (CustomerID)),
t AS (
  SELECT count(*) FILTER (WHERE control) AS n_control, count(*) FILTER (WHERE NOT control) AS n_treatment,
         avg(y) FILTER (WHERE control) AS mean_control, avg(y) FILTER (WHERE NOT control) AS mean_treatment,
         var_samp(y) FILTER (WHERE control) AS vc, var_samp(y) FILTER (WHERE NOT control) AS vt
  FROM s
)
SELECT n_control, n_treatment, mean_control, mean_treatment, mean_treatment - mean_control AS difference,
       sqrt(vc / n_control + vt / n_treatment) AS std_error,
       abs(mean_treatment - mean_control) > 1.96 * sqrt(vc / n_control + vt / n_treatment) AS significant
FROM t"""

COHORT_VALUE_CURVE_SQL = "WITH " + CLEAN_SALE_LINES_SQL + r""",
l AS (SELECT CustomerID, date_trunc('month', ts) AS m, amount FROM lines WHERE ts <= TIMESTAMP '2024-07-01'),
c AS (SELECT CustomerID, min(m) AS cohort, any_value(p.acquisition_channel) AS channel
      FROM l LEFT JOIN customer_profiles p USING (CustomerID) GROUP BY CustomerID),
sizes AS (SELECT cohort, channel, count(*) AS customers FROM c GROUP BY ALL),
grid AS (
  SELECT cohort, channel, customers, unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM l)) + 1)) AS k FROM sizes
),
cells AS (
  SELECT cohort, channel, date_diff('month', cohort, m) AS k, count(DISTINCT CustomerID) AS active,
         coalesce(sum(amount), 0) AS spend
  FROM l JOIN c USING (CustomerID) GROUP BY ALL
)
SELECT CAST(g.cohort AS DATE) AS cohort_month, g.channel AS acquisition_channel, CAST(g.k AS INTEGER) AS month_offset,
       customers, coalesce(active, 0) AS active_customers, coalesce(spend, 0) AS spend,
       sum(coalesce(spend, 0)) OVER (PARTITION BY g.cohort, g.channel ORDER BY g.k) / customers AS value_per_customer
FROM grid g LEFT JOIN cells x ON x.cohort = g.cohort AND x.k = g.k AND x.channel IS NOT DISTINCT FROM g.channel"""
