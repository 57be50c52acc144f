"""Rollout experiments: A/B assignment, shadow comparison, canary lists, side-by-side scores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.draws import seeded_uniform
from spendcast.functions.numeric import is_number
from spendcast.operators.ranking import positions


def ab_assignment(customers: DataFrame, seed: int = 42, salt: str = "ab", share_control: float = 0.5) -> DataFrame:
    """control when the seeded draw is below ``share_control``, else treatment.

    Group sizes are not forced equal; a customer's group depends only on its ID.
    """
    u = seeded_uniform("CustomerID", salt, seed)
    return customers.select("CustomerID").distinct().select(
        "CustomerID", F.when(u < F.lit(share_control), "control").otherwise("treatment").alias("group"))


def shadow_compare(champion: DataFrame, challenger: DataFrame, max_diff: float = 0.15) -> DataFrame:
    """Independent mean predictions of two runs and the relative gap.

    Inputs are (CustomerID, p). One row: champion_mean, challenger_mean,
    percent_diff = |challenger - champion| / champion and passed = gap below
    ``max_diff``. A missing or non-positive champion mean, or a missing
    challenger mean, fails with a null gap.
    """
    tagged = (champion.select(F.lit(True).alias("_champ"), "p")
              .unionByName(challenger.select(F.lit(False).alias("_champ"), "p")))
    valid = is_number(F.col("p"))
    means = tagged.agg(
        F.avg(F.when(F.col("_champ") & valid, F.col("p"))).alias("champion_mean"),
        F.avg(F.when(~F.col("_champ") & valid, F.col("p"))).alias("challenger_mean"),
    )
    gap = F.when((F.col("champion_mean") > 0) & F.col("challenger_mean").isNotNull(),
                 F.abs(F.col("challenger_mean") - F.col("champion_mean")) / F.col("champion_mean"))
    return means.withColumn("percent_diff", gap).withColumn(
        "passed", F.coalesce(F.col("percent_diff") < F.lit(max_diff), F.lit(False)))


def score_at_rank(scores: DataFrame, n: int, ranges: int = 1000) -> tuple[float, int] | None:
    """A score near the ``n``-th highest, reached by at least ``n`` rows if there are as many, and how many reach it.

    Rows are counted over equal ranges of scores, and again within the range
    that holds the n-th, until few more than ``n`` reach its lowest score or all
    in it are equal. Each pass brings at most one number a range to the driver.
    """
    reached, part = 0, scores
    low, high = part.agg(F.min("p"), F.max("p")).first()
    while low is not None:
        width = (high - low) / ranges
        if not 0 < width < math.inf:
            return low, reached + part.count()
        counts = part.groupBy(F.floor((F.col("p") - low) / width).alias("range")).agg(
            F.count(F.lit(1)).alias("n"), F.min("p").alias("low"), F.max("p").alias("high")).collect()
        counts.sort(key=lambda r: -r["low"])
        for r in counts:
            if reached + r["n"] >= n or r is counts[-1]:
                break
            reached += r["n"]
        if r["low"] == r["high"] or reached + r["n"] <= 2 * n:
            return r["low"], reached + r["n"]
        low, high = r["low"], r["high"]
        part = part.where(F.col("p").between(low, high))
    return None


def top_customers(scores: DataFrame, n: int) -> DataFrame:
    """The ``n`` highest scores (ties to the smaller CustomerID) with rank 1..n.

    Input (CustomerID, p); output (CustomerID, score, rank). Only rows that
    reach about the n-th score are ranked.
    """
    found = score_at_rank(scores, n)
    above = scores.where(F.col("p") >= found[0]) if found else scores
    if found and found[1] > 2 * n:  # very many share the n-th score
        ranked = positions(above, "p", "CustomerID", descending=True, name="rank")
    else:
        ranked = above.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("p"), "CustomerID")))
    return ranked.where(F.col("rank") <= n).select("CustomerID", F.col("p").alias("score"), F.col("rank").cast("int"))


def canary_segments(champion: DataFrame, challenger: DataFrame, n: int, canary_share: float = 0.05,
                    disjoint: bool = False) -> DataFrame:
    """Control = top n by champion; canary = top ceil(share * n) by challenger.

    With ``disjoint`` the canary is picked first and its customers are
    removed from the champion ranking before control is cut.
    """
    canary_n = math.ceil(round(canary_share * n, 9))
    canary = top_customers(challenger, canary_n)
    pool = champion.join(canary.select("CustomerID"), "CustomerID", "left_anti") if disjoint else champion
    control = top_customers(pool, n)
    return (control.select(F.lit("control").alias("segment"), "CustomerID", "score", "rank")
            .unionByName(canary.select(F.lit("canary").alias("segment"), "CustomerID", "score", "rank")))


def dual_score(prediction_log: DataFrame, champion_version: str = "clv-gbt-v7",
               challenger_version: str = "clv-gbt-v8") -> DataFrame:
    """Champion and challenger predictions side by side per (week, customer).

    The week is the date in the run id; runs without one are left out. Only customers scored by both
    models in a week appear; null predictions stay null.
    """
    week = F.try_to_date(F.regexp_extract("run_id", r"(\d{8})", 1), "yyyyMMdd").alias("week")

    def side(version: str, name: str) -> DataFrame:
        return (prediction_log.where(F.col("model_version") == version)
                .select(week, "CustomerID", F.col("CLV_Prediction").alias(name)).distinct())

    both = side(champion_version, "champion").join(side(challenger_version, "challenger"), ["week", "CustomerID"])
    return both.withColumn("difference", F.col("challenger") - F.col("champion"))
