"""Score-distribution drift: population stability index and run quantiles.

Bins come from baseline deciles. Each run is reduced to one row of bin
counts by a single grouped aggregate (one conditional count per bin), so
no table of (run, bin) pairs has to be built. Edge lists are at most nine
values and travel as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_number
from spendcast.functions.time import utc_date
from spendcast.operators.ranking import exclusive_running_sums
from spendcast.session import checkpointed

DECILES = [round(0.1 * k, 1) for k in range(1, 10)]
SHARE_FLOOR = 1e-6
HIGH, MEDIUM = 0.25, 0.1
QUANTILE_ACCURACY = 10_000


def distinct_scores(prediction_log: DataFrame) -> DataFrame:
    """Prediction rows once per (run, customer); re-loaded copies are identical."""
    return prediction_log.select("run_id", "model_version", "CustomerID", "CLV_Prediction", "scored_at").distinct()


def exact_edges(baseline: DataFrame, quantiles=DECILES) -> list[float]:
    """For each q the smallest value with at least a share q at or below it.

    Equal values are grouped first, cumulative counts over the distinct
    values come from the bucketed global rank, and only the (at most nine)
    edge values are collected, so a value shared by many rows costs one row.
    """
    n = baseline.count()
    if n == 0:
        return []
    targets = sorted({max(1, math.ceil(round(q * n, 9))) for q in quantiles})
    counts = baseline.groupBy("p").agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = exclusive_running_sums(counts, "p", ["_cnt"], descending=False)
    upto = F.col("before__cnt") + F.col("_cnt")
    hits = [F.min(F.when(upto >= F.lit(t), F.col("p"))).alias(f"e{i}") for i, t in enumerate(targets)]
    row = ranked.agg(*hits).first()
    return sorted({row[f"e{i}"] for i in range(len(targets)) if row[f"e{i}"] is not None})


def bin_index(p: Column, edges: list[float]) -> Column:
    """Right-closed bins with open outer ends: number of edges strictly below p."""
    if not edges:
        return F.lit(0)
    return sum((p > F.lit(e)).cast("int") for e in edges)


def baseline_shares(baseline: DataFrame, edges: list[float]) -> list[float]:
    counts = baseline.agg(*[F.count_if(bin_index(F.col("p"), edges) == k).alias(f"c{k}")
                            for k in range(len(edges) + 1)], F.count(F.lit(1)).alias("n")).first()
    n = counts["n"]
    return [max(counts[f"c{k}"] / n, SHARE_FLOOR) if n else SHARE_FLOOR for k in range(len(edges) + 1)]


def severity(psi: Column) -> Column:
    """'high' above 0.25, 'medium' above 0.1, else 'none' (a missing PSI is none)."""
    value = F.coalesce(psi, F.lit(0.0))
    return F.when(value > HIGH, "high").when(value > MEDIUM, "medium").otherwise("none")


def psi_by_run(runs: DataFrame, edges: list[float], expected: list[float]) -> DataFrame:
    """PSI per run against baseline shares ``expected``.

    ``runs`` holds (run_id, CustomerID, p, scored_at) rows once per customer,
    p possibly null or NaN (left out). Output: run_id, run_date, n, psi.
    """
    valid = is_number(F.col("p"))
    b = bin_index(F.col("p"), edges)
    bins = range(len(edges) + 1)
    per_run = runs.groupBy("run_id").agg(
        F.min(utc_date("scored_at")).alias("run_date"),
        F.count_if(valid).alias("n"),
        *[F.count_if(valid & (b == k)).alias(f"_c{k}") for k in bins],
    )
    terms = []
    for k in bins:
        a = F.greatest(F.col(f"_c{k}") / F.col("n"), F.lit(SHARE_FLOOR))
        e = F.lit(expected[k])
        terms.append((a - e) * F.log(a / e))
    psi = F.when(F.col("n") > 0, sum(terms))
    return per_run.select("run_id", "run_date", "n", psi.alias("psi"))


def drift_report(prediction_log: DataFrame, baseline_run: str, model_version: str) -> DataFrame:
    """PSI and severity of every run of ``model_version`` other than the baseline."""
    scores = distinct_scores(prediction_log)
    # The baseline run is read by several passes (count, edges, shares), so it
    # is filtered out of the whole log once and materialised.
    base = checkpointed(scores.where((F.col("run_id") == baseline_run) & is_number(F.col("CLV_Prediction")))
                        .select("CustomerID", F.col("CLV_Prediction").alias("p")))
    edges = exact_edges(base)
    expected = baseline_shares(base, edges)
    runs = (scores.where((F.col("model_version") == model_version) & (F.col("run_id") != baseline_run))
            .select("run_id", "CustomerID", F.col("CLV_Prediction").alias("p"), "scored_at"))
    out = psi_by_run(runs, edges, expected)
    return out.withColumn("severity", severity(F.col("psi")))


def score_quantiles(prediction_log: DataFrame, quantiles=(0.01, 0.1, 0.5, 0.9, 0.99),
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of each run's valid predictions (null when none)."""
    scores = distinct_scores(prediction_log)
    valid = is_number(F.col("CLV_Prediction"))
    agg = scores.groupBy("run_id", "model_version").agg(
        F.count_if(valid).alias("n"),
        F.percentile_approx(F.when(valid, F.col("CLV_Prediction")), list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    return agg.select("run_id", "model_version", "n",
                      *[F.when(F.col("n") > 0, F.col("_q")[i]).alias(name) for i, name in enumerate(names)])


def feature_psi(history: DataFrame, features: list[str], baseline_time) -> DataFrame:
    """PSI of every feature in every snapshot against the baseline snapshot.

    Decile edges per feature come from the baseline snapshot, with equal
    values grouped first (at most nine edges per feature reach the driver).
    Every snapshot is then reduced to bin counts per (snapshot, feature), a
    table bounded by snapshots x features x ten bins.
    """
    long = history.select("EventTime", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])).alias("x")
    ).select("EventTime", "x.feature", "x.v").where(is_number(F.col("v")))
    base = long.where(F.col("EventTime") == F.lit(baseline_time))
    counts = base.groupBy("feature", "v").agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = exclusive_running_sums(counts, "v", ["_cnt"], descending=False, partition_by=["feature"])
    totals = {r["feature"]: r["n"] for r in base.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    upto = F.col("before__cnt") + F.col("_cnt")
    targets = {f: sorted({max(1, math.ceil(round(q * totals[f], 9))) for q in DECILES}) if totals.get(f) else []
               for f in features}
    hits = [F.min(F.when((F.col("feature") == f) & (upto >= F.lit(t)), F.col("v"))).alias(f"e{j}_{i}")
            for j, f in enumerate(features) for i, t in enumerate(targets[f])]
    row = ranked.agg(*hits).first() if hits else None
    edges: dict[str, list[float]] = {
        f: sorted({row[f"e{j}_{i}"] for i in range(len(targets[f])) if row[f"e{j}_{i}"] is not None})
        for j, f in enumerate(features)}
    bin_expr = F.lit(0)
    for f in features:
        bin_expr = F.when(F.col("feature") == f, bin_index(F.col("v"), edges[f])).otherwise(bin_expr)
    binned = long.withColumn("bin", bin_expr).groupBy("EventTime", "feature", "bin").agg(
        F.count(F.lit(1)).alias("c"))
    base_counts = {(r["feature"], r["bin"]): r["c"] for r in
                   binned.where(F.col("EventTime") == F.lit(baseline_time)).collect()}
    expected = [(f, b, max(base_counts.get((f, b), 0) / totals[f], SHARE_FLOOR) if totals.get(f) else SHARE_FLOOR)
                for f in features for b in range(len(edges[f]) + 1)]
    spark = history.sparkSession
    grid = spark.createDataFrame(expected, "feature string, bin int, e double")
    snapshots = binned.groupBy("EventTime", "feature").agg(F.sum("c").alias("n"))
    shares = (snapshots.join(grid, "feature")
              .join(binned, ["EventTime", "feature", "bin"], "left")
              .withColumn("a", F.greatest(F.coalesce(F.col("c"), F.lit(0)) / F.col("n"), F.lit(SHARE_FLOOR))))
    psi = shares.groupBy("EventTime", "feature").agg(
        F.first("n").alias("n"), F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi"))
    return psi.withColumn("severity", severity(F.col("psi")))
