"""Monitoring of models and features in production: realised performance of
every scoring run, damage done by late data, and retraining on an alert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_number
from spendcast.functions.time import MICROS_PER_DAY, add_months, as_utc, ts_literal, utc_date, utc_day, weekly_cutoffs
from spendcast.operators import evaluation as ev
from spendcast.operators import experiments as ex
from spendcast.operators import model as mdl
from spendcast.operators.feature_history import feature_history
from spendcast.operators.features import FEATURE_COLUMNS
from spendcast.operators.scores import run_monday, run_scores
from spendcast.plans.drift import DEFAULT_MODEL_VERSION, prediction_drift_monitor
from spendcast.plans.feature_store import FIRST_CUTOFF, LAST_CUTOFF
from spendcast.plans.features import CLEAN_SALE_LINES_SQL, customer_features, load_sale_lines
from spendcast.plans.training import TrainedModel, raw_tables
from spendcast.session import checkpointed, fresh_dir, small_tasks
from spendcast.sources.files import write_json_lines
from spendcast.sources.sale_lines import distinct_lines, sale_lines
from spendcast.sources.tables import read_table
from spendcast.sources.web_events import first_copies

# Smallest change of a feature value that counts as a change.
TOLERANCE = 0.005
RETRAINING_SCHEMA = (
    "psi double, severity string, degraded boolean, retrained boolean, test_rmse double, test_gini double, "
    "accepted boolean, champion_mean double, challenger_mean double, percent_diff double, passed boolean, "
    "ready_for_canary boolean")


def spend_after(lines: DataFrame, days: list[dt.date], months: int = 12) -> DataFrame:
    """(run_date, CustomerID, y): spend in the ``months`` after each of ``days``.

    Each line is read once. Lines are summed per customer between window
    bounds before the sums are copied to the days whose window holds them.
    """
    micros = {d: (d - dt.date(1970, 1, 1)).days * MICROS_PER_DAY for d in days}
    ends = {d: (add_months(as_utc(d), months).date() - dt.date(1970, 1, 1)).days * MICROS_PER_DAY for d in days}
    bounds = sorted({*micros.values(), *ends.values()})
    us = F.unix_micros("ts")
    passed = F.size(F.filter(F.array(*[F.lit(b).cast("bigint") for b in bounds]), lambda b: b < us))
    sums = distinct_lines(lines.where((F.col("ts") > ts_literal(min(days)))
                                      & (F.col("ts") <= ts_literal(add_months(as_utc(max(days)), months))))
                          ).groupBy("CustomerID", passed.alias("span")).agg(
        F.min(us).alias("us"), F.sum("amount").alias("spend"))
    windows = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(micros[d]).cast("bigint").alias("start"),
                                 F.lit(ends[d]).cast("bigint").alias("end")) for d in days])
    holding = F.filter(windows, lambda w: (w["start"] < F.col("us")) & (F.col("us") <= w["end"]))
    return sums.withColumn("w", F.explode(holding)).groupBy(F.col("w.day").alias("run_date"), "CustomerID").agg(
        F.sum("spend").alias("y"))


def model_performance_monitor(spark: SparkSession, tables_dir: str, observed_until="2024-07-01",
                              output_dir: str | None = None) -> DataFrame:
    """RMSE and Gini of every scoring run against the 12 months of spend that followed.

    A run is degraded when it is outside the limits of the release gate. The
    measures are null while the 12 months are not over and for a run without
    usable predictions. Writes ``report`` and ``alerts`` (the degraded runs)
    as JSON lines.
    """
    log = read_table(spark, tables_dir, "prediction_log")
    runs = checkpointed(log.groupBy("run_id").agg(F.min(utc_date("scored_at")).alias("run_date")))
    days = sorted(r["run_date"] for r in runs.select("run_date").distinct().collect())
    over = [d for d in days if add_months(as_utc(d), 12) <= as_utc(observed_until)]
    scores = (log.where(is_number(F.col("CLV_Prediction")))
              .select("run_id", "CustomerID", F.col("CLV_Prediction").alias("p")).distinct().join(runs, "run_id"))
    if over:
        spend = spend_after(load_sale_lines(spark, tables_dir, since=over[0], until=add_months(as_utc(over[-1]), 12)), over)
        scores = scores.join(spend, ["run_date", "CustomerID"], "left")
    else:
        scores = scores.withColumn("y", F.lit(0.0))
    with small_tasks(spark, read_table(spark, tables_dir, "transactions")):
        scored = checkpointed(scores.select("run_id", "p", F.coalesce("y", F.lit(0.0)).alias("y")))
    measured = ev.gini_table(scored, ["run_id"], with_squared_error=True)
    complete = F.col("run_date").isin(over) & (F.col("n") > 0)
    report = runs.join(measured, "run_id", "left").select(
        "run_id", "run_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(complete, F.sqrt(F.col("_sse") / F.col("n"))).alias("rmse"),
        F.when(complete, F.col("gini")).alias("gini"),
    ).withColumn("degraded", (F.col("rmse") > ev.MAX_RMSE) | (F.col("gini") < ev.MIN_GINI))
    report = checkpointed(report)
    out = output_dir or fresh_dir(spark, "model-performance")
    write_json_lines(report, f"{out}/report")
    write_json_lines(report.where("degraded"), f"{out}/alerts")
    return report


def feature_changes(final: DataFrame, served: DataFrame, cutoffs: list) -> DataFrame:
    """Per cutoff and feature: customers, how many changed, and the mean change."""
    theirs = served.select("CustomerID", "EventTime", *[F.col(c).alias(f"served_{c}") for c in FEATURE_COLUMNS])
    joined = final.join(theirs, ["CustomerID", "EventTime"], "left")
    aggs = []
    for c in FEATURE_COLUMNS:
        gap = F.abs(F.col(c).cast("double") - F.coalesce(F.col(f"served_{c}").cast("double"), F.lit(0.0)))
        change = F.when(gap <= TOLERANCE, 0.0).otherwise(gap)
        aggs.append(F.struct(F.lit(c).alias("feature"), F.count_if(change > 0).alias("changed"),
                             F.avg(change).alias("mean_change")))
    per_cutoff = joined.groupBy(F.col("EventTime").alias("cutoff")).agg(
        F.count(F.lit(1)).alias("customers"), F.array(*aggs).alias("found"))
    every = final.sparkSession.createDataFrame([(as_utc(c),) for c in cutoffs], "cutoff timestamp")
    none = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(0).cast("bigint").alias("changed"),
                              F.lit(None).cast("double").alias("mean_change")) for c in FEATURE_COLUMNS])
    return every.join(per_cutoff, "cutoff", "left").select(
        "cutoff", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.inline(F.coalesce("found", none))).select("cutoff", "feature", "customers", "changed", "mean_change")


def late_data_feature_audit(spark: SparkSession, tables_dir: str, first=FIRST_CUTOFF, last=LAST_CUTOFF) -> DataFrame:
    """How far data that arrived late changed each stored feature snapshot.

    Compares every weekly snapshot built from all rows with the one that
    scoring saw, built from what had arrived by the end of the cutoff's day.
    """
    cutoffs = weekly_cutoffs(first, last)
    raw = read_table(spark, tables_dir, "transactions")
    lines = sale_lines(raw, until=last, keep=(F.unix_date("LoadDate").alias("known_day"),))
    events = checkpointed(first_copies(read_table(spark, tables_dir, "web_events")).withColumn(
        "known_day", utc_day("received_at")))
    final = feature_history(lines.drop("known_day"), events.drop("known_day"), cutoffs)
    return feature_changes(final, feature_history(lines, events, cutoffs), cutoffs)


def automated_retraining(spark: SparkSession, tables_dir: str, champion_run: str = "score-20230703-v7",
                         trees: int = 150, model_dir: str | None = None, report_dir: str | None = None) -> DataFrame:
    """Train a challenger when the champion drifts or degrades, and test it for a canary.

    Without an alert nothing is trained and the later columns are null. The
    challenger is saved only when the release gate accepts it; the row is
    written as JSON to ``report_dir``.
    """
    drift = prediction_drift_monitor(spark, tables_dir).where(F.col("run_id") == champion_run).first()
    versions = read_table(spark, tables_dir, "prediction_log").where(
        F.col("model_version") == DEFAULT_MODEL_VERSION).select("run_id").distinct()
    judged = model_performance_monitor(spark, tables_dir).where(F.col("degraded").isNotNull()).join(versions, "run_id")
    newest = judged.orderBy(F.desc("run_date"), F.desc("run_id")).first()
    row = {"psi": drift["psi"] if drift else None, "severity": drift["severity"] if drift else "none",
           "degraded": bool(newest and newest["degraded"])}
    row["retrained"] = row["degraded"] or row["severity"] != "none"
    if row["retrained"]:
        row |= _challenger(spark, tables_dir, champion_run, trees, model_dir)
    names = [field.split()[0] for field in RETRAINING_SCHEMA.split(", ")]
    report = spark.createDataFrame([tuple(row.get(name) for name in names)], RETRAINING_SCHEMA)
    write_json_lines(report, report_dir or fresh_dir(spark, "retraining-report"))
    return report


def _challenger(spark: SparkSession, tables_dir: str, champion_run: str, trees: int, model_dir: str | None) -> dict:
    """Train, gate and shadow-test a challenger against the champion's run."""
    trained = TrainedModel(spark, tables_dir, trees=trees)
    scored = checkpointed(trained.scored())
    test = scored.where("split = 'test'")
    countries = read_table(spark, tables_dir, "customer_profiles").select("CustomerID", "country")
    holdout = ev.holdout_metrics(scored).first()
    fair = ev.disparate_impact(test.join(countries, "CustomerID")).first()["passed"]
    accepted = ev.release_gate(holdout["rmse"], holdout["gini"], fair)["accepted"]
    if accepted:
        mdl.save(trained.pipeline, model_dir or fresh_dir(spark, "clv-model"))

    log = read_table(spark, tables_dir, "prediction_log")
    customers = log.where(F.col("run_id") == champion_run).select("CustomerID").distinct()
    features = customer_features(spark, tables_dir, as_of=run_monday(log, champion_run)).join(customers, "CustomerID")
    with small_tasks(spark, *raw_tables(spark, tables_dir)):
        features = checkpointed(features)
    challenger = mdl.predict(trained.pipeline, features, ["CustomerID"]).withColumnRenamed(mdl.PREDICTION, "p")
    shadow = ex.shadow_compare(run_scores(log, champion_run), challenger).first().asDict()
    return {"test_rmse": holdout["rmse"], "test_gini": holdout["gini"], "accepted": accepted, **shadow,
            "ready_for_canary": accepted and shadow["passed"]}


MODEL_PERFORMANCE_MONITOR_SQL = "WITH " + CLEAN_SALE_LINES_SQL + r""",
runs AS (SELECT run_id, CAST(timezone('UTC', min(scored_at)) AS DATE) AS run_date FROM prediction_log GROUP BY run_id),
s AS (SELECT DISTINCT run_id, CustomerID, CLV_Prediction AS p FROM prediction_log
      WHERE CLV_Prediction IS NOT NULL AND NOT isnan(CLV_Prediction)),
spend AS (
  SELECT d.run_date, l.CustomerID, sum(l.amount) AS y
  FROM (SELECT DISTINCT run_date FROM runs) d
  JOIN lines l ON l.ts > CAST(d.run_date AS TIMESTAMP) AND l.ts <= CAST(d.run_date AS TIMESTAMP) + INTERVAL 12 MONTH
  GROUP BY ALL
),
x AS (SELECT s.run_id, s.p, coalesce(spend.y, 0) AS y
      FROM s JOIN runs USING (run_id) LEFT JOIN spend ON spend.run_date = runs.run_date AND spend.CustomerID = s.CustomerID),
r AS (SELECT *, rank() OVER (PARTITION BY run_id ORDER BY p DESC) + (count(*) OVER (PARTITION BY run_id, p) - 1) / 2.0 AS r FROM x),
m AS (SELECT run_id, count(*) AS n, sqrt(avg((y - p) ** 2)) AS rmse,
             CASE WHEN sum(y) = 0 THEN 0 ELSE 2 * ((count(*) + 1) * sum(y) - sum(r * y)) / (count(*) * sum(y)) - 1 END AS gini
      FROM r GROUP BY run_id),
t AS (SELECT run_id, run_date, coalesce(n, 0) AS n,
             CASE WHEN run_date + INTERVAL 12 MONTH <= TIMESTAMP '2024-07-01' THEN rmse END AS rmse,
             CASE WHEN run_date + INTERVAL 12 MONTH <= TIMESTAMP '2024-07-01' THEN gini END AS gini
      FROM runs LEFT JOIN m USING (run_id))
SELECT *, rmse > 250 OR gini < 0.3 AS degraded FROM t"""
