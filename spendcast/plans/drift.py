"""Drift monitoring jobs over the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import drift as dr
from spendcast.operators import score_sketches as sk
from spendcast.session import fresh_dir
from spendcast.sources.files import write_json_lines
from spendcast.sources.tables import read_table

DEFAULT_BASELINE_RUN = "score-20230102-v7"
DEFAULT_MODEL_VERSION = "clv-gbt-v7"
DRIFT_REPORT_SCHEMA = "run_id string, run_date date, n bigint, psi double, severity string"


def prediction_drift_monitor(spark: SparkSession, tables_dir: str, baseline_run: str = DEFAULT_BASELINE_RUN,
                             model_version: str = DEFAULT_MODEL_VERSION, output_dir: str | None = None) -> DataFrame:
    """PSI of each run of a model against exact baseline deciles, with severity.

    The report is written as JSON lines and read back.
    """
    report = dr.drift_report(read_table(spark, tables_dir, "prediction_log"), baseline_run, model_version)
    out = output_dir or fresh_dir(spark, "drift-report")
    write_json_lines(report.coalesce(1), out)
    return spark.read.schema(DRIFT_REPORT_SCHEMA).json(out)


def approx_prediction_psi(spark: SparkSession, tables_dir: str, baseline_run: str = DEFAULT_BASELINE_RUN,
                          model_version: str = DEFAULT_MODEL_VERSION, store: str | None = None,
                          new_runs: list[str] | None = None) -> DataFrame:
    """PSI from one quantile sketch for each run, for very large score logs.

    Sketches are kept in ``store`` (a fresh folder when not given). Of the log
    only ``new_runs`` are read, or the runs that have no sketch yet.
    """
    folder = store or fresh_dir(spark, "score-sketches")
    sk.add_runs(read_table(spark, tables_dir, "prediction_log"), folder, new_runs)
    return sk.sketched_drift(sk.read_sketches(spark, folder), baseline_run, model_version).select("run_id", "n", "psi", "severity")


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1/10/50/90/99th percentiles of each run's predictions."""
    return dr.score_quantiles(read_table(spark, tables_dir, "prediction_log"))


PREDICTION_DRIFT_MONITOR_SQL = r"""
WITH s AS (SELECT DISTINCT run_id, model_version, CustomerID, CLV_Prediction AS p, scored_at FROM prediction_log),
base AS (SELECT p FROM s WHERE run_id = 'score-20230102-v7' AND p IS NOT NULL AND NOT isnan(p)),
nb AS (SELECT count(*) AS n FROM base),
ranked AS (SELECT p, row_number() OVER (ORDER BY p) AS pos FROM base),
qs AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q),
edges AS (SELECT DISTINCT r.p AS e FROM ranked r, nb, qs WHERE r.pos = ceil(qs.q * nb.n)),
bins AS (SELECT range AS bin FROM range(0, (SELECT count(*) FROM edges) + 1)),
e_share AS (
  SELECT bin, count(*)::DOUBLE / (SELECT n FROM nb) AS e
  FROM (SELECT (SELECT count(*) FROM edges WHERE e < b.p) AS bin FROM base b) GROUP BY bin
),
runs AS (
  SELECT run_id, CAST(timezone('UTC', min(scored_at)) AS DATE) AS run_date,
         count(*) FILTER (WHERE p IS NOT NULL AND NOT isnan(p)) AS n
  FROM s WHERE model_version = 'clv-gbt-v7' AND run_id <> 'score-20230102-v7' GROUP BY run_id
),
a_cnt AS (
  SELECT run_id, bin, count(*) AS c
  FROM (SELECT run_id, (SELECT count(*) FROM edges WHERE e < s.p) AS bin FROM s
        WHERE model_version = 'clv-gbt-v7' AND run_id <> 'score-20230102-v7' AND p IS NOT NULL AND NOT isnan(p))
  GROUP BY run_id, bin
),
terms AS (
  SELECT r.run_id, greatest(coalesce(a.c, 0)::DOUBLE / r.n, 1e-6) AS a, greatest(coalesce(es.e, 0), 1e-6) AS e
  FROM runs r CROSS JOIN bins b
  LEFT JOIN a_cnt a ON a.run_id = r.run_id AND a.bin = b.bin
  LEFT JOIN e_share es ON es.bin = b.bin
  WHERE r.n > 0
),
psi AS (SELECT run_id, sum((a - e) * ln(a / e)) AS psi FROM terms GROUP BY run_id)
SELECT r.run_id, r.run_date, r.n, p.psi,
       CASE WHEN coalesce(p.psi, 0) > 0.25 THEN 'high' WHEN coalesce(p.psi, 0) > 0.1 THEN 'medium' ELSE 'none' END AS severity
FROM runs r LEFT JOIN psi p USING (run_id)"""


def feature_drift_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI of each feature in each weekly snapshot against the first snapshot.

    The input-side counterpart of the prediction drift check: a feature whose
    distribution moves warns before the model's scores do.
    """
    from spendcast.operators.features import FEATURE_COLUMNS
    from spendcast.plans.feature_store import FIRST_CUTOFF, weekly_history
    from spendcast.functions.time import as_utc
    from spendcast.session import checkpointed

    history = checkpointed(weekly_history(spark, tables_dir))
    return dr.feature_psi(history, FEATURE_COLUMNS, as_utc(FIRST_CUTOFF)).select(
        "EventTime", "feature", "n", "psi", "severity")
