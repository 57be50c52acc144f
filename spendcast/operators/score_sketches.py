"""Score distributions kept as one quantile sketch for each scoring run.

A drift report over all runs would read the whole score log each week. The
table holds a run's number of usable predictions and a sketch of them, a few
kilobytes however many customers were scored, so a report reads the log only
for runs that have no sketch yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.numeric import is_number
from spendcast.functions.time import utc_date
from spendcast.operators.drift import DECILES, SHARE_FLOOR, distinct_scores, severity
from spendcast.sources.files import subfolders, write_partitioned

SKETCH_SCHEMA = "model_version string, run_date date, n bigint, sketch binary, run_id string"
SKETCH_SIZE = 8192  # ranks are off by less than 0.1 % of the run


def read_sketches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SKETCH_SCHEMA).parquet(folder)


def add_runs(prediction_log: DataFrame, folder: str, run_ids: list[str] | None = None) -> None:
    """Sketch the runs ``run_ids`` of the log, replacing older sketches; by default all that have none.

    With ``run_ids`` only their rows are read, else also the run id of every row.
    """
    if run_ids is None:
        runs = prediction_log.select("run_id").distinct()
        if subfolders(prediction_log.sparkSession, folder, "run_id="):
            runs = runs.join(read_sketches(prediction_log.sparkSession, folder), "run_id", "left_anti")
        run_ids = [r["run_id"] for r in runs.collect()]
    p = F.col("CLV_Prediction")
    usable = F.when(is_number(p), p)
    rows = distinct_scores(prediction_log.where(F.col("run_id").isin(run_ids))).groupBy("run_id", "model_version").agg(
        F.min(utc_date("scored_at")).alias("run_date"), F.count(usable).alias("n"), F.kll_sketch_agg_double(usable, F.lit(SKETCH_SIZE)).alias("sketch"))
    if run_ids:
        write_partitioned(rows, folder, ["run_id"])


def sketched_drift(sketches: DataFrame, baseline_run: str, model_version: str) -> DataFrame:
    """run_id, run_date, n, psi and severity of every run of a model, with the baseline's deciles as bins."""
    base = sketches.where((F.col("run_id") == baseline_run) & (F.col("n") > 0))
    found = base.select(F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, DECILES)))).first()
    edges = sorted(set(found[0])) if found else []

    def shares(sketch: str) -> F.Column:
        ranks = F.kll_sketch_get_rank_double(sketch, F.array(*map(F.lit, edges))) if edges else F.array().cast("array<double>")
        bounds = F.concat(F.array(F.lit(0.0)), ranks, F.array(F.lit(1.0)))
        return F.transform(F.sequence(F.lit(1), F.lit(len(edges) + 1)), lambda k: F.greatest(F.get(bounds, k) - F.get(bounds, k - 1), F.lit(SHARE_FLOOR)))

    expected = base.select(shares("sketch")).first()
    expected = expected[0] if expected else [SHARE_FLOOR]
    terms = F.zip_with(shares("sketch"), F.array(*map(F.lit, expected)), lambda a, e: (a - e) * F.log(a / e))
    psi = F.when(F.col("n") > 0, F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
    runs = sketches.where((F.col("model_version") == model_version) & (F.col("run_id") != baseline_run))
    return runs.select("run_id", "run_date", "n", psi.alias("psi")).withColumn("severity", severity(F.col("psi")))
