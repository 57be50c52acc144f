"""Training jobs: export and reload the training table, split, scale, fit,
save and evaluate a boosted-tree model, and gate its release.

The training table is the feature snapshot as of ``as_of`` joined with the
next-12-month spend label, unlabelled rows dropped. It is checkpointed once
per job because the split, the scaler and the trees each read it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.operators import evaluation as ev
from spendcast.operators import model as mdl
from spendcast.operators.features import FEATURE_COLUMNS, FEATURE_ROW_COLUMNS, FEATURE_TYPES
from spendcast.operators.report import build_report, write_report
from spendcast.plans import features as pf
from spendcast.session import fresh_dir, small_tasks
from spendcast.sources.files import read_csv, write_csv
from spendcast.sources.tables import read_table

TRAINING_COLUMNS = [*FEATURE_ROW_COLUMNS, "target_12m_spend"]
TRAINING_SCHEMA = T.StructType(
    [T.StructField("CustomerID", T.LongType())]
    + [T.StructField(c, T.LongType() if FEATURE_TYPES[c] == "bigint" else T.DoubleType()) for c in FEATURE_COLUMNS]
    + [T.StructField("EventTime", T.TimestampType()), T.StructField("target_12m_spend", T.DoubleType())]
)


def raw_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """The tables that training rows are made from."""
    return [read_table(spark, tables_dir, name) for name in ("transactions", "web_events")]


def training_set_export(spark: SparkSession, tables_dir: str, as_of=pf.DEFAULT_AS_OF,
                        observed_until=pf.DEFAULT_OBSERVED_UNTIL, output_dir: str | None = None) -> DataFrame:
    """Write the labelled training table as one CSV output with a header; return it as written."""
    rows = pf.training_rows(spark, tables_dir, as_of, observed_until).where(~F.isnan("target_12m_spend"))
    out = output_dir or fresh_dir(spark, "training-set")
    with small_tasks(spark, *raw_tables(spark, tables_dir)):
        write_csv(rows.select(*TRAINING_COLUMNS), out)
    return read_csv(spark, out, TRAINING_SCHEMA)


def training_csv_load(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Read the exported training CSV with declared types; a bad field fails the load.

    Every column is parsed here, once, whichever columns are used later.
    Without ``path`` the table is exported first to a fresh folder.
    """
    if path is None:
        return training_set_export(spark, tables_dir)
    return ev.checkpointed(read_csv(spark, path, TRAINING_SCHEMA))


def training_table(spark: SparkSession, tables_dir: str, as_of=pf.DEFAULT_AS_OF,
                   observed_until=pf.DEFAULT_OBSERVED_UNTIL) -> DataFrame:
    with small_tasks(spark, *raw_tables(spark, tables_dir)):
        rows = ev.checkpointed(pf.training_rows(spark, tables_dir, as_of, observed_until)
                               .where(~F.isnan("target_12m_spend")))
    # A customer's row is small, and the trees pass over the rows hundreds of times: fewer tasks cost less there.
    return rows.coalesce(max(spark.sparkContext.defaultParallelism, rows.rdd.getNumPartitions() // 4))


def split_table(spark: SparkSession, tables_dir: str, as_of=pf.DEFAULT_AS_OF) -> DataFrame:
    """Training rows with the seeded exact 80/20 ``split`` column."""
    return ev.assign_split(training_table(spark, tables_dir, as_of))


def train_test_split(spark: SparkSession, tables_dir: str, as_of=pf.DEFAULT_AS_OF) -> DataFrame:
    """CustomerID and split ('test' for the ceil(0.2 n) smallest seeded draws)."""
    return split_table(spark, tables_dir, as_of).select("CustomerID", "split")


def _scaled(split: DataFrame, constants) -> DataFrame:
    return split.select("CustomerID", "split", *mdl.scale_columns(constants), F.col("target_12m_spend"))


def scaler_fit(spark: SparkSession, tables_dir: str, as_of=pf.DEFAULT_AS_OF) -> DataFrame:
    """Mean and population standard deviation of each feature over train rows."""
    split = split_table(spark, tables_dir, as_of)
    return mdl.scaler_table(spark, mdl.fit_scaler(split.where(F.col("split") == "train")))


def scaler_transform(spark: SparkSession, tables_dir: str, as_of=pf.DEFAULT_AS_OF) -> DataFrame:
    """Train and test rows standardised with the train-fitted constants."""
    split = split_table(spark, tables_dir, as_of)
    return _scaled(split, mdl.fit_scaler(split.where(F.col("split") == "train")))


def perturb_features(spark: SparkSession, tables_dir: str, as_of=pf.DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    """Scaled test rows with seeded Gaussian noise (sigma 0.1) on every feature."""
    scaled = scaler_transform(spark, tables_dir, as_of).where(F.col("split") == "test")
    return mdl.perturb(scaled, seed=seed).select("CustomerID", *FEATURE_COLUMNS, "target_12m_spend")


class TrainedModel:
    """Scaled split table, scaler constants and the fitted tree pipeline."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of=pf.DEFAULT_AS_OF, trees: int = 150,
                 max_depth: int = 5, seed: int = 42):
        self.split = split_table(spark, tables_dir, as_of)
        self.constants = mdl.fit_scaler(self.split.where(F.col("split") == "train"))
        self.scaled = ev.checkpointed(_scaled(self.split, self.constants))
        estimator = mdl.gbt_estimator(max_depth=max_depth, trees=trees, seed=seed)
        self.trees = mdl.fit_trees(self.scaled.where(F.col("split") == "train"), estimator)
        self.pipeline = mdl.PipelineModel(stages=[mdl.scaler_stage(self.constants), *self.trees.stages])

    def scored(self, rows: DataFrame | None = None) -> DataFrame:
        """(CustomerID, split, p, y) from the scaled rows."""
        rows = self.scaled if rows is None else rows
        out = self.trees.transform(rows)
        return out.select("CustomerID", *(["split"] if "split" in rows.columns else []),
                          F.col(mdl.PREDICTION).alias("p"), F.col("target_12m_spend").alias("y"))


def train_gbt(spark: SparkSession, tables_dir: str, as_of=pf.DEFAULT_AS_OF, trees: int = 150) -> DataFrame:
    """Fit boosted trees (depth 5, seed 42) on scaled train rows; predictions for all rows."""
    m = TrainedModel(spark, tables_dir, as_of, trees=trees)
    return m.scored().select("CustomerID", "split", F.col("y").alias("target_12m_spend"),
                             F.col("p").alias(mdl.PREDICTION))


def model_roundtrip(spark: SparkSession, tables_dir: str, as_of=pf.DEFAULT_AS_OF, trees: int = 150,
                    model_dir: str | None = None) -> DataFrame:
    """Save scaler, feature order and trees as one artifact, reload and re-score.

    One row per training customer with the prediction before saving, after
    reloading, and whether they are identical.
    """
    m = TrainedModel(spark, tables_dir, as_of, trees=trees)
    path = model_dir or fresh_dir(spark, "clv-model")
    mdl.save(m.pipeline, path)
    reloaded = mdl.load(path)
    raw = m.split.select(*TRAINING_COLUMNS)
    before = mdl.predict(m.pipeline, raw, ["CustomerID"]).withColumnRenamed(mdl.PREDICTION, "prediction")
    after = mdl.predict(reloaded, raw, ["CustomerID"]).withColumnRenamed(mdl.PREDICTION, "reloaded_prediction")
    both = before.join(after, "CustomerID")
    return both.withColumn("identical", F.col("prediction") == F.col("reloaded_prediction"))


def _robustness(m: TrainedModel, seed: int = 42) -> DataFrame:
    test = m.scaled.where(F.col("split") == "test")
    return ev.robustness_check(m.scored(test), m.scored(mdl.perturb(test, seed=seed)))


def robustness_check(spark: SparkSession, tables_dir: str, as_of=pf.DEFAULT_AS_OF, trees: int = 150) -> DataFrame:
    """RMSE on clean and on noise-perturbed test rows, and the percentage change."""
    return _robustness(TrainedModel(spark, tables_dir, as_of, trees=trees))


def clv_training_run(spark: SparkSession, tables_dir: str, as_of=pf.DEFAULT_AS_OF, trees: int = 150,
                     critical_value: str = "DE", model_dir: str | None = None,
                     report_dir: str | None = None) -> DataFrame:
    """Weekly training: table, split, scale, fit, evaluate, gate, save if accepted.

    Returns one row: the nested evaluation report of the new model, the gate
    verdict and the saved model path (null when the gate rejects it). The
    row is also written as one JSON document to ``report_dir``.
    """
    m = TrainedModel(spark, tables_dir, as_of, trees=trees)
    scored = ev.checkpointed(m.scored())
    profiles = read_table(spark, tables_dir, "customer_profiles")
    test = scored.where(F.col("split") == "test")
    sliced = test.join(profiles.select("CustomerID", "country", "acquisition_channel"), "CustomerID", "left")
    holdout = ev.holdout_metrics(scored).first().asDict()
    fairness = ev.disparate_impact(sliced).first().asDict()
    cases = read_table(spark, tables_dir, "regression_cases")
    sections = {
        "holdout": holdout,
        "overfitting": ev.overfitting_check(scored).first().asDict(),
        "slices": [r.asDict() for r in ev.slice_gini(sliced).collect()],
        "critical_slice": ev.critical_slice_check(sliced, critical_value).first().asDict(),
        "robustness": _robustness(m).first().asDict(),
        "fairness": fairness,
        "regression_suite": ev.regression_suite(cases, scored.select("CustomerID", "p")).first().asDict(),
    }
    report = build_report(spark, f"training-{as_of}", sections, dt.datetime.now(dt.timezone.utc))
    gate = ev.release_gate(holdout["rmse"], holdout["gini"], fairness["passed"])
    path = None
    if gate["accepted"]:
        path = model_dir or fresh_dir(spark, "clv-model")
        mdl.save(m.pipeline, path)
    result = report.select(
        "*",
        F.struct(F.lit(gate["rmse"]).cast("double").alias("rmse"), F.lit(gate["gini"]).cast("double").alias("gini"),
                 F.lit(gate["fairness_passed"]).cast("boolean").alias("fairness_passed"),
                 F.lit(gate["accepted"]).alias("accepted")).alias("release_gate"),
        F.lit(path).cast("string").alias("model_path"),
    )
    write_report(result, report_dir or fresh_dir(spark, "training-report"))
    return result


# DuckDB statements of the same results with default parameters.

def _u_sql(salt: str) -> str:
    return (f"((CAST('0x' || substr(md5('{salt}:42:' || CAST(CustomerID AS VARCHAR)), 1, 8) AS BIGINT) + 0.5)"
            " / 4294967296.0)")


TRAINING_SET_EXPORT_SQL = pf.TRAINING_ROWS_SQL
TRAINING_CSV_LOAD_SQL = pf.TRAINING_ROWS_SQL

_SPLIT_SQL = "WITH t AS (" + pf.TRAINING_ROWS_SQL + f"""),
s AS (
  SELECT t.*, CASE WHEN row_number() OVER (ORDER BY {_u_sql('split')}, CustomerID) <= ceil(0.2 * count(*) OVER ())
              THEN 'test' ELSE 'train' END AS split
  FROM t
)"""

TRAIN_TEST_SPLIT_SQL = _SPLIT_SQL + "\nSELECT CustomerID, split FROM s"

_CONSTANTS_SQL = ",\nc AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
    for c in FEATURE_COLUMNS) + " FROM s WHERE split = 'train')"

SCALER_FIT_SQL = _SPLIT_SQL + _CONSTANTS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS feature, m_{c} AS mean, s_{c} AS scale FROM c"
    for i, c in enumerate(FEATURE_COLUMNS, start=1))

_SCALED_SQL = _SPLIT_SQL + _CONSTANTS_SQL + ",\nscaled AS (SELECT CustomerID, split, " + ", ".join(
    f"({c} - m_{c}) / s_{c} AS {c}" for c in FEATURE_COLUMNS) + ", target_12m_spend FROM s, c)"

SCALER_TRANSFORM_SQL = _SCALED_SQL + "\nSELECT * FROM scaled"

PERTURB_FEATURES_SQL = _SCALED_SQL + "\nSELECT CustomerID, " + ", ".join(
    f"{c} + 0.1 * sqrt(-2 * ln({_u_sql(f'noise{k}a')})) * cos(2 * pi() * {_u_sql(f'noise{k}b')}) AS {c}"
    for k, c in enumerate(FEATURE_COLUMNS, start=1)) + ", target_12m_spend FROM scaled WHERE split = 'test'"
