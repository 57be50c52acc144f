"""spendcast: customer-value analytics on Spark.

Point-in-time customer features from sale lines and web events, a
feature-snapshot history, training-set export, seeded splits and
scaling, boosted-tree training, batch scoring, model evaluation,
rollout experiments, drift monitoring and streaming ingestion, all as
DataFrame, MLlib and Structured Streaming jobs.

Layout:

- ``functions``  column expressions shared by every job (time parsing,
  seeded draws, money handling).
- ``sources``    declared table schemas and readers (Parquet, JSON lines,
  CSV), with the cleaning rules for raw sale lines and events.
- ``operators``  DataFrame -> DataFrame building blocks: features,
  labels, feature store, evaluation, experiments, drift, model.
- ``plans``      the named jobs: each reads a folder of tables, runs the
  operators and writes its sinks.
- ``streaming``  Structured Streaming jobs over the raw event stream and
  job-run log.
"""

__version__ = "0.1.0"
