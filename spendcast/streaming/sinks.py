"""An exactly-once sink for streaming aggregates in update mode.

Each micro-batch writes the rows it updated to ``<path>/batch_id=<n>``,
replacing that folder if the batch is replayed after a failure, so a
replay never doubles a row. Reading keeps, per key, the row of the highest
batch: the current value of every aggregate. State lives in the query's
checkpoint, so a restart continues counting where the last committed batch
stopped.

The update log grows with every batch, so after every ``COMPACT_EVERY``
batches the current rows are written as a consolidated base under
``<path>/_compacted/``. Readers take the newest base and only the batches after
it, so the files they read stay bounded while a stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.sources.files import is_complete, subfolders

COMPACTED = "_compacted"
COMPACT_EVERY = 50


def batch_writer(path: str, keys: list[str], extra: Callable[[DataFrame, int], None] | None = None):
    """foreachBatch function writing each batch's updated rows under its batch id.

    With ``extra`` the batch is kept while both read it, so it is computed once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if extra is not None:
            batch.persist()
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if extra is not None:
            extra(batch, batch_id)
            batch.unpersist()
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact(batch.sparkSession, path, keys)
    return write


def _complete(spark: SparkSession, path: str, prefix: str, after: int = -1) -> list[int]:
    """Numbers behind ``prefix`` of the finished folders in ``path`` with a number above ``after``."""
    numbers = (int(name.removeprefix(prefix)) for name in subfolders(spark, path, prefix))
    return [n for n in numbers if n > after and is_complete(spark, f"{path}/{prefix}{n}")]


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row of every key: newest compacted base plus later batches."""
    base = max(_complete(spark, f"{path}/{COMPACTED}", "upto="), default=-1)
    folders = {n: f"{path}/batch_id={n}" for n in _complete(spark, path, "batch_id=", after=base)}
    if base >= 0:
        folders[base] = f"{path}/{COMPACTED}/upto={base}"
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:batch_id|upto)(?:=|%3D)(\d+)/[^/]*$", 1).cast("bigint")
    updates = spark.read.parquet(*folders.values())
    row = F.struct(*[F.col(c) for c in updates.columns])
    return updates.withColumn("_batch", number).groupBy(*keys).agg(F.max_by(row, F.col("_batch")).alias("_r")).select("_r.*")


def compact(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Consolidate the update log up to its newest batch; returns that batch id."""
    upto = max(_complete(spark, path, "batch_id="), default=None)
    if upto is not None and upto not in _complete(spark, f"{path}/{COMPACTED}", "upto="):
        current_rows(spark, path, keys).write.mode("overwrite").parquet(f"{path}/{COMPACTED}/upto={upto}")
    return upto


def run_to_end(query_builder, checkpoint: str, sink_path: str, keys: list[str], extra=None, output_mode: str = "update",
               available_now: bool = True, processing_time: str | None = None):
    """Start an update-mode query into the batch sink and, for a finite run,
    wait until every available input is processed."""
    writer = (query_builder.writeStream.outputMode(output_mode)
              .foreachBatch(batch_writer(sink_path, keys, extra))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "300 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
