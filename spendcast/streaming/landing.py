"""The landed event stream: one writer for events and quarantine, its reader, and the merging of small files.

Each micro-batch writes its events below ``events/event_date=D/batch_id=N`` and
its bad records below ``quarantine/batch_id=N``, and then a commit record. A
batch that is replayed after a failure replaces its own folders, and readers
take only batches with a commit record, so a stop between the two writes
neither loses nor repeats a record.

A live stream leaves a small file per date and batch. ``merge_small_files``
writes the rows of such dates again in files of the intended size, below
``merged``, and then a list of the dates it covers and the batch up to which;
readers take merged rows up to there and later batches from ``events``. The
stream may run on meanwhile. Files of merged batches stay until storage rules
remove them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.time import utc_date
from spendcast.sources.files import is_complete, subfolders
from spendcast.streaming.payloads import EVENT_COLUMNS

LANDED_COLUMNS = ["seq_no", "arrival_ts", *EVENT_COLUMNS, "event_date"]
_LANDED = ("seq_no bigint, arrival_ts timestamp, event_id string, CustomerID bigint, session_id string, event_timestamp timestamp, "
           "session_duration_seconds bigint, event_type string, page string, event_date date")
FILE_BYTES = 64 << 20


def landing_writer(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that lands parsed records below ``out``."""

    def write(parsed: DataFrame, batch_id: int) -> None:
        parsed = parsed.withColumn("batch_id", F.lit(batch_id)).persist()
        good = parsed.where("well_formed").withColumn("event_date", utc_date("event_timestamp")).select(*LANDED_COLUMNS, "batch_id")
        bad = parsed.where("not well_formed").select("seq_no", "arrival_ts", F.col("payload").alias("raw"), "batch_id")
        for rows, name, parts in ((good, "events", ["event_date", "batch_id"]), (bad, "quarantine", ["batch_id"])):
            (rows.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*parts).parquet(f"{out}/{name}"))
        parsed.sparkSession.range(1).write.mode("overwrite").parquet(f"{out}/_commits/batch_id={batch_id}")
        parsed.unpersist()

    return write


def _newest(spark: SparkSession, folder: str, prefix: str) -> int:
    """The greatest number behind ``prefix`` among the complete folders, or -1."""
    numbers = sorted((int(n.removeprefix(prefix)) for n in subfolders(spark, folder, prefix)), reverse=True)
    return next((n for n in numbers if is_complete(spark, f"{folder}/{prefix}{n}")), -1)


def _landed(spark: SparkSession, out: str, last: int) -> DataFrame:
    """Rows up to batch ``last`` with the file each is in."""
    file = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")]
    single = spark.read.schema(f"{_LANDED}, batch_id bigint").parquet(f"{out}/events").where(F.col("batch_id") <= last).select("*", *file)
    merges = _newest(spark, f"{out}/_merges", "upto=")
    if merges < 0:
        return single.drop("batch_id")
    merged = spark.read.schema(f"{_LANDED}, upto bigint").parquet(f"{out}/merged").select("*", *file)
    covered = spark.read.parquet(f"{out}/_merges/upto={merges}").select(F.col("event_date").alias("date"), F.col("upto").alias("until"))
    later = single.join(covered, F.col("event_date").eqNullSafe(F.col("date")), "left").where("until is null or batch_id > until")
    earlier = merged.join(covered, F.col("event_date").eqNullSafe(F.col("date")) & (F.col("upto") == F.col("until")), "left_semi")
    return earlier.drop("upto").unionByName(later.drop("batch_id", "date", "until"))


def landed_events(spark: SparkSession, out: str) -> DataFrame:
    """The landed events of all committed batches."""
    return _landed(spark, out, _newest(spark, f"{out}/_commits", "batch_id=")).select(*LANDED_COLUMNS)


def _partitions(rows: DataFrame) -> DataFrame:
    """records, files and bytes of each event_date."""
    files = rows.groupBy("event_date", "file", "size").count()
    return files.groupBy("event_date").agg(F.sum("count").alias("records"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def merge_small_files(spark: SparkSession, out: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of dates that have many small ones; event_date, records, files_before and files_after of every date.

    A date is left alone while it has no more files than half-full ones would be.
    """
    last = _newest(spark, f"{out}/_commits", "batch_id=")
    before = {r["event_date"]: r for r in _partitions(_landed(spark, out, last)).collect()}  # one row a date
    small = [d for d, r in before.items() if r["files"] > 1 + r["bytes"] // (file_bytes // 2)]
    if small:
        wanted = {d: -(-before[d]["bytes"] // file_bytes) for d in small}
        plan, first = [], 0
        for d, n in wanted.items():
            plan.append((d, first, n))
            first += n
        places = spark.createDataFrame(plan, "date date, first int, n int")
        rows = _landed(spark, out, last).select(*LANDED_COLUMNS).join(F.broadcast(places), F.col("event_date").eqNullSafe(F.col("date")))
        task = (F.col("first") + F.pmod(F.xxhash64("seq_no"), F.col("n"))).cast("int")
        (rows.repartitionById(first, task).select(*LANDED_COLUMNS, F.lit(last).cast("bigint").alias("upto"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "upto").parquet(f"{out}/merged"))
        done = spark.createDataFrame([(d, last) for d in small], "event_date date, upto bigint")
        older = _newest(spark, f"{out}/_merges", "upto=")
        if older >= 0:
            done = done.unionByName(spark.read.parquet(f"{out}/_merges/upto={older}"))
        newest = F.row_number().over(Window.partitionBy("event_date").orderBy(F.desc("upto")))
        done.withColumn("n", newest).where("n = 1").drop("n").write.mode("overwrite").parquet(f"{out}/_merges/upto={last}")
    after = _partitions(_landed(spark, out, last)).select("event_date", "records", F.col("files").alias("files_after"))
    files_before = spark.createDataFrame([(d, r["files"]) for d, r in before.items()], "date date, files_before bigint")
    return after.join(files_before, F.col("event_date").eqNullSafe(F.col("date"))).select("event_date", "records", "files_before", "files_after")
