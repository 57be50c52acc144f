"""Session settings and the shared working folder for job outputs.

Jobs that write (snapshots, CSV exports, stream sinks and checkpoints) put
their files under the cluster's shared ``spark.checkpoint.dir``. Each run
takes a fresh sub-folder, so a job never deletes or overwrites a folder it
did not create in the same run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "spendcast") -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffles at run
    time and splits skewed join partitions; the UTC session zone makes
    printed timestamps match the UTC semantics of every job.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; on a local master one is made if unset.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local folder would not survive the
    loss of an executor, so it is never invented there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_root = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_root:
        sc.setCheckpointDir(conf_root)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendcast-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder path under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# What one task reads at most. Compressed sale lines take ten times this, or more, once they are grouped in memory.
TASK_INPUT = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def small_tasks(spark: SparkSession, *tables: DataFrame) -> Iterator[None]:
    """Jobs run inside read their input in more and smaller tasks, so a task's memory does not grow with the tables.

    Sizes that the session sets itself stay as they are. A shuffle gets at least
    four partitions for each task that reads ``tables``, as a fixed number of
    them would grow; adaptive execution joins those that turn out small.
    """
    ours = {key: size for key, size in TASK_INPUT.items() if spark.conf.get(key, None) is None}
    before = {key: spark.conf.get(key, None) for key in [*ours, SHUFFLE_PARTITIONS]}
    try:
        for key, size in ours.items():
            spark.conf.set(key, size)
        needed = 4 * sum(table.rdd.getNumPartitions() for table in tables)
        if needed > int(spark.conf.get(SHUFFLE_PARTITIONS)):
            spark.conf.set(SHUFFLE_PARTITIONS, str(needed))
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several passes, so the work
    behind it runs once, and a lost executor re-reads the checkpoint instead
    of recomputing from the raw tables.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
