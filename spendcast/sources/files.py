"""Writers and readers for the file sinks the jobs publish."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "emptyValue": ""}
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def subfolders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the folders in ``path`` that begin with ``prefix``; none if there is no such path."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(folder) if fs.exists(folder) else []
    return [s.getPath().getName() for s in found if s.isDirectory() and s.getPath().getName().startswith(prefix)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the write of the folder ``path`` has finished."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, replacing older output at ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, fail_fast: bool = True) -> DataFrame:
    """CSV with a header read with declared types; a field that does not fit fails the read."""
    mode = "FAILFAST" if fail_fast else "PERMISSIVE"
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", mode)
            .option("enforceSchema", "false").csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, replacing older output at ``path``."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], covers: list = ()) -> int:
    """Replace the Parquet partitions that ``df`` has rows for; returns the rows written.

    ``covers`` lists values of the first partition column that this write is
    about. One without rows becomes an empty partition, so a rerun that finds
    nothing leaves no older rows behind. Rows are gathered by partition before
    the write, so a partition gets few files; adaptive execution splits a
    large one over several tasks.
    """
    written = Observation()
    first = F.col(partition_by[0])
    (df.hint("rebalance", *partition_by)
     .observe(written, F.count(F.lit(1)).alias("rows"),
              *[F.count_if(first == F.lit(v)).alias(f"covered_{i}") for i, v in enumerate(covers)])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
    counts = written.get
    for i, value in enumerate(covers):
        if not counts[f"covered_{i}"]:
            empty_partition(df, path, {partition_by[0]: value}, partition_by)
    return counts["rows"]


def empty_partition(df: DataFrame, path: str, values: dict, partition_by: list[str]) -> None:
    """Replace one partition of a table shaped like ``df`` by one without rows."""
    folder = "/".join(f"{name}={_path_text(str(value))}" for name, value in values.items())
    df.where(F.lit(False)).drop(*partition_by).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def _path_text(value: str) -> str:
    """A partition value as Spark writes it in a folder name."""
    return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)


class BadJsonLines(ValueError):
    """A JSON-lines file holds a malformed line or a line without its key."""


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str, key: str | None = None) -> DataFrame:
    """Read JSON-lines files with a declared schema, failing on a malformed line.

    Spark's FAILFAST mode rejects unparseable lines but lets a missing key
    through as null, so when ``key`` is given the read also fails on any row
    whose key is null. The check is one distributed count.
    """
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    if key is not None and df.where(df[key].isNull()).limit(1).count() > 0:
        raise BadJsonLines(f"{path}: a line has no {key}")
    return df
