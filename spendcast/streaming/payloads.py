"""Parsing of raw JSON event records and the streaming sources.

A record is *well formed* when its whole payload is one JSON object. Fields
are read by name: absent keys, nulls and values of the wrong type give null,
except that a CustomerID written as a JSON string of decimal digits is read
as that integer. An event time needs a date, a time and a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.json import id_field, integer_field, text_field, with_json_object
from spendcast.sources.tables import SCHEMAS

EVENT_COLUMNS = ["event_id", "CustomerID", "session_id", "event_timestamp", "session_duration_seconds",
                 "event_type", "page"]
# ISO-8601 date and time with a zone: 'Z' or an offset from UTC.
ZONED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"


def parsed_records(records: DataFrame) -> DataFrame:
    """seq_no, arrival_ts, payload, well_formed and the seven fields."""
    doc = F.col("_doc")
    time = text_field(doc, "event_timestamp")
    fields = {
        "event_id": text_field(doc, "event_id"),
        "CustomerID": id_field(doc, "CustomerID"),
        "session_id": text_field(doc, "session_id"),
        "event_timestamp": F.when(time.rlike(ZONED_TIME_PATTERN), time.try_cast("timestamp")),
        "session_duration_seconds": integer_field(doc, "session_duration_seconds"),
        "event_type": text_field(doc, "event_type"),
        "page": text_field(doc, "page"),
    }
    return with_json_object(records.select("seq_no", "arrival_ts", "payload"), "payload", "_doc").select(
        "seq_no", "arrival_ts", "payload", doc.isNotNull().alias("well_formed"),
        *[fields[c].alias(c) for c in EVENT_COLUMNS])


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet files as a streaming source with the declared schema.

    A table stored as a folder is read as is; a single file is read through
    its folder with a file-name filter (file sources watch folders).
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
