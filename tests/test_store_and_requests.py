"""Request parsing, feature records, latest-table merge and snapshot publishing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from spendcast.operators.features import FEATURE_COLUMNS

UTC = dt.timezone.utc


def feature_row(cid, t, **values):
    base = {c: 0 for c in FEATURE_COLUMNS}
    base.update(values)
    return (cid, *[float(base[c]) if c in ("monetary", "total_spend_30d", "total_spend_90d",
                                             "avg_session_duration_90d") else int(base[c])
                   for c in FEATURE_COLUMNS], t)


def rows_df(spark, rows):
    from spendcast.plans.training import TRAINING_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType([f for f in TRAINING_SCHEMA.fields if f.name != "target_12m_spend"])
    return spark.createDataFrame(rows, schema)


def test_json_lines_reader(spark, scratch):
    from spendcast.sources.files import BadJsonLines, read_json_lines

    good = f"{scratch}/good.jsonl"
    with open(good, "w") as fh:
        fh.write('{"CustomerID": 101}\n{"CustomerID": 102}\n')
    assert sorted(r.CustomerID for r in read_json_lines(spark, good, "CustomerID bigint", "CustomerID").collect()) == [101, 102]
    missing = f"{scratch}/missing.jsonl"
    with open(missing, "w") as fh:
        fh.write('{"CustomerID": 101}\n{"other": 1}\n')
    with pytest.raises(BadJsonLines):
        read_json_lines(spark, missing, "CustomerID bigint", "CustomerID")
    broken = f"{scratch}/broken.jsonl"
    with open(broken, "w") as fh:
        fh.write('{"CustomerID": 101}\n{"CustomerID": \n')
    with pytest.raises(Exception):
        read_json_lines(spark, broken, "CustomerID bigint", "CustomerID").collect()


def test_training_csv_round_trip_and_bad_field(spark, scratch):
    from spendcast.plans.training import TRAINING_COLUMNS, TRAINING_SCHEMA, training_csv_load
    from spendcast.sources.files import write_csv

    t = dt.datetime(2023, 7, 1, tzinfo=UTC)
    rows = rows_df(spark, [feature_row(1, t, monetary=1 / 3, recency=4), feature_row(2, t)]).withColumn(
        "target_12m_spend", F.lit(12.34))
    path = f"{scratch}/train_csv"
    write_csv(rows.select(*TRAINING_COLUMNS), path)
    back = training_csv_load(spark, "unused", path)
    assert sorted(back.collect()) == sorted(rows.select(*TRAINING_COLUMNS).collect())
    assert back.schema == TRAINING_SCHEMA
    # A made-up row whose recency is not a number must fail the load.
    bad = f"{scratch}/bad_csv"
    with open(f"{scratch}/bad.csv", "w") as fh:
        fh.write(",".join(TRAINING_COLUMNS) + "\n")
        fh.write("3,abc," + ",".join(["0"] * 10) + ",2023-07-01T00:00:00.000000Z,1.0\n")
    spark.read.text(f"{scratch}/bad.csv").write.text(bad)
    with pytest.raises(Exception):
        training_csv_load(spark, "unused", bad)


def test_merge_job_with_a_snapshot_off_the_weekly_grid(spark, tables_root, scratch):
    import os

    from spendcast.plans import feature_store as pfs
    from spendcast.plans import features as pf

    d = os.path.join(tables_root, "sf0.001")
    when = "2023-07-05T00:00:00+00:00"
    merged = pfs.feature_latest_merge(spark, d, table=f"{scratch}/latest", snapshot_as_of=when)
    snapshot = pf.customer_features(spark, d, as_of=when)
    # Sums of prices may differ in the last bit between two runs.
    new = snapshot.collect()
    assert_same_rows(merged.join(snapshot.select("CustomerID"), "CustomerID", "left_semi").collect(), new)
