"""How much of their input the tasks of large jobs take at once."""

from __future__ import annotations

import os

import pytest

from spendcast.plans import feature_store, monitoring, training
from spendcast.session import SHUFFLE_PARTITIONS, TASK_INPUT, small_tasks


def sizes(spark) -> dict:
    return {key: spark.conf.get(key, None) for key in TASK_INPUT}


def test_sizes_hold_inside_only(spark):
    before = sizes(spark)
    with pytest.raises(ValueError), small_tasks(spark):
        assert sizes(spark) == TASK_INPUT
        raise ValueError
    assert sizes(spark) == before


def test_a_size_of_the_session_stays(spark):
    key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(key, "1m")
    try:
        with small_tasks(spark):
            assert sizes(spark) == TASK_INPUT | {key: "1m"}
        assert spark.conf.get(key) == "1m"
    finally:
        spark.conf.unset(key)


def test_shuffles_get_more_partitions_as_tables_grow(spark):
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    for parts in (1, 50):
        with small_tasks(spark, spark.range(0, 1000, 1, parts), spark.range(0, 1000, 1, parts)):
            assert int(spark.conf.get(SHUFFLE_PARTITIONS)) == max(int(before), 8 * parts)
        assert spark.conf.get(SHUFFLE_PARTITIONS) == before


@pytest.mark.parametrize("module,step,job", [
    (training, "write_csv", training.training_set_export),
    (training.ev, "checkpointed", training.training_table),
])
def test_training_rows_are_made_in_small_tasks(spark, tables_root, monkeypatch, module, step, job):
    seen, run = [], getattr(module, step)
    monkeypatch.setattr(module, step, lambda *args: seen.append(sizes(spark)) or run(*args))
    assert job(spark, os.path.join(tables_root, "sf0.001")).count() > 0
    assert seen == [TASK_INPUT]


def test_retraining_reads_sale_lines_in_small_tasks(spark, tables_root, monkeypatch):
    seen, run = [], monitoring.checkpointed
    monkeypatch.setattr(monitoring, "checkpointed", lambda df: seen.append((df.columns, sizes(spark))) or run(df))
    folder = os.path.join(tables_root, "sf0.001")
    monitoring.model_performance_monitor(spark, folder)
    monitoring._challenger(spark, folder, "score-20230703-v7", 1, None)
    assert [size for columns, size in seen if columns == ["run_id", "p", "y"] or "recency" in columns] == [TASK_INPUT] * 2


def test_latest_features_are_made_in_small_tasks(spark, tables_root, monkeypatch):
    seen, run = [], feature_store.checkpointed
    monkeypatch.setattr(feature_store, "checkpointed", lambda df: seen.append(sizes(spark)) or run(df))
    assert feature_store.latest_features(spark, os.path.join(tables_root, "sf0.001")).count() > 0
    assert seen == [TASK_INPUT]
