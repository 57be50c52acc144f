"""The landed event stream: a stop between its two writes, merged files, and a bounded update log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from oracle import assert_same_rows
from spendcast.sources.tables import EVENT_PAYLOADS
from spendcast.streaming import events, sinks
from spendcast.streaming.landing import landed_events, merge_small_files

AT = dt.datetime(2024, 6, 21, tzinfo=dt.timezone.utc)


def arrive(spark, folder, numbers):
    """Made-up records for the test: two of three are events, of four days and without a time; the others are cut off."""
    rows = []
    for n in numbers:
        time = f'"2024-06-{21 + n % 4}T10:00:00Z"' if n % 5 else "null"
        good = f'{{"event_id": "e{n // 2}", "event_type": "search", "event_timestamp": {time}}}'
        rows.append((n, AT, good if n % 3 else good[:-2]))
    spark.createDataFrame(rows, EVENT_PAYLOADS).coalesce(1).write.mode("append").parquet(f"{folder}/event_payloads.parquet")


def numbers(rows):
    return sorted(r["seq_no"] for r in rows.select("seq_no").collect())


def test_a_stop_between_the_two_writes_changes_no_row(spark, scratch, monkeypatch):
    folder, out, write = f"{scratch}/tables", f"{scratch}/out", DataFrameWriter.parquet
    arrive(spark, folder, range(30))
    events.event_stream_landing(spark, folder, out)
    arrive(spark, folder, range(30, 60))

    def stop(self, path, *args, **kwargs):
        if "quarantine" in path:
            raise RuntimeError("stopped for the test")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        events.event_stream_landing(spark, folder, out)
    monkeypatch.undo()
    assert numbers(landed_events(spark, out)) == [n for n in range(30) if n % 3]
    landed = events.event_stream_landing(spark, folder, out)
    assert numbers(landed) == [n for n in range(60) if n % 3]
    assert numbers(spark.read.parquet(f"{out}/quarantine")) == [n for n in range(60) if n % 3 == 0]


def test_merged_files_hold_the_same_rows_while_landing_goes_on(spark, scratch):
    folder, out = f"{scratch}/tables", f"{scratch}/out"
    for k in range(3):
        arrive(spark, folder, range(30 * k, 30 * k + 30))
        rows = events.event_stream_landing(spark, folder, out).collect()
    report = merge_small_files(spark, out).collect()
    assert len(report) == 5 and None in {r["event_date"] for r in report}
    assert {(r["files_before"], r["files_after"]) for r in report} == {(3, 1)}
    assert sum(r["records"] for r in report) == len(rows) == 60
    assert_same_rows(landed_events(spark, out).collect(), rows)
    assert {(r["files_before"], r["files_after"]) for r in merge_small_files(spark, out).collect()} == {(1, 1)}
    arrive(spark, folder, [91, 92, 97])
    assert numbers(events.event_stream_landing(spark, folder, out)) == [n for n in range(90) if n % 3] + [91, 92, 97]
    merge_small_files(spark, out)
    assert numbers(landed_events(spark, out)) == [n for n in range(90) if n % 3] + [91, 92, 97]


def test_readers_of_an_update_log_take_few_files_however_long_it_runs(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    folder, out, keys = f"{scratch}/tables", f"{scratch}/out", ["window_start", "event_type"]
    for k in range(5):
        arrive(spark, folder, range(10 * k, 10 * k + 10))
        counts = events.windowed_event_counts(spark, folder, out)
        assert len({f.split("/updates/")[1].split("/part-")[0] for f in sinks.current_rows(spark, f"{out}/updates", keys).inputFiles()}) <= 2
    assert sum(r["events"] for r in counts.collect()) == len({n // 2 for n in range(50) if n % 3 and n % 5})
