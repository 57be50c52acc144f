"""Only a text that is wholly one JSON object counts, and only values of the right type."""

from __future__ import annotations

import datetime as dt

import pytest
from spendcast.streaming.payloads import parsed_records


def test_event_fields_keep_their_types(spark):
    # Made-up payloads for the test: wrong types, times without a date or zone, text after the object.
    payloads = ['{"event_id": 5, "event_type": {"a": 1}, "page": "/x", "session_duration_seconds": "7"}',
                '{"event_timestamp": "2024-06-21T05:00:00"}', '{"event_timestamp": "T05:00:00Z"}',
                '{"event_timestamp": "2024-06-21T05:00:00.000001+02:00"}', "{'event_id': 'a'}", '{"event_id": "a"} x']
    df = spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)],
                               "seq_no bigint, arrival_ts timestamp, payload string")
    rows = parsed_records(df).orderBy("seq_no").collect()
    first = rows[0]
    assert (first.event_id, first.event_type, first.page, first.session_duration_seconds) == (None, None, "/x", None)
    assert rows[1].event_timestamp is None and rows[2].event_timestamp is None
    when = dt.datetime(2024, 6, 21, 3, 0, 0, 1, tzinfo=dt.timezone.utc)
    assert rows[3].event_timestamp.astimezone(dt.timezone.utc) == when
    assert [r.well_formed for r in rows] == [True, True, True, True, False, False]
