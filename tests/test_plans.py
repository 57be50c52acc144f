"""Physical plans stay on the JVM and push filters to the scan."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

from spendcast.plans import features


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_event_time_filter_reaches_the_scan(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    text = plan_text(features.behavioral_summary(spark, d))
    assert "GreaterThanOrEqual(event_timestamp" in text and "LessThanOrEqual(event_timestamp" in text


def physical(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_every_shuffle_of_sale_lines_is_combined_map_side(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    lines = physical(features.customer_summary(spark, d))
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 3
    for i in exchanges:
        assert "HashAggregate" in lines[i + 1], lines[i + 1]


def test_sale_date_bound_reaches_the_scan(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    text = plan_text(features.customer_summary(spark, d))
    assert "LessThan(InvoiceDate,2023-07-02)" in text
