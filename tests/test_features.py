"""Feature semantics on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_same_rows
from spendcast.operators import features as feat
from spendcast.operators.feature_history import feature_history
from spendcast.sources.sale_lines import sale_lines
from spendcast.sources.tables import TRANSACTIONS, WEB_EVENTS

AS_OF = dt.datetime(2000, 8, 1, tzinfo=dt.timezone.utc)


def ago(days: float) -> dt.datetime:
    return AS_OF - dt.timedelta(days=days)


def txt(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S")


def raw_lines(spark, rows):
    """rows: (LineID, InvoiceNo, CustomerID, InvoiceDate text, SalePrice)."""
    full = [(lid, inv, cust, date, "S1", "desc", 1, price, dt.date(2000, 8, 1)) for lid, inv, cust, date, price in rows]
    return spark.createDataFrame(full, TRANSACTIONS)


def events(spark, rows):
    """rows: (event_id, CustomerID, session_id, ts, duration, event_type)."""
    full = [(eid, c, s, t, d, e, "/p", t) for eid, c, s, t, d, e in rows]
    return spark.createDataFrame(full, WEB_EVENTS)


@pytest.fixture
def set_a(spark):
    lines = raw_lines(spark, [
        (1, "A1", 1, txt(ago(100)), 10.0),
        (2, "A2", 1, txt(ago(50)), 20.0),
        (3, "B1", 2, txt(ago(20)), 50.0),
        (4, "A3", 1, txt(ago(10)), 30.0),
        (5, "C1", 102, txt(ago(30)), 100.0),  # exactly on the 30-day bound, no events
    ])
    ev = events(spark, [
        ("e1", 1, "s1", ago(5), 120, "add_to_cart"),
        ("e2", 2, "s2", ago(15), 300, "page_view"),
    ])
    return sale_lines(lines), ev


def test_worked_feature_example(spark, set_a):
    lines, ev = set_a
    rows = {r["CustomerID"]: r for r in feat.customer_features(lines, ev, AS_OF).collect()}
    one = rows[1]
    assert (one.recency, one.frequency, one.monetary, one.T) == (90, 3, 20.0, 100)
    assert (one.purchase_count_30d, one.total_spend_30d, one.purchase_count_90d, one.total_spend_90d) == (1, 30.0, 2, 50.0)
    assert (one.total_sessions_90d, one.avg_session_duration_90d, one.add_to_cart_count_90d) == (1, 120.0, 1)
    two = rows[2]
    assert (two.recency, two.frequency, two.monetary, two.T, two.add_to_cart_count_90d) == (0, 1, 50.0, 20, 0)
    edge = rows[102]
    assert edge.purchase_count_30d == 1 and edge.total_spend_30d == 100.0
    assert (edge.total_sessions_90d, edge.avg_session_duration_90d) == (0, 0.0)
    assert one.EventTime.replace(tzinfo=None) == AS_OF.replace(tzinfo=None)


def test_second_worked_example(spark):
    lines = sale_lines(raw_lines(spark, [
        (1, "A1", 101, txt(ago(60)), 15.5),
        (2, "A2", 101, txt(ago(10)), 25.0),
    ]))
    ev = events(spark, [("e1", 101, "s1", ago(5), 180, "add_to_cart")])
    r = feat.customer_features(lines, ev, AS_OF).collect()[0]
    assert (r.recency, r.frequency, r.monetary, r.add_to_cart_count_90d) == (50, 2, 20.25, 1)


def test_odd_lines(spark):
    lines = sale_lines(raw_lines(spark, [
        (1, "X1", 7, txt(ago(40)), 10.0),
        (1, "X1", 7, txt(ago(40)), 10.0),            # re-sent copy counts once
        (2, "X1", 7, txt(ago(40)), 5.0),             # second line of the same invoice
        (3, "CX1", 7, txt(ago(20)), -4.0),           # credit note counts as an invoice
        (4, "X2", 7, "2000-02-30 10:00:00", 99.0),   # impossible date dropped
        (5, "X3", 7, "N/A", 99.0),                   # unreadable date dropped
        (6, "X4", 7, txt(ago(-1)), 99.0),            # after the cutoff
        (7, "X5", None, txt(ago(3)), 99.0),          # guest checkout
        (8, "Z1", 0, txt(ago(2)), float("nan")),     # a real customer 0 with a NaN price
        (9, "X6", 7, txt(ago(40)).replace(" ", "T"), None),  # 'T' separator, null price
    ]))
    rows = {r["CustomerID"]: r for r in feat.customer_summary(lines, AS_OF).collect()}
    assert set(rows) == {0, 7}
    assert rows[7].frequency == 3 and rows[7].total_spend == 11.0
    assert rows[0].frequency == 1 and rows[0].total_spend is None
    f = {r["CustomerID"]: r for r in feat.customer_features(lines, events(spark, []), AS_OF).collect()}
    assert f[0].monetary == 0.0 and f[7].monetary == pytest.approx(11.0 / 3)


def test_rows_after_cutoff_never_change_features(spark, set_a):
    lines, ev = set_a
    base = sorted(feat.customer_features(lines, ev, AS_OF).collect())
    later = sale_lines(raw_lines(spark, [(99, "L1", 1, txt(ago(-3)), 1000.0)]))
    more = sorted(feat.customer_features(lines.unionByName(later), ev, AS_OF).collect())
    assert base == more


def test_results_do_not_depend_on_partitioning(spark, set_a):
    lines, ev = set_a
    a = sorted(feat.customer_features(lines.repartition(7), ev.repartition(3), AS_OF).collect())
    b = sorted(feat.customer_features(lines.coalesce(1), ev.coalesce(1), AS_OF).collect())
    assert a == b


def test_label_horizon(spark):
    lines = sale_lines(raw_lines(spark, [
        (1, "A", 1, txt(ago(10)), 1.0),
        (2, "B", 1, txt(ago(-30)), 7.5),
        (3, "C", 2, txt(ago(-30)), 9.0),  # only after the cutoff: no row
    ]))
    got = {r.CustomerID: r.target_12m_spend for r in feat.forward_spend_label(lines, AS_OF).collect()}
    assert got == {1: 7.5}
    short = feat.forward_spend_label(lines, AS_OF, observed_until=AS_OF + dt.timedelta(days=100)).collect()
    assert [r.target_12m_spend for r in short] == [None]


def test_history_equals_daily_features(spark, set_a):
    lines, ev = set_a
    cutoffs = [AS_OF - dt.timedelta(days=k) for k in (35, 21, 14, 0)]
    hist = feature_history(lines, ev, cutoffs)
    for c in cutoffs:
        expected = sorted(feat.customer_features(lines, ev, c).collect())
        got = sorted(hist.where(hist.EventTime == c).collect())
        assert got == expected


def test_results_do_not_depend_on_the_session_time_zone(spark, tables_root):
    import os

    from spendcast.plans import drift
    from spendcast.plans import features as pf

    d = os.path.join(tables_root, "sf0.001")

    def snapshot():
        return (sorted(tuple(r) for r in pf.customer_features(spark, d).drop("EventTime").collect()),
                sorted(tuple(r) for r in drift.prediction_drift_monitor(spark, d).collect()))

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for there, here in zip(snapshot(), utc):
            assert_same_rows(there, here)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("price,total", [(1.005, 1.005), (0.004, 0.004), (float("inf"), float("inf")), (1e19, 1e19)])
def test_prices_are_summed_as_they_are(spark, price, total):
    lines = sale_lines(raw_lines(spark, [(1, "A", 1, txt(ago(1)), price), (2, "A", 1, txt(ago(1)), float("nan"))]))
    assert feat.customer_summary(lines, AS_OF).first().total_spend == total


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_history_windows_include_both_ends_in_any_session_zone(spark, zone):
    # The 90 days up to 1 April contain a change of clocks in New York.
    cutoff = dt.datetime(2023, 4, 1, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    second = dt.timedelta(seconds=1)
    bounds = [cutoff - dt.timedelta(days=n) for n in (90, 30)] + [cutoff]
    lines = sale_lines(raw_lines(spark, [
        (i, f"I{i}", 1, txt(t), 1.0) for i, t in enumerate([*bounds, bounds[0] - second, bounds[1] - second])]))
    ev = events(spark, [(f"e{i}", 1, f"s{i}", t, 10, "page_view") for i, t in enumerate([*bounds, bounds[0] - second])])
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = feature_history(lines, ev, [cutoff, cutoff + dt.timedelta(days=7)]).orderBy("EventTime").first()
        assert row == feat.customer_features(lines, ev, cutoff).first()
        assert (row.purchase_count_30d, row.purchase_count_90d, row.total_sessions_90d) == (2, 4, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
