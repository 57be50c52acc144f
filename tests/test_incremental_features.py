"""Stored purchase sums, the bucketed latest table, exact sums and events with differing copies."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from spendcast.functions.numeric import quotient, total
from spendcast.operators import purchase_sums
from spendcast.operators.feature_history import feature_history
from spendcast.operators.features import customer_features
from spendcast.plans import feature_store, features, ingest
from spendcast.sources.tables import TRANSACTIONS, WEB_EVENTS


def day(n):
    return dt.date(2023, 5, n)


def lines(spark, rows):
    """rows: (LineID, InvoiceNo, CustomerID, InvoiceDate, SalePrice, LoadDate)."""
    return spark.createDataFrame([(i, inv, c, t, "S", "d", 1, p, loaded) for i, inv, c, t, p, loaded in rows], TRANSACTIONS)


def write_tables(spark, folder, transactions, events=()):
    transactions.write.mode("overwrite").parquet(f"{folder}/transactions.parquet")
    spark.createDataFrame(list(events), WEB_EVENTS).write.mode("overwrite").parquet(f"{folder}/web_events.parquet")
    return folder


FIRST = [(1, "A", 1, "2023-04-01 10:00:00", 10.1, day(1)), (2, "A", 1, "2023-04-01 10:00:00", 20.2, day(1)),
         (3, "B", 2, "2023-05-02 09:00:00", 5.0, day(2)), (3, "B", 2, "2023-05-02 09:00:00", 5.0, day(2))]
# A further line of the newest day, new lines, late ones of an old invoice and of a new customer, and an equal amount that is no copy.
LATER = [(4, "C", 2, "2023-05-02 10:00:00", 7.0, day(2)), (5, "D", 1, "2023-05-03 10:00:00", None, day(3)),
         (6, "A", 1, "2023-04-01 10:00:00", 30.3, day(3)), (7, "E", 9, "2022-01-01 10:00:00", 1.5, day(4)),
         (8, "A", 1, "2023-04-01 10:00:00", 30.3, day(4)), (9, "F", 1, "2023-06-01 10:00:00", 99.0, day(4))]


def test_a_daily_run_reads_only_new_lines_and_equals_a_full_rebuild(spark, scratch):
    store = f"{scratch}/store"
    start = write_tables(spark, f"{scratch}/first", lines(spark, FIRST))
    feature_store.daily_feature_publish(spark, start, "2023-05-03", store)
    # The second run finds only the lines from the newest stored day on, so it cannot have read older ones.
    since = [r for r in FIRST + LATER if r[5] >= day(2)]
    found = feature_store.daily_feature_publish(spark, write_tables(spark, f"{scratch}/new", lines(spark, since)), "2023-05-05", store)
    every = write_tables(spark, f"{scratch}/every", lines(spark, FIRST + LATER))
    expected = features.customer_features(spark, every, "2023-05-05").collect()
    assert {r["CustomerID"]: (r["frequency"], r["monetary"]) for r in expected} == {1: (2, 45.45), 2: (2, 6.0), 9: (1, 1.5)}
    assert_same_rows(found.collect(), expected)
    again = feature_store.daily_feature_publish(spark, f"{scratch}/new", "2023-05-05", store)
    assert_same_rows(again.collect(), expected)


def test_summing_again_from_an_earlier_load_day(spark, scratch):
    def stored():
        return sorted(map(tuple, purchase_sums.read_sums(spark, scratch).select("InvoiceNo", "amount").collect()), key=repr)

    purchase_sums.add_new_lines(lines(spark, FIRST), scratch)
    purchase_sums.add_new_lines(lines(spark, FIRST + LATER), scratch)
    assert purchase_sums.stored_days(spark, scratch) == [purchase_sums.HISTORY, day(2), day(3), day(4)]
    before = stored()
    mended = [r for r in FIRST + LATER if r[0] not in (5, 6)]  # load day 3 turns out to be empty
    purchase_sums.add_new_lines(lines(spark, mended), scratch, since=day(3))
    assert sorted([*stored(), ("A", 30.3), ("D", None)], key=repr) == before
    purchase_sums.add_new_lines(lines(spark, LATER[:1]), scratch, since=day(1))
    assert stored() == [("C", 7.0)]
    purchase_sums.add_new_lines(lines(spark, []), f"{scratch}/none")
    assert purchase_sums.read_sums(spark, f"{scratch}/none").count() == 0


def test_lookups_read_the_latest_table_where_it_lies(spark, tables_root, scratch):
    d = f"{tables_root}/sf0.001"
    feature_store.feature_history_backfill(spark, d, store=scratch)
    latest = feature_store.feature_table_latest(spark, d, store=scratch)
    assert_same_rows(latest.collect(), feature_store.feature_table_latest(spark, d).collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = latest.join(spark.range(5).withColumnRenamed("id", "CustomerID"), "CustomerID")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "snapshots" not in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1  # of the other side only


def test_sums_do_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(3)
    amounts = [round(rng.uniform(-5000, 5000), 2) for _ in range(3000)] + [0.1, 0.2, 1e15, -1e15, float("1e-7")]
    found = set()
    for parts in (1, 7, 32):
        rng.shuffle(amounts)
        rows = spark.createDataFrame([(a,) for a in amounts], "a double").repartition(parts)
        found.add(rows.agg(total("a")).first()[0])
    assert found == {float(sum(Fraction(str(a)) for a in amounts))}
    odd = spark.createDataFrame([(1, None), (2, 1e33), (2, 1.5), (3, 2.5), (3, None)], "k int, a double")
    assert dict(odd.groupBy("k").agg(total("a")).collect()) == {1: None, 2: 1e33, 3: 2.5}
    row = spark.createDataFrame([(30.3703695, 3), (1e33, 2)], "a double, n long").select(quotient("a", "n")).collect()
    assert [r[0] for r in row] == [10.1234565, 5e32]


def test_an_event_with_differing_copies_counts_once_from_the_first(spark, scratch):
    at = dt.datetime(2023, 4, 20, 12, tzinfo=dt.timezone.utc)
    hours = lambda n: at + dt.timedelta(hours=n)
    events = [("e1", 1, "s2", at, 50, "page_view", "/b", hours(3)), ("e1", 1, "s1", at, 10, "add_to_cart", "/a", hours(1)),
              ("e1", 1, "s3", at, None, "add_to_cart", None, hours(2)), ("e2", 1, "s1", at, None, "add_to_cart", "/c", hours(1)),
              ("e3", 1, None, at, 30, "search", "/d", hours(1)), ("e3", 1, "s9", at, 70, "search", "/d", hours(1))]
    d = write_tables(spark, scratch, lines(spark, FIRST[:1]), events)
    kept = {r["event_id"]: (r["session_id"], r["session_duration_seconds"], r["page"]) for r in ingest.event_redelivery_dedup(spark, d).collect()}
    assert kept == {"e1": ("s1", 10, "/a"), "e2": ("s1", None, "/c"), "e3": ("s9", 70, "/d")}
    sales, web = features.load_sale_lines(spark, d), spark.read.parquet(f"{d}/web_events.parquet")
    for rows in (customer_features(sales, web, "2023-05-01"), feature_history(sales, web, ["2023-05-01", "2023-05-08"]).where(F.col("EventTime") == F.lit(dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc)))):
        assert [tuple(r) for r in rows.select("total_sessions_90d", "avg_session_duration_90d", "add_to_cart_count_90d").collect()] == [(2, 40.0, 2)]
