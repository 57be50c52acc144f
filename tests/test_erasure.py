from __future__ import annotations

import os

import pytest

from oracle import compare, duck
from spendcast.operators.erasure import records_without_customers, with_named_customers
from spendcast.operators.purchase_sums import read_sums
from spendcast.plans.erasure import CUSTOMER_ERASURE_SQL, HOLDING, customer_erasure
from spendcast.plans.feature_store import daily_feature_publish, feature_table_latest


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_receipt_matches_reference_sql(spark, tables_root, scale):
    folder = os.path.join(tables_root, scale)
    compare(customer_erasure(spark, folder), duck(folder), CUSTOMER_ERASURE_SQL)


def test_a_rejected_request_file_erases_nothing(spark, tables_root, scratch):
    rows = customer_erasure(spark, os.path.join(tables_root, "sf0.001"), "active_customers_2024-06-10.jsonl", f"{scratch}/cleaned")
    assert rows.count() == 0 and rows.columns == ["CustomerID", *HOLDING]
    assert not os.path.exists(f"{scratch}/cleaned")


def test_records_that_name_customers(spark):
    # Payloads are made up for the test; some are deliberately cut short.
    texts = ['{"CustomerID": 17}', '{"CustomerID": "17"}', '{"CustomerID": 5, "page": "/17"}', '{"CustomerID": 17, "pa', "5;18/17", "x17 170 017 17a", None, "", '{"page": "17"}']
    records = with_named_customers(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "seq_no long, payload string"))
    kept = records_without_customers(records, spark.createDataFrame([(17,), (18,)], "CustomerID long"))
    assert sorted(r["seq_no"] for r in kept.collect()) == [2, 5, 6, 7, 8]
