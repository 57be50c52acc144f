"""Scaler and boosted trees on a planted signal; save and reload."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from spendcast.operators import evaluation as ev


@pytest.fixture
def planted(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        f1, f2 = rnd.uniform(0, 10), rnd.uniform(0, 5)
        rows.append((i, f1, f2, 7.0, 3 * f1 + f2 + rnd.gauss(0, 0.5)))
    df = spark.createDataFrame(rows, "CustomerID bigint, f1 double, f2 double, flat double, target_12m_spend double")
    return ev.assign_split(df)


def test_split_takes_the_smallest_draws(spark):
    from spendcast.functions.draws import seeded_uniform

    df = spark.range(1, 3334).select(F.col("id").alias("CustomerID"), seeded_uniform("id", "split").alias("u"))
    rows = ev.assign_split(df).collect()
    order = sorted(rows, key=lambda r: (r.u, r.CustomerID))
    assert [r.split for r in order] == ["test"] * 667 + ["train"] * (3333 - 667)
