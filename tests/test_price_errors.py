from __future__ import annotations

import datetime as dt

from spendcast.plans import ingest
from spendcast.sources.tables import TRANSACTIONS


def test_a_lost_decimal_point_is_kept_out_of_the_cleaned_lines(spark, scratch):
    def line(i, code, units, price):
        return (i, "A", None, "2023-05-01 10:00:00", code, "d", units, price, dt.date(2023, 5, 1))

    # Usual prices: 2 for a (of 1, 2, 2.5 and 2000), none for b, 0 for c.
    rows = [line(1, "a", 2, 2.0), line(2, "a", -3, -6.0), line(3, "a", 2, 5.0), line(4, "a", -1, -2000.0), line(4, "a", -1, -2000.0),
            line(5, "a", 0, 900.0), line(6, "b", None, 9e9), line(7, "b", 1, float("nan")), line(8, "b", 1, float("inf")),
            line(9, "c", 1, 0.0), line(10, "c", 1, 0.0), line(11, "c", 1, 50.0)]
    for times in (1, 2):  # other prices for all change no verdict
        folder = f"{scratch}/{times}"
        priced = [(*r[:7], r[7] * times, r[8]) for r in rows]
        spark.createDataFrame(priced, TRANSACTIONS).write.parquet(f"{folder}/transactions.parquet")
        found = ingest.price_error_quarantine(spark, folder, output_dir=f"{folder}/out").collect()
        assert [(r["LineID"], r["unit_price"], r["usual_price"]) for r in found] == [(4, 2000.0 * times, 2.0 * times)]
        cleaned = spark.read.parquet(f"{folder}/out/cleaned")
        assert cleaned.columns == TRANSACTIONS.fieldNames()
        assert sorted(r["LineID"] for r in cleaned.collect()) == [1, 2, 3, *range(5, 12)]
