"""Merging a period into the customer ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators import ledger
from tillroll.sources.tables import CUSTOMER_LEDGER_SCHEMA

T = dt.datetime


def test_upsert_rules(spark):
    # Made-up ledger: one returning customer with unknown spend, one idle customer.
    old = spark.createDataFrame([
        ("1", T(2020, 1, 1), T(2021, 1, 1), 3, None, "Loyal", T(2022, 12, 31)),
        ("2", T(2019, 5, 1), None, 1, 10.0, None, T(2022, 12, 31)),
    ], CUSTOMER_LEDGER_SCHEMA)
    clean = spark.createDataFrame([
        ("1", "100", T(2023, 2, 1), 5.0, T(2023, 2, 2)),
        ("1", "100", T(2023, 2, 1), 5.0, T(2023, 2, 3)),
        ("3", "101", T(2023, 3, 1), 7.5, T(2023, 3, 1)),
        ("3", "102", None, 2.5, T(2023, 3, 9)),
    ], "customer_id string, invoice_no string, invoice_ts timestamp_ntz, amount double, loaded_at timestamp_ntz")
    segments = spark.createDataFrame([("3", "New")], "customer_id string, segment string")
    got = {r["customer_id"]: r for r in ledger.upsert_ledger(old, clean, segments).collect()}
    assert got["1"]["first_purchase_ts"] == T(2020, 1, 1) and got["1"]["last_purchase_ts"] == T(2023, 2, 1)
    assert got["1"]["invoice_count"] == 4 and got["1"]["total_spend"] is None
    assert got["1"]["last_segment"] == "Loyal" and got["1"]["updated_at"] == T(2023, 2, 3)
    assert tuple(got["2"]) == tuple(old.filter(F.col("customer_id") == "2").first())
    assert got["3"]["invoice_count"] == 2 and got["3"]["total_spend"] == 10.0
    assert got["3"]["first_purchase_ts"] == T(2023, 3, 1) and got["3"]["last_segment"] == "New"
