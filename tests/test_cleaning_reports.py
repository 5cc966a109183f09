"""Cleaning and sales reports on a small hand-worked table, plus laws on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, rfm, sales
from tillroll.sources.tables import ORDER_LINES_SCHEMA, read_order_lines

T = dt.datetime
LOADED = T(2011, 3, 2)

# Made-up order lines covering each removal rule once or twice.
HAND_ROWS = [
    ("1001", "A", "MUG", 2, T(2011, 1, 3, 9), 2.00, "1", "UK", LOADED),
    ("1001", "B", "LAMP", 1, T(2011, 1, 3, 9), 5.00, "1", "UK", LOADED),
    ("1002", "A", "MUG", 3, T(2011, 2, 4, 20), 2.00, "2", "France", LOADED),
    ("1003", "B", None, 4, T(2011, 2, 6, 8), 5.00, "1", "UK", LOADED),
    ("c1004", "A", "MUG", 1, T(2011, 2, 5, 12), 2.00, " 3 ", None, LOADED),
    ("C1005", "A", "MUG", -1, T(2011, 3, 1, 10), 2.00, None, "UK", LOADED),
    ("C1006", "A", "MUG", -2, T(2011, 3, 1, 10), 2.00, "2", "France", LOADED),
    ("1007", "A", "MUG", 0, T(2011, 3, 1, 10), 2.00, "2", "France", LOADED),
    ("1008", "A", "MUG", None, T(2011, 3, 1, 10), 2.00, "2", "France", LOADED),
    ("1009", "B", "LAMP", 1, T(2011, 3, 1, 10), 0.00, "2", "France", LOADED),
    ("1010", "X", "PIN", 1, T(2011, 3, 1, 10), 0.01, "2", "France", LOADED),
    ("1011", "Y", "SOFA", 1, T(2011, 3, 1, 10), 900.00, "2", "France", LOADED),
]


@pytest.fixture(scope="module")
def hand(spark):
    return spark.createDataFrame(HAND_ROWS, ORDER_LINES_SCHEMA)


def test_price_bounds(hand):
    row = cleaning.price_outlier_bounds(hand).first()
    assert row["rows_in"] == 7
    assert row["low"] == pytest.approx(0.1294)
    assert row["high"] == pytest.approx(846.3)


def test_audit_charges_first_rule(hand):
    got = [(r["step"], r["rule"], r["removed"]) for r in cleaning.cleaning_audit(hand).orderBy("step").collect()]
    assert got == [(1, "missing_customer", 1), (2, "cancelled", 1), (3, "quantity", 2), (4, "price", 1),
                   (5, "price_outlier", 2)]


def test_summary(hand):
    row = cleaning.cleaning_summary(hand).first()
    assert (row["original_count"], row["clean_count"], row["removed_count"]) == (12, 5, 7)
    assert row["removal_pct"] == 58.3
    assert (row["unique_customers"], row["unique_products"]) == (3, 2)
    assert row["total_revenue"] == pytest.approx(37.0)
    assert (row["first_date"], row["last_date"]) == (dt.date(2011, 1, 3), dt.date(2011, 2, 6))


def test_clean_lines_are_normalized(hand):
    clean = cleaning.clean_transactions(hand)
    rows = {r["invoice_no"]: r for r in clean.collect()}
    assert set(rows) == {"1001", "1002", "1003", "c1004"}
    assert rows["c1004"]["customer_id"] == "3"
    assert rows["1002"]["day_of_week"] == "Friday" and rows["1002"]["hour"] == 20
    assert rows["1002"]["year_month"] == "2011-02"


def test_sales_reports(hand):
    clean = cleaning.clean_transactions(hand)
    monthly = [tuple(r) for r in sales.monthly_sales(clean).collect()]
    assert monthly == [("2011-01", 9.0, 1, 1, 9.0), ("2011-02", 28.0, 3, 3, 9.33)]
    country = [(r["country"], r["revenue"], r["revenue_pct"]) for r in sales.country_sales(clean).collect()]
    assert country == [("UK", 29.0, 82.86), ("France", 6.0, 17.14)]
    products = [(r["stock_code"], r["description"], r["revenue"], r["units"], r["orders"])
                for r in sales.top_products(clean).collect()]
    assert products == [("A", "MUG", 12.0, 6, 3), ("B", "LAMP", 5.0, 1, 1)]


def test_rfm_metrics(hand):
    clean = cleaning.clean_transactions(hand)
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in rfm.rfm_metrics(clean).collect()}
    assert got == {"1": (1, 2, 29.0), "2": (2, 1, 6.0), "3": (1, 1, 2.0)}
    assert rfm.snapshot_time(clean).first()["snapshot"] == T(2011, 2, 7, 8)


def test_removed_plus_kept_is_input(spark, data_root):
    lines = read_order_lines(spark, f"{data_root}/odd")
    removed = cleaning.cleaning_audit(lines).agg(F.sum("removed")).first()[0]
    kept = cleaning.clean_transactions(lines).count()
    assert removed + kept == lines.count()


def test_filters_reach_the_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = cleaning.clean_transactions(read_order_lines(spark, f"{data_root}/sf0.001"))._jdf.queryExecution()
    pushed = [line for line in plan.executedPlan().toString().splitlines() if "PushedFilters" in line]
    assert pushed
    for part in ["IsNotNull(customer_id)", "GreaterThan(quantity,0)", "GreaterThan(unit_price,0.0)"]:
        assert any(part in line for line in pushed)


def test_each_rule_on_its_own(hand):
    assert cleaning.drop_missing_customers(hand).count() == 11
    assert cleaning.drop_cancellations(hand).count() == 10
    assert cleaning.keep_positive_quantity(hand).count() == 8
    assert cleaning.keep_positive_price(hand).count() == 11


def test_exported_header_names(spark):
    from tillroll.sources.tables import normalize_columns

    df = spark.createDataFrame([("1", "2")], [" InvoiceNo ", "Extra "])
    assert normalize_columns(df).columns == ["invoice_no", "Extra"]
