"""Approximate variants stay within their stated error of the exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.functions.columns import money_sum
from tillroll.operators import approx, cleaning, rfm, sales
from tillroll.sources.tables import read_order_lines


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return cleaning.clean_transactions(read_order_lines(spark, f"{data_root}/sf0.01")).persist()


def test_month_customers_within_five_percent(clean):
    exact = {r["year_month"]: r["customers"] for r in sales.monthly_sales(clean).collect()}
    got = {r["year_month"]: r["customers_approx"] for r in approx.approx_monthly_customers(clean).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert got[month] == n if n <= 100 else abs(got[month] - n) <= 0.05 * n


def test_price_bounds_positions(spark, data_root):
    lines = read_order_lines(spark, f"{data_root}/sf0.01")
    prices = sorted(r[0] for r in lines.filter(cleaning.passes_row_rules()).select("unit_price").collect())
    n = len(prices)
    got = approx.approx_price_bounds(lines).first()
    assert got["rows_in"] == n
    for value, p in [(got["low"], 0.01), (got["high"], 0.99)]:
        first = prices.index(value) + 1
        last = n - prices[::-1].index(value)
        target = 1 + (n - 1) * p
        assert first - 0.001 * n <= target <= last + 0.001 * n


def test_top_units_bounds(clean):
    exact = {r["stock_code"]: r["u"] for r in clean.groupBy("stock_code").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(exact.values())
    got = approx.approx_top_products_by_units(clean, n=10, k=50).collect()
    for r in got:
        assert exact[r["stock_code"]] <= r["units_estimate"] <= exact[r["stock_code"]] + total / 51
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {c for c, u in exact.items() if u > tenth + 0.002 * total}
    assert must <= {r["stock_code"] for r in got}


def test_top_units_of_equal_codes(spark):
    lines = spark.range(500).selectExpr("format_string('P%04d', id) as stock_code", "2 as quantity")
    got = approx.approx_top_products_by_units(lines, n=10, k=50).collect()
    assert len(got) == 10 and all(2 <= r["units_estimate"] <= 2 + 1000 / 51 for r in got)
    assert len(approx.approx_top_products_by_units(lines.limit(3), n=10).collect()) == 3
    assert approx.approx_top_products_by_units(lines.limit(0), n=10).collect() == []


def test_approx_scores_close_to_exact(clean):
    metrics = rfm.rfm_metrics(clean)
    exact = {r["customer_id"]: r for r in rfm.apply_scores(metrics, rfm.score_cuts(metrics)).collect()}
    got = approx.approx_rfm_scores(metrics).collect()
    assert len(got) == len(exact)
    for r in got:
        for s in ["r_score", "f_score", "m_score"]:
            assert abs(r[s] - exact[r["customer_id"]][s]) <= 1


def test_scores_hold_for_ids_that_share_a_long_prefix(spark):
    metrics = spark.range(1000).selectExpr(
        "format_string('CUSTOMER-%06d', id) as customer_id", "cast(id % 50 as int) as recency", "1L as frequency",
        "cast(id as double) as monetary")
    got = {r["f_score"]: r["n"] for r in approx.approx_rfm_scores(metrics).groupBy("f_score").agg(
        F.count("*").alias("n")).collect()}
    assert set(got) == {1, 2, 3, 4, 5} and all(abs(n - 200) <= 3 for n in got.values())


def test_money_beyond_the_decimal_still_counts(spark):
    df = spark.createDataFrame([(3e19,), (5.0,)], "amount double")
    assert df.agg(money_sum("amount")).first()[0] == 3e19 + 5.0
