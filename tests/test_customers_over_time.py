"""Returns, baskets, carts, ledger versions and repurchase chances on small tables and by their laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import differences
from tillroll.operators import baskets, carts, cleaning, ledger, ledger_history, retention, returns, rfm
from tillroll.plans import jobs
from tillroll.sources.tables import ORDER_LINES_SCHEMA, read_customer_ledger, read_order_lines

START = dt.datetime(2023, 1, 1)


def order_lines(spark, rows):
    """(invoice, product, quantity, hours after START, customer) as order lines at one price."""
    return spark.createDataFrame([(i, p, None, q, None if h is None else START + dt.timedelta(hours=h), 1.0, c, "UK", START) for i, p, q, h, c in rows],
                                 ORDER_LINES_SCHEMA)


def test_cancellations_match_brute_force(spark):
    # One customer holds most lines; times and invoice numbers tie, and rows repeat.
    rng = random.Random(8)
    rows = []
    for n in range(1500):
        customer = "14099" if rng.random() < 0.7 else f" c{rng.randrange(4)}\t"
        cancel = rng.random() < 0.3
        rows.append((f"{'C' if cancel else ''}{rng.randrange(200)}", rng.choice(["A", "a", "B", None]), rng.randrange(1, 30) * (-1 if cancel else 1),
                     rng.choice([None, *range(300)]), customer if rng.random() < 0.95 else None))
    rows += rows[:50]
    lines = order_lines(spark, rows)
    clean = cleaning.clean_transactions(lines)
    want = []
    for i, p, q, h, c in rows:
        if i[0] == "C" and None not in (p, h, c):
            fits = [(sh, si) for si, sp, sq, sh, sc in rows
                    if si[0] != "C" and sc and sp == p and sc.strip() == c.strip() and sh is not None and sh < h and sq >= -q]
            want.append((i, p, c.strip(), h, q, *(max(fits)[::-1] if fits else (None, None))))

    def hours(ts):
        return None if ts is None else int((ts - START).total_seconds() // 3600)

    got = [(r.invoice_no, r.stock_code, r.customer_id, hours(r.invoice_ts), r.quantity, r.sale_invoice_no, hours(r.sale_ts))
           for r in returns.match_cancellations(lines, clean).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert returns.match_cancellations(lines.limit(0), clean).count() == 0


def test_large_order_pairs_only_frequent_products(spark):
    rows = [("big", f"rare{i}", 1, 1, "1") for i in range(3000)] + [(str(n), p, 1, 1, "1") for n in range(50) for p in ("A", "B", "B")[:1 + n % 3]]
    rows += [("big", "A", 1, 1, "1"), ("", "A", 1, 1, "1"), ("", "B", 1, 1, "1")]
    clean = order_lines(spark, rows).withColumnRenamed("unit_price", "p")
    pair, = baskets.products_bought_together(clean, min_share=0.05).collect()
    together, b = 33, 33
    assert (pair.stock_code_a, pair.stock_code_b, pair.orders) == ("A", "B", together)
    assert (pair.share, pair.confidence_ab, pair.confidence_ba) == (together / 51, together / 51, together / b)
    assert pair.lift == pytest.approx(1.0)


def test_carts_with_late_and_repeated_events(spark):
    # Made-up clicks: (session, kind, product, minute, customer).
    clicks = [("s", "cart", "A", 1, None), ("s", "cart", "A", 5, None), ("s", "remove_cart", "A", 3, "7"), ("s", "cart", "B", 2, None),
              ("s", "remove_cart", "B", 4, None), ("s", "checkout", None, 6, None), ("t", "cart", "A", 1, "1"), ("t", "pay", None, 2, "2"),
              ("t", "cart", "B", 2, "1"), ("u", "cart", None, 2, "1")]
    events = spark.createDataFrame([(s, k, p, START + dt.timedelta(minutes=m), c) for s, k, p, m, c in clicks * 2],
                                   "session_id string, event_type string, stock_code string, event_ts timestamp_ntz, customer_id string")
    got = {(r.session_id, r.stock_code): (r.carted_at.minute, r.customer_id, r.reached_checkout) for r in carts.abandoned_carts(events).collect()}
    assert got == {("s", "A"): (5, "7", True), ("t", "B"): (2, None, False)}


def test_ledger_history_equals_merges_one_after_another(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    lines, state = read_order_lines(spark, folder), read_customer_ledger(spark, folder)
    months = [f"2023-{m:02d}" for m in (1, 2, 3, 4)]
    month = F.substring(F.col("loaded_at").cast("string"), 1, 7)
    path = str(tmp_path / "history")
    ledger_history.start_history(state, path)
    ledger_history.merge_months(lines.where(month.isin(months[:2])), path)
    ledger_history.merge_months(lines.where(month.isin(months)), path)
    found = ledger_history.read_history(spark, path).toPandas()
    versions = state.withColumn("version", F.lit(1))
    for m in months:
        clean = cleaning.clean_transactions(lines.where(month == m))
        merged = ledger.upsert_ledger(state, clean, rfm.rfm_table(clean))
        bought = clean.select("customer_id").distinct()
        before = versions.groupBy("customer_id").agg(F.max("version").alias("v"))
        added = merged.join(bought, "customer_id", "left_semi").join(before, "customer_id", "left").withColumn(
            "version", F.coalesce("v", F.lit(0)) + 1).drop("v")
        versions, state = versions.unionByName(added).checkpoint(), merged.checkpoint()
    want = versions.withColumnRenamed("updated_at", "valid_from").toPandas()
    assert differences(found.drop(columns="valid_to"), want[list(found.columns.drop("valid_to"))]) == []
    found = found.sort_values(["customer_id", "version"])
    same = found["customer_id"].eq(found["customer_id"].shift(-1))
    assert found["valid_to"][~same].isna().all() and (found["valid_to"] == found["valid_from"].shift(-1))[same].all()
    assert (found["invoice_count"].shift(-1) > found["invoice_count"])[same].all()
    ledger_history.merge_months(lines.where(month.isin(months[-1:])), path)
    assert ledger_history.read_history(spark, path).count() == len(found)
    with pytest.raises(ValueError, match="cannot be merged"):
        ledger_history.merge_months(lines.withColumn("loaded_at", F.lit("2022-05-01").cast("timestamp_ntz")), path)


def test_repurchase_chances_rank_customers(spark, data_root):
    tested = jobs.repurchase_probability(spark, f"{data_root}/sf0.1").toPandas()
    again, other = tested.probability[tested.bought_again], tested.probability[~tested.bought_again]
    ranks = tested.probability.rank()
    area = (ranks[tested.bought_again].sum() - len(again) * (len(again) + 1) / 2) / (len(again) * len(other))
    assert len(tested) >= 1000 and area >= 0.65 and tested.probability.between(0, 1).all()


def test_repurchase_of_few_customers(spark):
    clean = cleaning.clean_transactions(order_lines(spark, [("1", "A", 1, 0, "1"), ("2", "A", 1, 24 * 100, "2")]))
    one, = retention.repurchase_probability(clean).tested.collect()
    assert (one.customer_id, one.recency, one.bought_again, one.probability) == ("1", 11, False, 0.5)


def test_chances_need_no_model_in_tasks(spark):
    rows = [(str(n), "A", 1 + n % 3, 24 * (n % 40) if n % 4 else 24 * 150, str(n % 30)) for n in range(200)]
    found = retention.repurchase_probability(cleaning.clean_transactions(order_lines(spark, rows)))
    assert "UDF" not in found.current._jdf.queryExecution().optimizedPlan().toString()
    assert all(0 <= r.probability <= 1 for r in found.current.collect()) and found.tested.select("probability").distinct().count() > 2


def test_recommendations_shuffle_customers_once(spark):
    pairs = spark.createDataFrame([("11111", "22222", 0.5, 0.9), ("11111", "33333", 0.4, 0.9)],
                                  "stock_code_a string, stock_code_b string, confidence_ab double, confidence_ba double")
    clean = spark.createDataFrame([("1", "11111"), ("1", "11111"), ("2", "33333"), ("2", "22222"), ("3", "44444")], "customer_id string, stock_code string")
    got = baskets.recommend_products(clean, pairs)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("1", 1, "22222", "11111", 0.5), ("1", 2, "33333", "11111", 0.4), ("2", 1, "11111", "22222", 0.9)]
    assert got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning(customer_id") == 1
