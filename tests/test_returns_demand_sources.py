"""Net sales, demand forecasts and merged deliveries against brute force and their laws."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tests.test_customers_over_time import START, order_lines
from tillroll.operators import cleaning, demand, order_sources, returns
from tillroll.plans import jobs
from tillroll.session import small_tasks
from tillroll.sources.tables import LANDED_LINES_SCHEMA, ORDER_LINES_SCHEMA, read_landed_lines, read_order_lines


def test_net_sales_match_brute_force(spark):
    # Times, invoice numbers and whole rows tie; one customer holds most lines; some returns exceed what was sold.
    rng = random.Random(5)
    rows = []
    for _ in range(1200):
        cancel = rng.random() < 0.35
        rows.append((f"{'C' if cancel else ''}{rng.randrange(60)}", rng.choice(["A", "a", "B", None]), rng.randrange(1, 9) * (-1 if cancel else 1),
                     rng.choice([None, *range(90)]), "14099" if rng.random() < 0.6 else rng.choice([" c1\t", "c1", "c2"])))
    rows += rows[:60]
    lines = order_lines(spark, rows)
    sales = [{"key": (c.strip(), p), "at": h, "no": i, "q": q, "left": q} for i, p, q, h, c in rows if i[0] != "C"]
    for _, p, q, h, c in sorted((r for r in rows if r[0][0] == "C" and r[1] and r[3] is not None), key=lambda r: r[3]):
        fits = [s for s in sales if s["key"] == (c.strip(), p) and s["at"] is not None and s["at"] < h]
        for sale in sorted(fits, key=lambda s: (s["at"], s["no"], s["q"]), reverse=True):
            taken = min(sale["left"], -q)
            sale["left"] -= taken
            q += taken
    got = returns.net_of_returns(lines, cleaning.clean_transactions(lines)).collect()
    hours = [None if r.invoice_ts is None else int((r.invoice_ts - START).total_seconds() // 3600) for r in got]
    assert Counter((r.customer_id, r.stock_code, h, r.invoice_no, r.quantity, r.net_quantity) for r, h in zip(got, hours, strict=True)) == Counter(
        (*s["key"], s["at"], s["no"], s["q"], s["left"]) for s in sales)
    assert all(r.returned_units == r.quantity - r.net_quantity and r.net_amount == r.net_quantity * r.unit_price for r in got)
    assert returns.net_of_returns(lines.limit(0), lines.limit(0)).count() == 0


def test_net_spend_adds_up(spark, data_root):
    net = jobs.net_of_returns(spark, f"{data_root}/sf0.01")
    spend = returns.net_spend(net).toPandas()
    rows = net.toPandas()
    assert (rows.returned_units > 0).any() and rows.returned_units.between(0, rows.quantity).all()
    assert spend.net_spend.sum() == pytest.approx(rows.net_amount.sum()) and (spend.net_spend <= spend.spend).all()


def test_demand_forecast_beats_repeating(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = demand.forecast_product_demand(jobs.clean_lines(spark, folder))
    quality = {r.measure: r.ratio for r in found.quality.collect()}
    assert quality["orders"] <= 0.9 and quality["units"] <= 0.9
    assert found.coming.where("orders_forecast < 0 or units_forecast < 0 or orders_forecast is null").count() == 0
    clean = jobs.clean_lines(spark, folder).where("stock_code is not null and invoice_ts is not null").toPandas()
    cutoff = clean.invoice_ts.max() - dt.timedelta(days=28)
    old = clean[clean.invoice_ts <= cutoff]
    recent, later = old[old.invoice_ts > cutoff - dt.timedelta(days=28)], clean[clean.invoice_ts > cutoff]
    want = [some.groupby("stock_code").agg(orders=("invoice_no", "nunique"), units=("quantity", "sum")) for some in (recent, later)]
    tested = found.tested.toPandas().set_index("stock_code")
    assert set(tested.index) == set(old.stock_code)
    for name, counts in zip(("before", "after"), want, strict=True):
        counts = counts.reindex(tested.index).fillna(0)
        assert (tested[f"orders_{name}"] == counts.orders).all() and (tested[f"units_{name}"] == counts.units).all()


def test_demand_of_short_histories(spark):
    clean = cleaning.clean_transactions(order_lines(spark, [("1", "A", 3, 0, "1"), ("2", "B", 1, 24 * 30, "2")]))
    found = demand.forecast_product_demand(clean)
    assert [tuple(r) for r in found.tested.collect()] == [("A", 1, 3, 0, 0, 1.0, 3.0)]
    assert {r.stock_code for r in found.coming.collect()} == {"A", "B"}
    assert demand.forecast_product_demand(clean.limit(0)).tested.count() == 0


def test_each_line_once_from_both_sources(spark):
    nan = float("nan")
    lines = spark.createDataFrame([
        ("1", "A", None, 2, START, 1.5, " 12345.0\t", "UK", START + dt.timedelta(days=2)), ("1", "A", None, 2, START, 1.5, "12345", "UK", START),
        ("1", "A", "", 2, START, 1.5, "12345", "UK", START), ("2", "A", None, None, None, nan, "x.0", None, START),
        ("2", "A", None, None, None, nan, "x.0", None, START)], ORDER_LINES_SCHEMA)
    landed = spark.createDataFrame([
        ("f", 2, "1", "A", "NA", "2", "1/1/2023 0:00", "1.5", "12345.0", "UK"), ("f", 3, "9", "A", "", "1", "2023-01-01 00:00:00", "2", "nan", "UK"),
        ("f", 4, "1", "A", "NA", "two", "1/1/2023 0:00", "1.5", "1", "UK"), ("f", 5, "1", "A", "NA", "2", "2/30/2023 0:00", "1.5", "1", "UK"),
        ("f", 6, "1", "A", "NA", "2", "1/1/2023 0:00", None, "1", "UK")], LANDED_LINES_SCHEMA)
    uploads, rejected = order_sources.type_uploads(landed)
    got = {(r.invoice_no, r.description, r.customer_id): (r.loaded_at, r.deliveries) for r in order_sources.merge_order_sources(lines, uploads).collect()}
    assert got == {("1", None, "12345"): (START, 3), ("1", "", "12345"): (START, 1), ("2", None, "x.0"): (START, 2), ("9", None, None): (None, 1)}
    assert {(r.line_no, r.quantity, r.reason) for r in rejected.collect()} == {(4, "two", "bad_quantity"), (5, "2", "bad_date"), (6, "2", "bad_price")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_deliveries_add_up(spark, data_root, folder):
    lines, landed = read_order_lines(spark, f"{data_root}/{folder}"), read_landed_lines(spark, f"{data_root}/{folder}")
    merged = jobs.merge_order_sources(spark, f"{data_root}/{folder}")
    rejected = order_sources.type_uploads(landed)[1].count()
    assert merged.agg({"deliveries": "sum"}).first()[0] == lines.count() + landed.count() - rejected
    assert merged.select(*order_sources.LINE).distinct().count() == merged.count()


def test_large_merges_use_more_tasks(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"]
    before = [spark.conf.get(k) for k in keys]
    with small_tasks(spark, 50_000_000):
        assert [spark.conf.get(k) for k in keys] == ["100", "16000000"]
    assert [spark.conf.get(k) for k in keys] == before
