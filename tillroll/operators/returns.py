"""Cancelled lines traced to the sales they reverse, and sales net of what was returned."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import money_sum, strip_ws
from tillroll.session import ship_library

MATCHED = ("invoice_no string, stock_code string, customer_id string, invoice_ts timestamp_ntz, quantity long, "
           "sale_invoice_no string, sale_ts timestamp_ntz")


class LatestSales:
    """Sales in time order of which a later one hides all earlier ones that are not larger.

    What stays falls in quantity from old to new, so the latest sale of at least some quantity is found by bisection,
    and memory is bounded by the number of different quantities.
    """

    def __init__(self) -> None:
        self.owed: list[int] = []
        self.sales: list[tuple] = []

    def add(self, quantity: int, sale: tuple) -> None:
        while self.owed and -self.owed[-1] <= quantity:
            self.owed.pop()
            self.sales.pop()
        self.owed.append(-quantity)
        self.sales.append(sale)

    def latest(self, units: int) -> tuple:
        upto = bisect_left(self.owed, -units + 1)
        return self.sales[upto - 1] if upto else (None, None)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk over sales and cancellations of each customer and product in time order."""
    of, sales = None, LatestSales()
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if (row["customer_id"], row["stock_code"]) != of:
                of, sales = (row["customer_id"], row["stock_code"]), LatestSales()
            if row["is_sale"]:
                sales.add(row["quantity"], (row["invoice_no"], row["invoice_ts"]))
            else:
                sale_no, sale_ts = sales.latest(-row["quantity"])
                found.append({k: row[k] for k in ("invoice_no", "stock_code", "customer_id", "invoice_ts", "quantity")}
                             | {"sale_invoice_no": sale_no, "sale_ts": sale_ts})
        yield pa.RecordBatch.from_pylist(found, SCHEMA)


SCHEMA = pa.schema([
    ("invoice_no", pa.string()), ("stock_code", pa.string()), ("customer_id", pa.string()), ("invoice_ts", pa.timestamp("us")),
    ("quantity", pa.int64()), ("sale_invoice_no", pa.string()), ("sale_ts", pa.timestamp("us"))])


def cancelled_lines(lines: DataFrame) -> DataFrame:
    """Cancelled lines that name a customer, a product and a time, customers without white space around them."""
    return lines.where(
        F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull()
        & F.col("invoice_no").startswith("C") & (F.col("quantity") < 0)).withColumn("customer_id", strip_ws("customer_id"))


def match_cancellations(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per cancelled line of ``lines``, with the latest earlier sale in ``clean`` that covers its units.

    A sale fits if customer and product are equal, it is strictly earlier and its quantity is at least
    what was cancelled; of sales at one time the highest invoice number wins. Only products that
    a customer did cancel are shuffled, dealt by customer and product, and read once in time order, so neither a
    heavy customer nor a popular product is ever held in memory.
    """
    ship_library(lines.sparkSession)
    columns = ["customer_id", "stock_code", "invoice_ts", "is_sale", "invoice_no", "quantity"]
    returns = cancelled_lines(lines).withColumn("is_sale", F.lit(False)).select(*columns)
    keys = returns.select("customer_id", "stock_code").distinct()
    sales = clean.where("invoice_ts is not null").join(keys, ["customer_id", "stock_code"], "left_semi").withColumn(
        "is_sale", F.lit(True)).select(*columns)
    # At one time cancellations come first: a sale must be earlier.
    in_order = returns.unionByName(sales).repartition("customer_id", "stock_code").sortWithinPartitions(
        "customer_id", "stock_code", "invoice_ts", "is_sale", "invoice_no", "quantity")
    return in_order.mapInArrow(_merge, MATCHED)


def net_of_returns(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """The sales of ``clean`` with the units that later cancellations in ``lines`` take from them.

    A cancellation takes units from the customer's latest earlier sales of the product first, as from a stack,
    and each sold unit is taken once; what no sale has left is dropped. The height of the stack is a running
    total that never falls below zero. Of a sale those units remain that the height never falls below later on,
    so three running aggregates per customer and product settle everything. Sales without product or time stay whole.
    """
    sales = clean.select("customer_id", "stock_code", "invoice_ts", F.lit(True).alias("is_sale"), "invoice_no", "unit_price", "quantity")
    returned = cancelled_lines(lines).select(
        "customer_id", "stock_code", "invoice_ts", F.lit(False).alias("is_sale"), "invoice_no", "unit_price", "quantity")
    of = Window.partitionBy("customer_id", "stock_code", F.col("invoice_ts").isNull())
    # At one time cancellations come first: a sale must be earlier.
    in_order = of.orderBy("invoice_ts", "is_sale", "invoice_no", "unit_price", "quantity").rowsBetween(Window.unboundedPreceding, 0)
    numbered = returned.unionByName(sales).select(
        "*", F.row_number().over(in_order).alias("at"), F.sum("quantity").over(in_order).alias("total"))
    by_number = of.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    height = F.col("total") - F.least(F.lit(0), F.min("total").over(by_number))
    lowest_later = F.min("height").over(of.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0))
    left = F.greatest(F.lit(0), F.col("quantity") - (F.col("height") - F.col("lowest")))
    return numbered.withColumn("height", height).withColumn("lowest", lowest_later).where("is_sale").withColumn("net_quantity", left).select(
        "invoice_no", "stock_code", "customer_id", "invoice_ts", "unit_price", "quantity",
        (F.col("quantity") - F.col("net_quantity")).alias("returned_units"), "net_quantity",
        (F.col("net_quantity") * F.col("unit_price")).alias("net_amount"))


def net_spend(net: DataFrame) -> DataFrame:
    """Per customer: spend and units before and after returns."""
    return net.groupBy("customer_id").agg(
        money_sum(F.col("quantity") * F.col("unit_price")).alias("spend"), money_sum("net_amount").alias("net_spend"),
        F.sum("quantity").alias("units"), F.sum("net_quantity").alias("net_units"))
