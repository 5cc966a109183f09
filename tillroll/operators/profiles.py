"""What is known of each customer, from purchases and site visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.carts import abandoned_carts


def favourite_products(clean: DataFrame) -> DataFrame:
    """Per customer the product on most orders; then most units, then the lowest code decide."""
    bought = clean.where("stock_code is not null").groupBy("customer_id", "stock_code").agg(
        F.count_distinct("invoice_no").alias("orders"), F.sum("quantity").alias("units"))
    first = F.min(F.struct(-F.col("orders"), -F.col("units"), "stock_code"))
    return bought.groupBy("customer_id").agg(first["stock_code"].alias("top_product"))


def customer_profile(ledger: DataFrame, clean: DataFrame, events: DataFrame) -> DataFrame:
    """One row per customer of the ledger or the clickstream; ids compare exactly.

    Every part is reduced to one row per customer before parts are joined, so an active customer costs no more
    than others there. Repeated deliveries of an event change nothing.
    """
    visits = events.where("customer_id is not null").groupBy("customer_id").agg(
        F.count_distinct("session_id").alias("visits"), F.max("event_ts").alias("last_visit_ts"))
    left = abandoned_carts(events).where("customer_id is not null").groupBy("customer_id").agg(F.count("*").alias("abandoned_items"))
    known = ledger.where("customer_id is not null").join(visits, "customer_id", "full")
    return known.join(favourite_products(clean), "customer_id", "left").join(left, "customer_id", "left").select(
        "customer_id", "first_purchase_ts", "last_purchase_ts", "invoice_count", "total_spend", F.col("last_segment").alias("segment"),
        "top_product", F.coalesce("visits", F.lit(0)).alias("visits"), "last_visit_ts",
        F.coalesce("abandoned_items", F.lit(0)).alias("abandoned_items"))
