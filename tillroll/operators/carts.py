"""Products left in the cart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def abandoned_carts(events: DataFrame) -> DataFrame:
    """One row per session and product put into the cart and then neither paid for nor removed.

    A product is abandoned if no payment of the session and no removal of the product follows its
    last cart event. Only the latest time of each kind of event matters, so items and sessions are
    reduced by aggregates before they meet, and repeated deliveries change nothing. The customer is known if
    the session's events name just one.
    """
    def latest(kind: str):
        return F.max(F.when(F.col("event_type") == kind, F.col("event_ts")))

    items = events.where(F.col("event_type").isin("cart", "remove_cart") & F.col("stock_code").isNotNull()).groupBy(
        "session_id", "stock_code").agg(latest("cart").alias("carted_at"), latest("remove_cart").alias("removed_at"))
    sessions = events.groupBy("session_id").agg(
        latest("pay").alias("paid_at"), latest("checkout").alias("checkout_at"), F.min("customer_id").alias("low"), F.max("customer_id").alias("high"))
    left = items.where("carted_at is not null and (removed_at is null or removed_at <= carted_at)").join(sessions, "session_id")
    return left.where("paid_at is null or paid_at <= carted_at").select(
        "session_id", "stock_code", "carted_at", F.when(F.col("low") == F.col("high"), F.col("low")).alias("customer_id"),
        F.coalesce(F.col("checkout_at") > F.col("carted_at"), F.lit(False)).alias("reached_checkout"))
