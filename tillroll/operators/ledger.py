"""The customer ledger: customer state carried across periods, merged with a
period's clean order lines.

The merge reads one ledger version and writes the next as a new table, so a
rerun from the same version rewrites the same result and never counts a
period twice. Both sides are one row per customer, so the full outer join
carries no skew even when one customer holds many lines: lines are reduced
per customer before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import money_sum

LEDGER_COLUMNS = ["customer_id", "first_purchase_ts", "last_purchase_ts", "invoice_count", "total_spend",
                  "last_segment", "updated_at"]


def period_activity(clean: DataFrame) -> DataFrame:
    """Per customer of the clean lines: first and last invoice time, distinct
    invoices, spend and latest load time."""
    return clean.groupBy("customer_id").agg(
        F.min("invoice_ts").alias("p_first"),
        F.max("invoice_ts").alias("p_last"),
        F.count_distinct("invoice_no").alias("p_invoices"),
        money_sum("amount").alias("p_spend"),
        F.max("loaded_at").alias("p_loaded"),
    )


def upsert_ledger(ledger: DataFrame, clean: DataFrame, segments: DataFrame) -> DataFrame:
    """The next ledger version.

    Customers without clean lines keep their row. Others get the earliest and
    latest of the ledger and period purchase times, invoice_count and
    total_spend increased by the period (a null spend stays null, a new
    customer starts from 0), the period's segment (else the ledger's) and the
    latest load time of their lines.
    """
    act = period_activity(clean)
    seg = segments.select("customer_id", F.col("segment").alias("p_segment"))
    led = ledger.select(*LEDGER_COLUMNS).withColumn("_in_ledger", F.lit(True))
    merged = led.join(act, "customer_id", "full").join(seg, "customer_id", "left")
    active = F.col("p_invoices").isNotNull()
    spend = F.when(F.col("_in_ledger").isNull(), F.lit(0.0)).otherwise(F.col("total_spend")) + F.col("p_spend")
    return merged.select(
        "customer_id",
        F.when(active, F.least("first_purchase_ts", "p_first")).otherwise(F.col("first_purchase_ts"))
        .alias("first_purchase_ts"),
        F.when(active, F.greatest("last_purchase_ts", "p_last")).otherwise(F.col("last_purchase_ts"))
        .alias("last_purchase_ts"),
        F.when(active, F.coalesce(F.col("invoice_count"), F.lit(0)) + F.col("p_invoices"))
        .otherwise(F.col("invoice_count"))
        .cast("long")
        .alias("invoice_count"),
        F.when(active, spend.cast("double")).otherwise(F.col("total_spend")).alias("total_spend"),
        F.when(active, F.coalesce(F.col("p_segment"), F.col("last_segment"))).otherwise(F.col("last_segment"))
        .alias("last_segment"),
        F.when(active, F.col("p_loaded")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
