"""Customer segments as of every month's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY_TYPE, money_sum, whole_days_between
from tillroll.functions.ordering import one_row
from tillroll.operators.rfm import RFM_COLUMNS, apply_scores, score_cuts
from tillroll.session import checkpointed


def metrics_by_month(clean: DataFrame) -> DataFrame:
    """Recency, frequency and monetary of each customer at the end of each month since its first purchase.

    Lines are reduced to one row per customer and month with purchases. Running totals over these few rows give the
    state, which holds until the customer's next month with purchases. An invoice counts in its earliest month.
    """
    month = F.trunc("invoice_ts", "month")
    invoices = clean.where("invoice_ts is not null").groupBy("customer_id", "invoice_no", month.alias("month")).agg(
        F.max("invoice_ts").alias("last_ts"), money_sum("amount").alias("spent"))
    first_month = F.min("month").over(Window.partitionBy("customer_id", "invoice_no"))
    bought = checkpointed(invoices.withColumn("is_new", F.col("month") == first_month).groupBy("customer_id", "month").agg(
        F.max("last_ts").alias("last_ts"), money_sum("spent").alias("spent"), F.count_if("is_new").alias("invoices")))
    latest = one_row(bought.agg(F.max("month").alias("latest")))
    order = Window.partitionBy("customer_id").orderBy("month")
    following = F.add_months(F.lead("month").over(order), -1)
    states = bought.crossJoin(F.broadcast(latest)).select(
        "customer_id", "last_ts", F.sum("invoices").over(order).alias("frequency"),
        F.round(F.sum(F.col("spent").try_cast(MONEY_TYPE)).over(order), 6).cast("double").alias("monetary"),
        F.sequence("month", F.coalesce(following, "latest"), F.expr("INTERVAL 1 MONTH")).alias("months"))
    snapshot = F.add_months("month", 1).cast("timestamp_ntz")
    return states.withColumn("month", F.explode("months")).select(
        F.substring(F.col("month").cast("string"), 1, 7).alias("year_month"), "customer_id",
        whole_days_between(F.col("last_ts"), snapshot).cast("int").alias("recency"), "frequency", "monetary")


def segment_history(clean: DataFrame) -> DataFrame:
    """Scores and segment of each customer at each month's end, ranked among that month's customers, and its segment a month before."""
    metrics = checkpointed(metrics_by_month(clean))
    cuts = F.broadcast(checkpointed(score_cuts(metrics, ["year_month"])))
    scored = apply_scores(metrics, cuts, ["year_month"])
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("year_month"))
    return scored.select("year_month", *RFM_COLUMNS, before.alias("previous_segment"))
