"""Every version of the customer ledger, as monthly merges write it.

A merge takes the order lines loaded in a month and gives each customer with clean lines among them a
new version. Versions are only ever added; the end of a version's validity follows from the next one when
the history is read. Months already merged are left out, so a rerun adds nothing.

Several months merge at once: cleaning bounds, snapshots and scores are grouped by month, and what a
customer had at each month is a running total over its own few versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import money_sum, whole_days_between
from tillroll.operators.cleaning import normalize_clean, passes_row_rules
from tillroll.operators.rfm import apply_scores, customer_aggregates, score_cuts
from tillroll.session import checkpointed

MONTH = "merged_month"
BEFORE = "carried over"
STATE = ["first_purchase_ts", "last_purchase_ts", "invoice_count", "total_spend", "last_segment", "updated_at"]


def clean_by_month(lines: DataFrame) -> DataFrame:
    """Clean lines with the month they were loaded in; price outliers are cut per month."""
    kept = lines.where(passes_row_rules()).withColumn(MONTH, F.substring(F.col("loaded_at").cast("string"), 1, 7))
    prices = kept.groupBy(MONTH, "unit_price").agg(F.count("*").alias("lines"))
    cuts = F.percentile("unit_price", F.array(F.lit(0.01), F.lit(0.99)), F.col("lines"))
    bounds = prices.groupBy(MONTH).agg(cuts.alias("cuts")).select(MONTH, F.get("cuts", F.lit(0)).alias("low"), F.get("cuts", F.lit(1)).alias("high"))
    inside = (F.col("unit_price") >= F.col("low")) & (F.col("unit_price") <= F.col("high"))
    return normalize_clean(kept.join(F.broadcast(checkpointed(bounds)), MONTH).where(inside).drop("low", "high"))


def segments_by_month(clean: DataFrame) -> DataFrame:
    """Segment of each customer among the lines of each month alone."""
    per = checkpointed(customer_aggregates(clean, [MONTH]))
    ends = per.groupBy(MONTH).agg((F.max("last_purchase_ts") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))
    metrics = checkpointed(per.join(F.broadcast(ends), MONTH).withColumn(
        "recency", whole_days_between(F.col("last_purchase_ts"), F.col("snapshot")).cast("int")).drop("snapshot"))
    return apply_scores(metrics, F.broadcast(checkpointed(score_cuts(metrics, [MONTH]))), [MONTH]).select(MONTH, "customer_id", "segment")


def next_versions(newest: DataFrame, lines: DataFrame) -> DataFrame:
    """New versions (customer_id, version, state, merged_month) from ``newest`` ones and the lines of later months."""
    clean = checkpointed(clean_by_month(lines))
    bought = clean.groupBy(MONTH, "customer_id").agg(
        F.min("invoice_ts").alias("p_first"), F.max("invoice_ts").alias("p_last"), F.count_distinct("invoice_no").alias("p_invoices"),
        money_sum("amount").alias("p_spend"), F.max("loaded_at").alias("p_loaded"))
    steps = bought.join(segments_by_month(clean), [MONTH, "customer_id"], "left").join(
        newest.select("customer_id", "version", *STATE), "customer_id", "left")
    order = Window.partitionBy("customer_id").orderBy(MONTH)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    known = F.col("version").isNotNull()
    return steps.select(
        "customer_id",
        (F.coalesce("version", F.lit(0)) + F.row_number().over(order)).cast("long").alias("version"),
        F.least("first_purchase_ts", F.min("p_first").over(so_far)).alias("first_purchase_ts"),
        F.greatest("last_purchase_ts", F.max("p_last").over(so_far)).alias("last_purchase_ts"),
        (F.coalesce("invoice_count", F.lit(0)) + F.sum("p_invoices").over(so_far)).cast("long").alias("invoice_count"),
        (F.when(known, F.col("total_spend")).otherwise(0.0) + F.sum("p_spend").over(so_far)).alias("total_spend"),
        F.coalesce(F.last("segment", ignorenulls=True).over(so_far), "last_segment").alias("last_segment"),
        F.col("p_loaded").alias("updated_at"), MONTH)


def start_history(ledger: DataFrame, path: str) -> None:
    """Write the rows of a customer ledger as everyone's first version, into a new folder."""
    first = ledger.select("customer_id", F.lit(1).cast("long").alias("version"), *STATE, F.lit(BEFORE).alias(MONTH))
    first.write.partitionBy(MONTH).parquet(path)


def _versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path).withColumn(MONTH, F.col(MONTH).cast("string"))


def merge_months(lines: DataFrame, path: str) -> None:
    """Add the versions of all months of ``lines`` (by loaded_at) that the history at ``path`` does not hold yet.

    Months must come in order: one earlier than the latest merged is an error. A month's lines must be complete.
    """
    versions = _versions(lines.sparkSession, path)
    done = [r[0] for r in versions.select(MONTH).distinct().collect()]
    month = F.substring(F.col("loaded_at").cast("string"), 1, 7)
    new = lines.where(~month.isin(done))
    latest = max([m for m in done if m != BEFORE], default=None)
    if latest and not new.where(month < latest).isEmpty():
        raise ValueError(f"months before {latest} cannot be merged any more")
    newest = versions.groupBy("customer_id").agg(F.max_by(F.struct("version", *STATE), "version").alias("s")).select("customer_id", "s.*")
    next_versions(checkpointed(newest), new).write.mode("append").partitionBy(MONTH).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version with the period it covers; the newest of a customer is open."""
    following = F.lead("updated_at").over(Window.partitionBy("customer_id").orderBy("version"))
    return _versions(spark, path).select(
        "customer_id", "version", *STATE[:-1], F.col("updated_at").alias("valid_from"), following.alias("valid_to"))
