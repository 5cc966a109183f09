"""Data-quality audits of raw and clean order lines.

Each audit is a grouped aggregate. Where a group collects values (countries of
a customer, descriptions of a code), rows are first reduced to distinct pairs,
so the collected list holds distinct values only and a hot key is combined
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import MICROS_PER_DAY, ratio, rnd, strip_ws

BUSINESS_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity",
    "invoice_ts", "unit_price", "customer_id", "country",
]


def duplicate_line_audit(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in every business column (null equals null, NaN
    equals NaN) holding two or more rows: copies and distinct load times."""
    return (
        lines.groupBy(*BUSINESS_COLUMNS)
        .agg(
            F.count(F.lit(1)).cast("long").alias("copies"),
            F.count_distinct("loaded_at").cast("long").alias("loads"),
        )
        .filter(F.col("copies") >= 2)
    )


def invoice_consistency_audit(lines: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on customer, invoice time or country."""
    return (
        lines.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.count_distinct(strip_ws("customer_id")).cast("long").alias("customers"),
            F.count_distinct("invoice_ts").cast("long").alias("times"),
            F.count_distinct("country").cast("long").alias("countries"),
        )
        .filter((F.col("customers") > 1) | (F.col("times") > 1) | (F.col("countries") > 1))
    )


def customer_country_conflicts(clean: DataFrame) -> DataFrame:
    """Customers whose clean lines carry two or more country values."""
    pairs = (
        clean.filter(F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        pairs.groupBy("customer_id")
        .agg(
            F.array_sort(F.collect_list("country")).alias("countries"),
            F.sum("_lines").cast("long").alias("lines"),
        )
        .filter(F.size("countries") >= 2)
    )


def product_description_variants(lines: DataFrame) -> DataFrame:
    """Stock codes appearing under two or more exact descriptions."""
    pairs = (
        lines.filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        pairs.groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).cast("long").alias("variants"),
            F.array_sort(F.collect_list("description")).alias("descriptions"),
            F.sum("_lines").cast("long").alias("lines"),
        )
        .filter(F.col("variants") >= 2)
    )


def late_line_audit(lines: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per invoice month: lines, lines loaded more than a day after the sale,
    their share (1 dp) and the longest delay in whole days (floored)."""
    ts = F.col("invoice_ts")
    delay = F.timestamp_diff("MICROSECOND", ts, F.col("loaded_at"))
    per = (
        lines.filter(ts.isNotNull())
        .select(F.substring(ts.cast("string"), 1, 7).alias("year_month"), delay.alias("_delay"))
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.count_if(F.col("_delay") > F.lit(late_after_hours * 3_600_000_000)).cast("long").alias("late_lines"),
            F.max("_delay").alias("_max_delay"),
        )
    )
    max_days = (F.col("_max_delay") - F.pmod(F.col("_max_delay"), F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return per.select(
        "year_month",
        "lines",
        "late_lines",
        rnd(ratio(F.col("late_lines") * 100, F.col("lines")), 1).alias("late_pct"),
        max_days.cast("long").alias("max_delay_days"),
    )
