"""Sales reports over clean lines: by month, country, product, weekday and hour.

Each report is one grouped aggregate; Spark combines partial sums and the
distinct-count pairs map-side, so a hot customer or country is reduced before
the shuffle. Shares of a total use a window over the small report itself
(one row per month, country or top-n product), never over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import money_sum, ratio, rnd


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Per month present: revenue, distinct orders and customers, revenue per customer."""
    return (
        clean.filter(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(
            money_sum("amount").alias("revenue"),
            F.count_distinct("invoice_no").cast("long").alias("orders"),
            F.count_distinct("customer_id").cast("long").alias("customers"),
        )
        .withColumn("revenue_per_customer", rnd(ratio(F.col("revenue"), F.col("customers")), 2))
        .orderBy("year_month")
    )


def country_sales(clean: DataFrame) -> DataFrame:
    """Per non-null country: revenue, customers, orders, revenue per customer and
    share of the revenue of all countries returned; largest first."""
    per = (
        clean.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            money_sum("amount").alias("revenue"),
            F.count_distinct("customer_id").cast("long").alias("customers"),
            F.count_distinct("invoice_no").cast("long").alias("orders"),
        )
    )
    everything = Window.partitionBy()
    return per.select(
        "country",
        "revenue",
        "customers",
        "orders",
        rnd(ratio(F.col("revenue"), F.col("customers")), 2).alias("revenue_per_customer"),
        rnd(ratio(F.col("revenue") * 100, F.sum("revenue").over(everything)), 2).alias("revenue_pct"),
    ).orderBy(F.desc("revenue"), F.asc("country"))


def top_countries(country: DataFrame, n: int = 10) -> DataFrame:
    """The n countries with most revenue and their share within those n."""
    top = country.orderBy(F.desc("revenue"), F.asc("country")).limit(n)
    ordered = Window.orderBy(F.desc("revenue"), F.asc("country"))
    everything = Window.partitionBy()
    return top.select(
        F.row_number().over(ordered).cast("int").alias("rank"),
        "country",
        "revenue",
        "customers",
        rnd(ratio(F.col("revenue") * 100, F.sum("revenue").over(everything)), 1).alias("share_pct"),
    ).orderBy("rank")


def product_sales(clean: DataFrame) -> DataFrame:
    """Per (stock_code, description) pair, both non-null: revenue, units, orders."""
    return (
        clean.filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            money_sum("amount").alias("revenue"),
            F.sum("quantity").cast("long").alias("units"),
            F.count_distinct("invoice_no").cast("long").alias("orders"),
        )
    )


def top_products(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n products with most revenue; ties by stock_code, then description."""
    order = [F.desc("revenue"), F.asc("stock_code"), F.asc("description")]
    top = product_sales(clean).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "stock_code",
        "description",
        "revenue",
        "units",
        "orders",
    ).orderBy("rank")


def peak_months(monthly: DataFrame) -> DataFrame:
    """Every month tied for the most active customers."""
    everything = Window.partitionBy()
    return (
        monthly.withColumn("_max", F.max("customers").over(everything))
        .filter(F.col("customers") == F.col("_max"))
        .select("year_month", "customers", "revenue")
        .orderBy("year_month")
    )


def weekday_hour_sales(clean: DataFrame) -> DataFrame:
    """Per (weekday, hour) present: lines, distinct orders and revenue."""
    return (
        clean.filter(F.col("invoice_ts").isNotNull())
        .groupBy("day_of_week", "hour")
        .agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.count_distinct("invoice_no").cast("long").alias("orders"),
            money_sum("amount").alias("revenue"),
        )
    )
