"""Order lines from several deliveries brought together, each line once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import strip_ws
from tillroll.sources.landed import type_order_text

LINE = ["invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country"]


def customer_number(col: str) -> Column:
    """Customer ids without white space around them and without the '.0' that spreadsheets add to numbers."""
    return F.regexp_replace(strip_ws(col), r"^([0-9]+)\.0$", "$1")


def type_uploads(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Uploaded text rows as typed lines, and those without a valid quantity, time or price as they came, with the reason."""
    typed = type_order_text(landed.select("*", F.struct("*").alias("row")), keep=("row",))
    reason = (F.when(F.col("quantity").isNull(), "bad_quantity").when(F.col("invoice_ts").isNull(), "bad_date")
              .when(F.col("unit_price").isNull(), "bad_price"))
    checked = typed.withColumn("reason", reason)
    return checked.where("reason is null").select(*LINE), checked.where("reason is not null").select("row.*", "reason")


def merge_order_sources(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Each distinct line of both tables once, with its earliest loading time and how many rows delivered it.

    Lines are equal if all eight values are, null equal to null. Repeats are combined before the shuffle, so a
    line delivered very often costs one row per task.
    """
    both = lines.select(*LINE, "loaded_at").unionByName(uploads.select(*LINE), allowMissingColumns=True)
    return both.withColumn("customer_id", customer_number("customer_id")).groupBy(*LINE).agg(
        F.min("loaded_at").alias("loaded_at"), F.count("*").alias("deliveries"))
