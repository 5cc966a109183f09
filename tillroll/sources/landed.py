"""Typing and validation of order lines that arrive as text (uploaded CSV rows).

Text is typed without inference and without time zones: null tokens become
null, integers and plain decimals are matched by pattern before casting, and
dates are taken apart by pattern and rebuilt with ``try_make_timestamp_ntz``,
so an impossible date such as 2/30/2024 becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field values that mean "no value" in uploaded files.
NULL_TOKENS = ["", "NA", "n/a", "NaN", "nan", "NULL"]

TEXT_FIELDS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
               "customer_id", "country"]

INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
US_DATETIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

REASONS = ["bad_quantity", "bad_date", "bad_price", "repeat"]


def null_tokens(col: Column) -> Column:
    return F.when(~col.isin(*NULL_TOKENS), col)


def parse_quantity(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("long"))


def parse_price(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_invoice_time(text: Column) -> Column:
    """M/d/yyyy H:mm or yyyy-MM-dd HH:mm:ss naming a real time, else null."""

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    us = F.try_make_timestamp_ntz(
        part(US_DATETIME, 3), part(US_DATETIME, 1), part(US_DATETIME, 2),
        part(US_DATETIME, 4), part(US_DATETIME, 5), F.lit(0).cast("decimal(16,6)"),
    )
    iso = F.try_make_timestamp_ntz(
        part(ISO_DATETIME, 1), part(ISO_DATETIME, 2), part(ISO_DATETIME, 3),
        part(ISO_DATETIME, 4), part(ISO_DATETIME, 5), part(ISO_DATETIME, 6).cast("decimal(16,6)"),
    )
    return F.when(text.rlike(US_DATETIME), us).when(text.rlike(ISO_DATETIME), iso)


def type_order_text(df: DataFrame, keep: list[str] | tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed order lines from text fields; ``keep`` columns lead unchanged.

    Adds the cleaned text of the three parsed fields as ``_quantity_text``,
    ``_date_text`` and ``_price_text`` for validation.
    """
    cleaned = {c: null_tokens(F.col(c)) for c in TEXT_FIELDS}
    return df.select(
        *keep,
        cleaned["invoice_no"].alias("invoice_no"),
        cleaned["stock_code"].alias("stock_code"),
        cleaned["description"].alias("description"),
        parse_quantity(cleaned["quantity"]).alias("quantity"),
        parse_invoice_time(cleaned["invoice_date"]).alias("invoice_ts"),
        parse_price(cleaned["unit_price"]).alias("unit_price"),
        cleaned["customer_id"].alias("customer_id"),
        cleaned["country"].alias("country"),
        cleaned["quantity"].alias("_quantity_text"),
        cleaned["invoice_date"].alias("_date_text"),
        cleaned["unit_price"].alias("_price_text"),
    )


def number_copies(df: DataFrame) -> DataFrame:
    """Rows of ``df`` with ``copy_no``: 1 for one of each set of identical rows,
    2, 3, ... for the others.

    Identical rows are counted with a grouped aggregate, which combines them
    before the shuffle, and regenerated from the count one by one.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.select(*df.columns, F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("copy_no"))


def validate_landed(landed: DataFrame) -> DataFrame:
    """One row per landed row, typed, with ``reason``: the first rule broken
    (bad_quantity, bad_date, bad_price, repeat) or null when valid."""
    numbered = number_copies(landed)
    typed = type_order_text(numbered, keep=("file_name", "line_no", "copy_no"))
    reason = (
        F.when(F.col("quantity").isNull(), F.lit("bad_quantity"))
        .when(F.col("invoice_ts").isNull(), F.lit("bad_date"))
        .when(F.col("unit_price").isNull(), F.lit("bad_price"))
        .when(F.col("copy_no") > 1, F.lit("repeat"))
    )
    return typed.select(
        "file_name", "line_no", "invoice_no", "stock_code", "description", "quantity", "invoice_ts",
        "unit_price", "customer_id", "country", reason.alias("reason"),
    )


def reason_counts(validated: DataFrame) -> DataFrame:
    """Rows per reason, with ``valid`` for rows that passed."""
    return validated.groupBy(F.coalesce(F.col("reason"), F.lit("valid")).alias("reason")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
