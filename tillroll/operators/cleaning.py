"""Cleaning of raw order lines: five ordered removal rules, type normalization
and derived fields, with an audit of what each rule removed.

Rules, in order (a line is charged to the first it fails):

1. ``missing_customer`` – customer_id is null (blank text passes);
2. ``cancelled``        – invoice_no starts with upper-case ``C``;
3. ``quantity``         – quantity null or <= 0;
4. ``price``            – unit_price null, NaN or <= 0;
5. ``price_outlier``    – unit_price outside the 1st..99th percentile of the
   lines passing rules 1-4, both ends kept.

Rules 1-4 are row-level and written as plain conjunctions so the Parquet scan
receives them as pushed filters. Rule 5 needs an aggregate over all lines and
is applied through a one-row broadcast of the two bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import money_sum, ratio, rnd, strip_ws
from tillroll.functions.ordering import one_row

RULES = [
    (1, "missing_customer"),
    (2, "cancelled"),
    (3, "quantity"),
    (4, "price"),
    (5, "price_outlier"),
]

WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

CLEAN_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price",
    "customer_id", "country", "loaded_at", "amount", "year_month", "day_of_week", "hour",
]


def _not_cancelled() -> Column:
    return ~F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))


def passes_row_rules() -> Column:
    """True for lines passing rules 1-4 (the row-level rules)."""
    return (
        F.col("customer_id").isNotNull()
        & _not_cancelled()
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & ~F.isnan(F.col("unit_price"))
    )


def first_failed_rule() -> Column:
    """Step number (1-4) of the first row-level rule a line fails, else null."""
    return (
        F.when(F.col("customer_id").isNull(), F.lit(1))
        .when(~_not_cancelled(), F.lit(2))
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit(3))
        .when(
            F.col("unit_price").isNull() | F.isnan(F.col("unit_price")) | (F.col("unit_price") <= 0),
            F.lit(4),
        )
    )


def rule_name(step: Column) -> Column:
    expr = F.lit(None).cast("string")
    for num, name in reversed(RULES):
        expr = F.when(step == num, F.lit(name)).otherwise(expr)
    return expr


def price_outlier_bounds(lines: DataFrame, low_p: float = 0.01, high_p: float = 0.99) -> DataFrame:
    """One row: rows_in, low, high – exact interpolated percentiles of unit_price
    over the lines passing rules 1-4, repeats counted.

    Prices are first reduced to a (price, lines) histogram with a map-side
    combine. Catalogue prices take few different values, so one aggregate over it is enough.
    """
    hist = (
        lines.filter(passes_row_rules())
        .groupBy("unit_price")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    cuts = F.percentile(F.col("unit_price").cast("double"), F.array(F.lit(low_p), F.lit(high_p)), F.col("lines"))
    return one_row(
        hist.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("rows_in"), cuts.alias("cuts"))
        .select("rows_in", F.get("cuts", F.lit(0)).alias("low"), F.get("cuts", F.lit(1)).alias("high"))
    )


def drop_missing_customers(df: DataFrame) -> DataFrame:
    """Rule 1: keep lines with a customer (blank text counts as a customer)."""
    return df.filter(F.col("customer_id").isNotNull())


def drop_cancellations(df: DataFrame) -> DataFrame:
    """Rule 2: drop invoices starting with upper-case C (lower-case c and null stay)."""
    return df.filter(_not_cancelled())


def keep_positive_quantity(df: DataFrame) -> DataFrame:
    """Rule 3: keep quantity > 0; nulls go."""
    return df.filter(F.col("quantity") > 0)


def keep_positive_price(df: DataFrame) -> DataFrame:
    """Rule 4: keep unit_price > 0; nulls and NaN go."""
    return df.filter((F.col("unit_price") > 0) & ~F.isnan(F.col("unit_price")))


def trim_price_outliers(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rule 5: keep prices within [low, high] of a one-row bounds table, both ends kept."""
    kept = df.crossJoin(F.broadcast(bounds.select("low", "high")))
    kept = kept.filter((F.col("unit_price") >= F.col("low")) & (F.col("unit_price") <= F.col("high")))
    return kept.drop("low", "high")


def normalize_types(df: DataFrame) -> DataFrame:
    """customer_id loses surrounding white space; a null invoice_no becomes empty text."""
    return df.withColumn("invoice_no", F.coalesce(F.col("invoice_no"), F.lit(""))).withColumn(
        "customer_id", strip_ws("customer_id")
    )


def add_line_amount(df: DataFrame) -> DataFrame:
    """amount = quantity x unit_price, unrounded."""
    return df.withColumn("amount", F.col("quantity") * F.col("unit_price"))


def add_calendar_features(df: DataFrame) -> DataFrame:
    """year_month (yyyy-MM), full English weekday name and hour of invoice_ts,
    without any time-zone conversion; null where invoice_ts is null."""
    ts = F.col("invoice_ts")
    return (
        df.withColumn("year_month", F.substring(ts.cast("string"), 1, 7))
        .withColumn("day_of_week",
                    F.when(ts.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek(ts))))
        .withColumn("hour", F.hour(ts))
    )


def normalize_clean(df: DataFrame) -> DataFrame:
    """Type normalization and derived fields of surviving lines, in the clean column order.

    Uploaded lines have no ``loaded_at``. Columns this library does not know follow at the end.
    """
    derived = df.transform(normalize_types).transform(add_line_amount).transform(add_calendar_features)
    known = [c for c in CLEAN_COLUMNS if c in derived.columns]
    return derived.select(*known, *[F.col(f"`{c}`") for c in derived.columns if c not in CLEAN_COLUMNS])


def clean_transactions(lines: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Lines passing all five rules, normalized, with amount and calendar fields.

    The four row-level rules are separate filters that Catalyst merges into
    one predicate pushed to the scan.
    """
    if bounds is None:
        bounds = price_outlier_bounds(lines)
    kept = (
        lines.transform(drop_missing_customers)
        .transform(drop_cancellations)
        .transform(keep_positive_quantity)
        .transform(keep_positive_price)
        .transform(lambda df: trim_price_outliers(df, bounds))
    )
    return normalize_clean(kept)


def tag_removals(lines: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Every input line with ``step``: the first rule it fails, null if kept."""
    if bounds is None:
        bounds = price_outlier_bounds(lines)
    tagged = lines.crossJoin(F.broadcast(bounds.select("low", "high")))
    outlier = ~((F.col("unit_price") >= F.col("low")) & (F.col("unit_price") <= F.col("high")))
    step = F.coalesce(first_failed_rule(), F.when(F.coalesce(outlier, F.lit(True)), F.lit(5)))
    return tagged.withColumn("step", step).drop("low", "high")


def cleaning_audit(lines: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Lines removed per rule: (step, rule, removed), all five rules present."""
    tagged = tag_removals(lines, bounds)
    counts = tagged.agg(
        *[F.count_if(F.col("step") == num).alias(f"r{num}") for num, _ in RULES]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(num).cast("int").alias("step"),
                        F.lit(name).alias("rule"),
                        F.col(f"r{num}").cast("long").alias("removed"),
                    )
                    for num, name in RULES
                ]
            )
        )
    )


def cleaning_summary(lines: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """One row: counts before and after cleaning, removal %, distinct customers
    and products, revenue and the clean date range, from a single aggregate."""
    tagged = tag_removals(lines, bounds)
    kept = F.col("step").isNull()
    cust = strip_ws("customer_id")
    agg = tagged.agg(
        F.count(F.lit(1)).alias("original_count"),
        F.count_if(kept).alias("clean_count"),
        F.count_distinct(F.when(kept, cust)).alias("unique_customers"),
        F.count_distinct(F.when(kept, F.col("stock_code"))).alias("unique_products"),
        money_sum(F.when(kept, F.col("quantity") * F.col("unit_price"))).alias("total_revenue"),
        F.min(F.when(kept, F.col("invoice_ts"))).alias("_first"),
        F.max(F.when(kept, F.col("invoice_ts"))).alias("_last"),
    )
    removed = F.col("original_count") - F.col("clean_count")
    return agg.select(
        F.col("original_count").cast("long").alias("original_count"),
        F.col("clean_count").cast("long").alias("clean_count"),
        removed.cast("long").alias("removed_count"),
        rnd(ratio(removed * 100, F.col("original_count")), 1).alias("removal_pct"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
        F.col("unique_products").cast("long").alias("unique_products"),
        F.col("total_revenue"),
        F.to_date("_first").alias("first_date"),
        F.to_date("_last").alias("last_date"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: position, name, SQL type, rows, non-null and null counts.

    One aggregate of ``count(col)`` per column; NaN and empty text are values.
    """
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").cast("long").alias("rows"),
            F.col(f"_nn{i}").cast("long").alias("non_null"),
            (F.col("_rows") - F.col(f"_nn{i}")).cast("long").alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(F.inline(F.array(*rows)))
