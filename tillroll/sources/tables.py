"""Readers for the Parquet tables the jobs consume.

Each table lives at ``<data_dir>/<name>.parquet``. Readers select the documented
columns by name and cast them to the documented types, so extra columns are
pruned at the scan and a producer's type drift fails loudly or is coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

SITE_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

CUSTOMER_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_purchase_ts", T.TimestampNTZType()),
        T.StructField("last_purchase_ts", T.TimestampNTZType()),
        T.StructField("invoice_count", T.LongType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("last_segment", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "landed_lines": LANDED_LINES_SCHEMA,
    "site_events": SITE_EVENTS_SCHEMA,
    "customer_ledger": CUSTOMER_LEDGER_SCHEMA,
}


# Column names of order-line files as exported by the shop system, and ours.
EXPORT_NAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip white space around column names and rename exported names to ours;
    other columns pass through."""
    names = [c.strip() for c in df.columns]
    return df.toDF(*[EXPORT_NAMES.get(n, n) for n in names])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the schema's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; fails if the path does not exist."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def read_site_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_events")


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines")


def read_customer_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_ledger")
