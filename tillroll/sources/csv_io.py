"""CSV in and out: uploaded Latin-1 order files, and report folders.

Uploads are cut into records as text (no inference), matched by header name and typed with the
same rules as landed rows. Each output row keeps its file name and the number of its record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import strip_ws
from tillroll.session import checkpointed, ship_library
from tillroll.sources.csv_records import csv_records
from tillroll.sources.landed import TEXT_FIELDS, type_order_text

# Header names of an uploaded order file, in file order, and our column for each.
UPLOAD_HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
                 "CustomerID", "Country"]

# Null is written as \\N, apart from empty text, and white space stays, so reports read back exactly.
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

LATIN1 = "ISO-8859-1"


# Columns that reading or cleaning adds; an upload's own column of such a name gets the ending _given.
OWN_NAMES = {"file_name", "line_no", "invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id",
             "country", "loaded_at", "amount", "year_month", "day_of_week", "hour"}


def read_order_csv(spark: SparkSession, path: str, partitioned_by_file: bool = False,
                   encoding: str = LATIN1) -> DataFrame:
    """Typed order lines from uploaded CSV files under ``path``.

    Columns are matched by the names in each file's own header, surrounding white space aside, so
    they may stand in any order; a missing one is an error that names the file. Columns of other
    names follow as text, null in files without them. ``line_no`` is the number of the record in its file, the header
    being 1; a line break inside a quoted field starts no new record, and neither does an empty line.
    ``file_name`` is the file's own name, or with ``partitioned_by_file`` the value of the
    ``file_name=<upload>`` folder holding it. Bytes are decoded with ``encoding``. Large files are read in splits.
    """
    ship_library(spark)
    reader = spark.read.option("lineSep", "\n")
    if partitioned_by_file:
        reader = reader.schema("value string, file_name string")
    name = F.col("file_name") if partitioned_by_file else F.col("_metadata.file_name")
    records, headers = csv_records(reader.text(path).select(
        name.alias("file_name"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.decode(F.col("value").cast("binary"), encoding).alias("line")))
    headers = checkpointed(headers)
    most = headers.agg(F.max(F.regexp_count("header", F.lit(","))).alias("n")).first()["n"] or 0
    fields = ", ".join(f"_{i} string" for i in range(most + 1))

    def split_fields(record: Column) -> Column:
        parsed = F.from_csv(record, F.lit(fields), {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"})
        return F.array(*[parsed[f"_{i}"] for i in range(most + 1)])

    named = checkpointed(headers.select("path", F.transform(split_fields(F.col("header")), strip_ws).alias("names")))
    found = {r.name for r in named.select(F.explode("names").alias("name")).where("name <> ''").distinct().collect()}
    others = sorted(found - set(UPLOAD_HEADER))
    values = records.where("number > 1").join(named, "path").withColumn("values", split_fields(F.col("record")))

    def value(header: str, needed: bool) -> Column:
        place = F.coalesce(F.array_position("names", header), F.lit(0)).cast("int")
        missing = F.raise_error(F.concat(F.lit(f"no column {header} in "), F.col("path"))).cast("string")
        return F.when(place > 0, F.get("values", place - 1)).otherwise(missing if needed else F.lit(None))

    carried = {f"{o}_given" if o in OWN_NAMES else o: o for o in others}
    parsed = values.select(
        "file_name", F.col("number").alias("line_no"), *[value(h, True).alias(c) for h, c in zip(UPLOAD_HEADER, TEXT_FIELDS, strict=True)],
        F.struct(F.lit(0).alias("_"), *[value(o, False).alias(c) for c, o in carried.items()]).alias("_others"))
    typed = type_order_text(parsed, keep=("file_name", "line_no", "_others")).drop("_quantity_text", "_date_text", "_price_text")
    return typed.select("*", *[F.col(f"_others.`{c}`").alias(c) for c in carried]).drop("_others")


def write_csv_report(df: DataFrame, path: str, replace: bool = False, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header; quotes inside fields are doubled.

    ``single_file`` coalesces to one task, for small reports only. Existing
    output is replaced only when ``replace`` is set.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite" if replace else "errorifexists")
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
