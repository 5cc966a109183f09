"""Structured Streaming jobs over order lines and the clickstream.

Every job reads a folder of Parquet files as a stream (new files are new
arrivals), keeps its progress in ``checkpoint`` and can be stopped and
restarted at any time. ``trigger`` defaults to ``availableNow`` (process what
has arrived, then stop); pass e.g. ``{"processingTime": "1 minute"}`` to run
continuously.

Outputs:

* appends (clean lines, quarantine, late lines, finalized hours) go to Parquet
  file sinks, whose commit log makes them exactly-once; unique events go to a
  Parquet table with one partition per micro-batch;
* running results (monthly sales, customer metrics, scores, funnel, hourly
  revenue) are upserted per micro-batch into ``KeyedTable`` folders; read
  them with the matching ``read_*`` function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import money_sum, ratio, rnd
from tillroll.operators import cleaning, rfm
from tillroll.operators.funnel import STAGES
from tillroll.session import checkpointed
from tillroll.sources.tables import ORDER_LINES_SCHEMA, SITE_EVENTS_SCHEMA
from tillroll.streaming.sinks import KeyedTable

AVAILABLE_NOW = {"availableNow": True}

# Large result tables are kept in this many parts; a trigger rewrites only the parts it touches.
PARTS = 64


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(
        **(trigger or AVAILABLE_NOW)
    )


def _cached(handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Evaluate a micro-batch once, however often ``handle`` reads it, and release it afterwards."""

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            handle(rows, batch_id)
        finally:
            rows.unpersist()

    return run


def _write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch to its own partition of ``path``, in place of an earlier try."""
    (
        batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def kept_lines(lines: DataFrame) -> DataFrame:
    """Lines passing the row-level cleaning rules, normalized with derived fields.

    The percentile trim needs all data and is not applied to a stream.
    """
    return cleaning.normalize_clean(lines.filter(cleaning.passes_row_rules()))


# Appending streams


def start_clean_lines(spark: SparkSession, source: str, table: str, checkpoint: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every kept line, normalized, to the Parquet table ``table``."""
    lines = read_stream(spark, source, ORDER_LINES_SCHEMA, max_files_per_trigger)
    return _writer(kept_lines(lines), checkpoint, trigger).format("parquet").option("path", table).start()


def start_quarantine(spark: SparkSession, source: str, table: str, checkpoint: str,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every line failing a row-level rule, unchanged, with the rule's name as ``reason``."""
    lines = read_stream(spark, source, ORDER_LINES_SCHEMA, max_files_per_trigger)
    step = cleaning.first_failed_rule()
    bad = lines.withColumn("reason", cleaning.rule_name(step)).filter(step.isNotNull())
    return _writer(bad, checkpoint, trigger).format("parquet").option("path", table).start()


def start_dedupe_events(spark: SparkSession, source: str, table: str, checkpoint: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each event once: its delivery with the earliest ``received_at``.

    The state keeps one row per event id without expiry, so a repeat is recognized however
    late it comes. Every row carries the time of its micro-batch: an event is new while all its
    deliveries share that time. Each micro-batch fills a partition of its own, so a replay
    after a failure writes the same rows again; read them with ``read_unique_events``.
    """
    events = read_stream(spark, source, SITE_EVENTS_SCHEMA, max_files_per_trigger)
    first = events.withColumn("arrived", F.current_timestamp()).groupBy("event_id").agg(
        F.min_by(F.struct(*SITE_EVENTS_SCHEMA.fieldNames()), F.struct("arrived", "received_at")).alias("event"),
        F.min("arrived").alias("first_arrived"), F.max("arrived").alias("last_arrived"),
    )
    new = first.filter("first_arrived = last_arrived").select("event.*")

    def append(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, table)

    return _writer(new, checkpoint, trigger, "update").foreachBatch(append).start()


def read_unique_events(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SITE_EVENTS_SCHEMA).parquet(table).select(*SITE_EVENTS_SCHEMA.fieldNames())


# Running monthly sales

_INVOICE_MONTH = T.StructType([
    T.StructField("year_month", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("invoice_no", T.StringType()), T.StructField("revenue", T.DoubleType()),
])
_MONTH = T.StructType([
    T.StructField("year_month", T.StringType()), T.StructField("revenue", T.DoubleType()),
    T.StructField("orders", T.LongType()), T.StructField("customers", T.LongType()),
])


def start_monthly_sales(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the monthly sales report current.

    The stream's state holds revenue per (month, customer, invoice), so
    distinct counts stay exact. Each trigger upserts the changed invoices and
    recomputes the months they touch.
    """
    lines = kept_lines(read_stream(spark, source, ORDER_LINES_SCHEMA, max_files_per_trigger))
    per_invoice = (
        lines.filter(F.col("year_month").isNotNull())
        .groupBy("year_month", "customer_id", "invoice_no")
        .agg(money_sum("amount").alias("revenue"))
    )
    invoices = KeyedTable(f"{state_dir}/invoices", ["year_month", "customer_id", "invoice_no"], _INVOICE_MONTH,
                          PARTS, ["year_month"])
    months = KeyedTable(f"{state_dir}/months", ["year_month"], _MONTH)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        recomputed = invoices.upsert(batch, batch_id).groupBy("year_month").agg(
            money_sum("revenue").alias("revenue"),
            F.count_distinct("invoice_no").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
        months.upsert(recomputed, batch_id)

    return _writer(per_invoice, checkpoint, trigger, "update").foreachBatch(_cached(upsert)).start()


def read_monthly_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    months = KeyedTable(f"{state_dir}/months", ["year_month"], _MONTH).current(spark)
    return months.withColumn(
        "revenue_per_customer", rnd(ratio(F.col("revenue"), F.col("customers")), 2)
    ).orderBy("year_month")


# Running customer metrics

_INVOICE_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("invoice_no", T.StringType()),
    T.StructField("first_ts", T.TimestampNTZType()), T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("lines", T.LongType()), T.StructField("spend", T.DoubleType()),
])
CUSTOMER_METRICS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_purchase_ts", T.TimestampNTZType()),
    T.StructField("last_purchase_ts", T.TimestampNTZType()),
    T.StructField("invoices", T.LongType()), T.StructField("lines", T.LongType()),
    T.StructField("monetary", T.DoubleType()),
])


def start_customer_metrics(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                           trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain per-customer purchase metrics, upserting changed customers each trigger.

    Stream state is per (customer, invoice); a late line updates its customer
    whenever it arrives.
    """
    lines = kept_lines(read_stream(spark, source, ORDER_LINES_SCHEMA, max_files_per_trigger))
    per_invoice = lines.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("lines"), money_sum("amount").alias("spend"),
    )
    invoices = KeyedTable(f"{state_dir}/invoices", ["customer_id", "invoice_no"], _INVOICE_CUSTOMER,
                          PARTS, ["customer_id"])
    customers = KeyedTable(f"{state_dir}/customers", ["customer_id"], CUSTOMER_METRICS, PARTS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        recomputed = invoices.upsert(batch, batch_id).groupBy("customer_id").agg(
            F.min("first_ts").alias("first_purchase_ts"), F.max("last_ts").alias("last_purchase_ts"),
            F.count(F.lit(1)).alias("invoices"), F.sum("lines").alias("lines"),
            money_sum("spend").alias("monetary"),
        )
        customers.upsert(recomputed, batch_id)

    return _writer(per_invoice, checkpoint, trigger, "update").foreachBatch(_cached(upsert)).start()


def read_customer_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    return KeyedTable(f"{state_dir}/customers", ["customer_id"], CUSTOMER_METRICS, PARTS).current(spark)


# Running RFM scores

RFM_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("recency", T.IntegerType()),
    T.StructField("frequency", T.LongType()), T.StructField("monetary", T.DoubleType()),
    T.StructField("r_score", T.IntegerType()), T.StructField("f_score", T.IntegerType()),
    T.StructField("m_score", T.IntegerType()), T.StructField("rfm_score", T.IntegerType()),
    T.StructField("segment", T.StringType()),
])


def start_rfm_refresh(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rescore all lines seen so far every trigger and upsert customers whose row changed.

    Arriving lines are kept (per batch) in ``state_dir/lines``. The price trim,
    snapshot and quintiles depend on every line, so each trigger rescored the
    whole history; customers who no longer qualify are removed from the table.
    """
    lines_path = f"{state_dir}/lines"
    scored = KeyedTable(f"{state_dir}/customers", ["customer_id"], RFM_SCHEMA, PARTS)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _write_batch(batch, batch_id, lines_path)
        kept = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])
        seen = session.read.schema(kept).parquet(lines_path).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        now = checkpointed(rfm.rfm_table(cleaning.clean_transactions(seen)))
        before = scored.current(session, before_batch=batch_id)
        changed = now.join(before, RFM_SCHEMA.fieldNames(), "left_anti")
        gone = before.select("customer_id").join(now, "customer_id", "left_anti")
        scored.upsert(changed, batch_id, deleted=gone)

    raw = read_stream(spark, source, ORDER_LINES_SCHEMA, max_files_per_trigger)
    return _writer(raw, checkpoint, trigger).foreachBatch(refresh).start()


def read_rfm_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    return KeyedTable(f"{state_dir}/customers", ["customer_id"], RFM_SCHEMA, PARTS).current(spark)


# Running clickstream funnel

SESSION_TIMES = T.StructType(
    [T.StructField("session_id", T.StringType())]
    + [T.StructField(f"t{i}", T.TimestampNTZType()) for i in range(1, 6)]
)


def session_times(staged: DataFrame) -> DataFrame:
    """Per session its time for each stage: the earliest event of the stage after the stage before.

    Every distinct time of the later stages is kept, as an earlier stage may still move.
    """
    times = staged.groupBy("session_id").agg(
        F.min(F.when(F.col("event_type") == STAGES[0], F.col("event_ts"))).alias("t1"),
        *[F.collect_set(F.when(F.col("event_type") == s, F.col("event_ts"))).alias(f"all{i}") for i, s in enumerate(STAGES[1:], start=2)])
    for i in range(2, len(STAGES) + 1):
        before = F.col(f"t{i - 1}")
        times = times.withColumn(f"t{i}", F.array_min(F.filter(f"all{i}", lambda t: t > before)))
    return times.select(*SESSION_TIMES.fieldNames())


FUNNEL = T.StructType([
    T.StructField("stage_no", T.IntegerType()), T.StructField("stage", T.StringType()),
    T.StructField("users", T.LongType()),
])


def funnel_counts(times: DataFrame) -> DataFrame:
    counts = times.agg(*[F.count(f"t{i}").alias(f"n{i}") for i in range(1, 6)])
    return counts.select(
        F.inline(F.array(*[
            F.struct(F.lit(i).cast("int").alias("stage_no"), F.lit(s).alias("stage"),
                     F.col(f"n{i}").cast("long").alias("users"))
            for i, s in enumerate(STAGES, start=1)
        ]))
    )


def start_event_funnel(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the session funnel current: per-session stage times are stream
    state, late events can move a session into a stage or earlier within one,
    and every trigger rewrites the five stage counts."""
    events = read_stream(spark, source, SITE_EVENTS_SCHEMA, max_files_per_trigger)
    staged = events.filter(F.col("event_type").isin(STAGES)).select("session_id", "event_type", "event_ts")
    sessions = KeyedTable(f"{state_dir}/sessions", ["session_id"], SESSION_TIMES, PARTS)
    result = KeyedTable(f"{state_dir}/funnel", ["stage_no"], FUNNEL)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sessions.upsert(batch, batch_id)
        result.upsert(funnel_counts(sessions.current(batch.sparkSession)), batch_id)

    return _writer(session_times(staged), checkpoint, trigger, "update").foreachBatch(_cached(upsert)).start()


def read_event_funnel(spark: SparkSession, state_dir: str) -> DataFrame:
    current = KeyedTable(f"{state_dir}/funnel", ["stage_no"], FUNNEL).current(spark)
    empty = spark.createDataFrame([(i, s, 0) for i, s in enumerate(STAGES, start=1)], FUNNEL)
    return empty.select("stage_no", "stage").join(current.drop("stage"), "stage_no", "left").select(
        "stage_no", "stage", F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users")
    ).orderBy("stage_no")


# Hourly revenue

HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("lines", T.LongType()),
    T.StructField("revenue", T.DoubleType()), T.StructField("late_lines", T.LongType()),
])


def hour_of(ts) -> F.Column:
    """The hour a timestamp falls in, without time-zone conversion."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def start_hourly_revenue(spark: SparkSession, source: str, state_dir: str, late_table: str,
                         checkpoint: str, late_after_hours: int = 48, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Hourly lines and revenue; lines loaded more than ``late_after_hours``
    after the sale are counted apart as late and appended to ``late_table``.

    Two queries share the source: a running aggregate per hour, and the side
    table of late lines.
    """
    lines = kept_lines(read_stream(spark, source, ORDER_LINES_SCHEMA, max_files_per_trigger)).filter(
        F.col("invoice_ts").isNotNull()
    )
    late = F.timestamp_diff("MICROSECOND", F.col("invoice_ts"), F.col("loaded_at")) > F.lit(
        late_after_hours * 3_600_000_000
    )
    flagged = lines.withColumn("late", late)
    hourly = flagged.groupBy(hour_of(F.col("invoice_ts")).alias("window_start")).agg(
        F.count_if(~F.col("late")).alias("lines"),
        money_sum(F.when(~F.col("late"), F.col("amount"))).alias("revenue"),
        F.count_if(F.col("late")).alias("late_lines"),
    )
    table = KeyedTable(f"{state_dir}/hours", ["window_start"], HOURLY)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.withColumn("revenue", F.coalesce("revenue", F.lit(0.0))), batch_id)

    agg_query = _writer(hourly, f"{checkpoint}/hourly", trigger, "update").foreachBatch(upsert).start()
    late_query = (
        _writer(flagged.filter(F.col("late")).drop("late"), f"{checkpoint}/late", trigger)
        .format("parquet").option("path", late_table).start()
    )
    return agg_query, late_query


def read_hourly_revenue(spark: SparkSession, state_dir: str) -> DataFrame:
    return KeyedTable(f"{state_dir}/hours", ["window_start"], HOURLY).current(spark).orderBy("window_start")


def read_late_lines(spark: SparkSession, late_table: str) -> DataFrame:
    """The side table of late lines that ``start_hourly_revenue`` appends to."""
    kept = kept_lines(spark.createDataFrame([], ORDER_LINES_SCHEMA))
    return spark.read.schema(kept.schema).parquet(late_table)


def start_watermark_hourly_revenue(spark: SparkSession, source: str, table: str, checkpoint: str,
                                   delay: str = "48 hours", trigger: dict | None = None,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly event-time windows, finalized once the watermark (latest invoice
    time seen minus ``delay``) passes the hour; rows older than the watermark
    are dropped. Finalized hours are appended to ``table``."""
    lines = kept_lines(read_stream(spark, source, ORDER_LINES_SCHEMA, max_files_per_trigger)).filter(
        F.col("invoice_ts").isNotNull()
    )
    # Event time must be an instant: read the wall-clock invoice time as UTC,
    # so no session time zone or daylight-saving shift applies.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    event_time = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("invoice_ts")))

    def wall_clock(instant):
        return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)

    hourly = (
        lines.withColumn("event_time", event_time)
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("lines"),
             money_sum("amount").alias("revenue"))
        .select(wall_clock(F.col("window.start")).alias("window_start"),
                wall_clock(F.col("window.end")).alias("window_end"), "lines", "revenue")
    )
    return _writer(hourly, checkpoint, trigger).format("parquet").option("path", table).start()
