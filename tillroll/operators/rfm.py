"""RFM scoring: per-customer recency, frequency and monetary value, quintile
scores, total score and a six-way segment rule, plus the segment reports.

Quintile scores follow interpolated-quantile cutting (not ``ntile``): with a
row's 1-based position p among n, the bucket is max(1, ceil(5 (p - 1) / (n - 1))).
Recency and monetary use RANK positions (ties share a score); frequency uses
unique positions ordered by (frequency, customer_id), so equal frequencies can
score differently. Each score needs only the values at four cut positions
(``quintile_thresholds``); they travel to every customer as a one-row broadcast,
so no global rank is ever joined back to the customer table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import money_sum, ratio, rnd, whole_days_between
from tillroll.functions.ordering import one_row, quintile_thresholds
from tillroll.session import checkpointed

SEGMENTS = ["Champion", "Loyal", "Potential", "At Risk", "Lost", "New"]

RFM_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary",
    "r_score", "f_score", "m_score", "rfm_score", "segment",
]


def snapshot_time(clean: DataFrame, snapshot=None) -> DataFrame:
    """One row, ``snapshot``: the caller's value, else the latest clean invoice time + 24 h."""
    if snapshot is not None:
        # Pass wall-clock text, so neither the Python nor the session time zone applies.
        text = snapshot.isoformat(sep=" ") if hasattr(snapshot, "isoformat") else str(snapshot)
        return clean.sparkSession.range(1).select(F.lit(text).cast("timestamp_ntz").alias("snapshot"))
    return clean.agg((F.max("invoice_ts") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))


def customer_aggregates(clean: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (group, customer): last purchase, distinct invoices, total spend.

    Customers whose clean lines all lack an invoice time are left out.
    """
    keys = [*group_cols, "customer_id"]
    return (
        clean.groupBy(*keys)
        .agg(
            F.max("invoice_ts").alias("last_purchase_ts"),
            F.count_distinct("invoice_no").alias("frequency"),
            money_sum("amount").alias("monetary"),
        )
        .filter(F.col("last_purchase_ts").isNotNull())
    )


def rfm_metrics(clean: DataFrame, snapshot=None, group_cols: Sequence[str] = (),
                snapshot_df: DataFrame | None = None) -> DataFrame:
    """customer_id, last_purchase_ts, recency (whole days to the snapshot),
    frequency and monetary; ``group_cols`` lead when given.

    The customer table is checkpointed: the snapshot, the score cuts and the
    scoring all read it, and the line scan runs once.
    """
    per = checkpointed(customer_aggregates(clean, group_cols))
    if snapshot_df is None:
        if snapshot is not None:
            snapshot_df = snapshot_time(clean, snapshot)
        else:
            snapshot_df = per.agg((F.max("last_purchase_ts") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))
    snapshot_df = one_row(snapshot_df.select("snapshot"))
    joined = per.crossJoin(F.broadcast(snapshot_df.select("snapshot")))
    return joined.select(
        *group_cols,
        "customer_id",
        "last_purchase_ts",
        whole_days_between(F.col("last_purchase_ts"), F.col("snapshot")).cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )


def score_cuts(metrics: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Quintile cut values per group: r1..r4, m1..m4 and (f1..f4, fid1..fid4).

    One ranking serves all three scores: rows are (metric, value, id) with
    recency and monetary reduced to per-value counts (ties share a position,
    the id is empty) and frequency kept per customer (the id breaks ties).
    """
    groups = list(group_cols)
    per_value = (
        metrics.select(
            *groups,
            F.inline(
                F.array(
                    F.struct(F.lit("r").alias("metric"), F.col("recency").cast("double").alias("value")),
                    F.struct(F.lit("m").alias("metric"), F.col("monetary").cast("double").alias("value")),
                )
            ),
        )
        .groupBy(*groups, "metric", "value")
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("id", F.lit(""))
    )
    per_customer = metrics.select(
        *groups, F.lit("f").alias("metric"), F.col("frequency").cast("double").alias("value"),
        F.lit(1).cast("long").alias("customers"), F.col("customer_id").alias("id"),
    )
    stacked = per_value.unionByName(per_customer)
    # Recency and monetary cut at the row after position floor(j (n - 1) / 5)
    # with RANK positions; frequency at unique positions (see quintile_thresholds).
    cuts = quintile_thresholds(stacked, ["value", "id"], [*groups, "metric"], weight_col="customers",
                               after=F.when(F.col("metric") == "f", F.lit(2)).otherwise(F.lit(1)))
    value = F.col("value")
    wide = cuts.groupBy(*groups).agg(
        *[F.max(F.when((F.col("metric") == m) & (F.col("j") == j), value)).alias(f"{m}{j}")
          for m in ("r", "m") for j in range(1, 5)],
        *[F.max(F.when((F.col("metric") == "f") & (F.col("j") == j), value.cast("long"))).alias(f"f{j}")
          for j in range(1, 5)],
        *[F.max(F.when((F.col("metric") == "f") & (F.col("j") == j), F.col("id"))).alias(f"fid{j}")
          for j in range(1, 5)],
    )
    if groups:
        return wide
    one = metrics.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return one_row(one.join(wide.withColumn("_one", F.lit(1)), "_one", "left").drop("_one"))


def _count_true(conds: list[Column]) -> Column:
    total = F.lit(0)
    for c in conds:
        total = total + F.when(c, 1).otherwise(0)
    return total


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """First matching rule of the six-way segment table."""
    s = r + f + m
    return (
        F.when((s >= 12) & (r >= 4), "Champion")
        .when((s >= 10) | ((r >= 4) & (f >= 3)), "Loyal")
        .when((s >= 8) | ((r >= 3) & (f >= 2) & (m >= 2)), "Potential")
        .when((r <= 2) & (f >= 2), "At Risk")
        .when((r <= 2) & (f == 1), "Lost")
        .otherwise("New")
    )


def recency_score(cuts_prefix: str = "r") -> Column:
    """Recency quintile, reversed: the most recent customers score 5."""
    rec = F.col("recency")
    return (6 - (1 + _count_true([F.col(f"{cuts_prefix}{j}") < rec for j in range(1, 5)]))).cast("int")


def frequency_score() -> Column:
    """Frequency quintile by unique position in (frequency, customer_id) order."""
    freq, cid = F.col("frequency"), F.col("customer_id")
    return (1 + _count_true(
        [(freq > F.col(f"f{j}")) | ((freq == F.col(f"f{j}")) & (cid >= F.col(f"fid{j}"))) for j in range(1, 5)]
    )).cast("int")


def monetary_score() -> Column:
    """Monetary quintile: the highest spenders score 5; equal spend scores alike."""
    mon = F.col("monetary")
    return (1 + _count_true([F.col(f"m{j}") < mon for j in range(1, 5)])).cast("int")


def rfm_total_score(df: DataFrame) -> DataFrame:
    return df.withColumn("rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))


def assign_segments(df: DataFrame) -> DataFrame:
    return df.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def apply_scores(metrics: DataFrame, cuts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Score customers against the cut values (broadcast when global)."""
    groups = list(group_cols)
    joined = metrics.join(cuts, groups, "left") if groups else metrics.crossJoin(F.broadcast(cuts))
    scored = joined.select(
        *groups, "customer_id", "recency", "frequency", "monetary",
        recency_score().alias("r_score"), frequency_score().alias("f_score"), monetary_score().alias("m_score"),
    )
    return scored.transform(rfm_total_score).transform(assign_segments)


def rfm_table(clean: DataFrame, snapshot=None) -> DataFrame:
    """Nine columns per customer: R, F, M, their scores, total score and segment."""
    metrics = rfm_metrics(clean, snapshot)
    return apply_scores(metrics, score_cuts(metrics)).select(*RFM_COLUMNS)


def rfm_by_country(clean: DataFrame) -> DataFrame:
    """RFM scored within each country: the entity is (country, customer_id),
    every ranking and n are per country, one snapshot for all countries."""
    snap = snapshot_time(clean)
    with_country = clean.filter(F.col("country").isNotNull())
    metrics = rfm_metrics(with_country, group_cols=["country"], snapshot_df=snap)
    return apply_scores(metrics, score_cuts(metrics, ["country"]), ["country"]).select(
        "country", *RFM_COLUMNS
    )


def rfm_overview(rfm: DataFrame) -> DataFrame:
    return rfm.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.min("rfm_score").cast("int").alias("min_rfm_score"),
        F.max("rfm_score").cast("int").alias("max_rfm_score"),
    )


def segment_counts(rfm: DataFrame) -> DataFrame:
    return (
        rfm.groupBy("segment")
        .agg(F.count(F.lit(1)).cast("long").alias("customers"))
        .orderBy(F.desc("customers"), F.asc("segment"))
    )


def segment_profile(rfm: DataFrame) -> DataFrame:
    """Per segment: count, mean R, F, M (1 dp) and size relative to the largest.

    The relative size uses a window over the segment table, which has at most
    six rows.
    """
    per = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        rnd(F.avg("recency"), 1).alias("avg_recency"),
        rnd(F.avg("frequency"), 1).alias("avg_frequency"),
        rnd(F.avg("monetary"), 1).alias("avg_monetary"),
    )
    everything = Window.partitionBy()
    return per.withColumn(
        "relative_size", ratio(F.col("customers"), F.max("customers").over(everything))
    )


def segment_revenue(rfm: DataFrame) -> DataFrame:
    """Per segment: customers, revenue, mean spend, frequency and recency (2 dp),
    customer share and revenue share (1 dp) from the rounded revenues."""
    per = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        money_sum("monetary").alias("_revenue"),
        F.avg("monetary").alias("_avg_m"),
        F.avg("frequency").alias("_avg_f"),
        F.avg("recency").alias("_avg_r"),
    )
    everything = Window.partitionBy()
    per = per.select(
        "segment",
        "customers",
        rnd(F.col("_revenue"), 2).alias("revenue"),
        rnd(F.col("_avg_m"), 2).alias("avg_monetary"),
        rnd(F.col("_avg_f"), 2).alias("avg_frequency"),
        rnd(F.col("_avg_r"), 2).alias("avg_recency"),
    )
    return per.select(
        "*",
        rnd(ratio(F.col("customers") * 100, F.sum("customers").over(everything)), 1).alias("customer_pct"),
        rnd(ratio(F.col("revenue") * 100, F.sum("revenue").over(everything)), 1).alias("revenue_pct"),
    ).orderBy(F.desc("revenue"), F.asc("segment"))


def segment_migration(rfm: DataFrame, ledger: DataFrame) -> DataFrame:
    """Customers per (segment in the ledger, segment now); null is a value."""
    prev = ledger.select("customer_id", F.col("last_segment").alias("previous_segment"))
    return (
        rfm.select("customer_id", "segment")
        .join(prev, "customer_id", "left")
        .groupBy("previous_segment", "segment")
        .agg(F.count(F.lit(1)).cast("long").alias("customers"))
    )


def monthly_segment_revenue(clean: DataFrame, rfm: DataFrame) -> DataFrame:
    """Per (month, segment): distinct customers and orders, revenue.

    Lines are first reduced to (month, customer, invoice) with their revenue, so
    the join to the customer segments carries invoices, not lines.
    """
    seg = rfm.select("customer_id", "segment")
    invoices = (
        clean.filter(F.col("year_month").isNotNull())
        .groupBy("year_month", "customer_id", "invoice_no")
        .agg(money_sum("amount").alias("_rev"))
    )
    return (
        invoices.join(seg, "customer_id", "left")
        .groupBy("year_month", "segment")
        .agg(
            F.count_distinct("customer_id").cast("long").alias("customers"),
            F.count_distinct("invoice_no").cast("long").alias("orders"),
            money_sum("_rev").alias("revenue"),
        )
    )
