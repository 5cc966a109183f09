"""Batch jobs: each reads the tables under ``data_dir`` and returns a DataFrame.

Every job takes ``(spark, data_dir)``; parameters have keyword defaults. Jobs
that publish a table write it under a fresh work folder (see
``tillroll.session.work_dir``) and return it read back, which also cuts the
lineage for whoever consumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    approx, audits, baskets, carts, cleaning, clustering, demand, funnel, ledger, ledger_history, order_sources, profiles, retention, returns, rfm,
    sales, segment_history as segments_over_time, stats,
)
from tillroll.plans import analysis
from tillroll.sources import landed
from tillroll.session import small_tasks, work_dir
from tillroll.sources.tables import read_customer_ledger, read_landed_lines, read_order_lines, read_site_events


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh work folder and read it back."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(read_order_lines(spark, data_dir))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers (the nine RFM columns)."""
    return rfm.rfm_table(clean_lines(spark, data_dir))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same customers as ``customers``, with raw recency, frequency and
    monetary value only, for statistics that need no scores."""
    return rfm.rfm_metrics(clean_lines(spark, data_dir))


# Cleaning and profiling


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order lines, written as a table."""
    return write_table(clean_lines(spark, data_dir), "clean_lines")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_order_lines(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_summary(read_order_lines(spark, data_dir))


def price_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.price_outlier_bounds(read_order_lines(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the table as delivered, columns and types that the library does not expect included."""
    return cleaning.profile_columns(spark.read.parquet(f"{data_dir}/order_lines.parquet"))


# Audits


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_line_audit(read_order_lines(spark, data_dir))


def invoice_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.invoice_consistency_audit(read_order_lines(spark, data_dir))


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.customer_country_conflicts(clean_lines(spark, data_dir))


def product_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.product_description_variants(read_order_lines(spark, data_dir))


def late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_line_audit(read_order_lines(spark, data_dir))


# Sales reports


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(clean_lines(spark, data_dir))


def country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_sales(clean_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return sales.top_products(clean_lines(spark, data_dir), n)


def top_countries(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return sales.top_countries(sales.country_sales(clean_lines(spark, data_dir)), n)


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.peak_months(sales.monthly_sales(clean_lines(spark, data_dir)))


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_hour_sales(clean_lines(spark, data_dir))


# Orders and customers over time


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancelled line with the sale it reverses."""
    return returns.match_cancellations(read_order_lines(spark, data_dir), clean_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Pairs of products that many orders hold together."""
    return baskets.products_bought_together(clean_lines(spark, data_dir), min_share)


def net_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales less the units returned later, written as a table; spend per customer net of returns is written beside it."""
    net = write_table(returns.net_of_returns(read_order_lines(spark, data_dir), clean_lines(spark, data_dir)), "net_lines")
    write_table(returns.net_spend(net), "net_customer_spend")
    return net


def recommend_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Products each customer may want next, by what sells together."""
    clean = clean_lines(spark, data_dir)
    return baskets.recommend_products(clean, baskets.products_bought_together(clean), n)


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and units per product forecast for the latest 28 days, beside what was sold. The forecast for the 28 days
    to come and the errors of the test are written as tables."""
    found = demand.forecast_product_demand(clean_lines(spark, data_dir))
    write_table(found.coming, "demand_forecast")
    write_table(found.quality, "demand_forecast_quality")
    return found.tested


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's scores and segment at each month's end, written as a table."""
    return write_table(segments_over_time.segment_history(clean_lines(spark, data_dir)), "segment_history")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue of later months by month of first purchase."""
    return retention.cohort_retention(clean_lines(spark, data_dir), read_customer_ledger(spark, data_dir))


def repeat_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regularly each customer buys."""
    return retention.repeat_purchase_intervals(clean_lines(spark, data_dir))


def repurchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of another purchase within 90 days, as tested on the latest 90. The current chances of all
    customers and the quality of the test are written as tables beside the returned one."""
    found = retention.repurchase_probability(write_table(clean_lines(spark, data_dir), "clean_lines"))
    write_table(found.current, "repurchase_current")
    write_table(found.quality, "repurchase_quality")
    return write_table(found.tested, "repurchase_tested")


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in the cart, per session."""
    return carts.abandoned_carts(read_site_events(spark, data_dir))


def customer_ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ledger versions after merging every month of order lines, written as a table."""
    path = work_dir(spark, "ledger_history")
    ledger_history.start_history(read_customer_ledger(spark, data_dir), path)
    ledger_history.merge_months(read_order_lines(spark, data_dir), path)
    return ledger_history.read_history(spark, path)


# Funnels


def funnel_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_estimate(clean_lines(spark, data_dir), truncate="step")


def funnel_estimate_final(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_estimate(clean_lines(spark, data_dir), truncate="final")


def funnel_estimate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_estimate(clean_lines(spark, data_dir), by=["year_month"])


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_rates(funnel.funnel_estimate(clean_lines(spark, data_dir)))


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_summary(funnel.funnel_estimate(clean_lines(spark, data_dir)))


def funnel_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_from_events(read_site_events(spark, data_dir))


def funnel_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_rates(funnel.funnel_from_events(read_site_events(spark, data_dir)))


def funnel_events_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_from_events(read_site_events(spark, data_dir), by=["country"])


def funnel_events_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_from_events(read_site_events(spark, data_dir), by=["device"])


# RFM


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(clean_lines(spark, data_dir))


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers, written as a table."""
    return write_table(customers(spark, data_dir), "customers")


def rfm_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_overview(customers(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_profile(customers(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_counts(customers(spark, data_dir))


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment revenue, written as a table."""
    written = write_table(rfm.segment_revenue(customers(spark, data_dir)), "segment_revenue")
    return written.orderBy(F.desc("revenue"), F.asc("segment"))


def rfm_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_by_country(clean_lines(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_migration(customers(spark, data_dir), read_customer_ledger(spark, data_dir))


def monthly_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_lines(spark, data_dir)
    return rfm.monthly_segment_revenue(clean, rfm.rfm_table(clean))


# Distributions


def describe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe_metrics(customer_metrics(spark, data_dir))


def rfm_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rfm_medians(customer_metrics(spark, data_dir))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rfm_histograms(customer_metrics(spark, data_dir))


def rfm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rfm_correlation(customers(spark, data_dir))


# Clustering


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_features(customer_metrics(spark, data_dir))


def _segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_features(customers(spark, data_dir), keep=["segment"])


def segment_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    out = clustering.group_inertia(_segment_features(spark, data_dir), "segment")
    return out.select("segment", "customers", "inertia")


def segment_silhouette(spark: SparkSession, data_dir: str, sample_size: int = 1000) -> DataFrame:
    return clustering.euclidean_silhouette(_segment_features(spark, data_dir), "segment", sample_size)


def segment_silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.squared_silhouette(_segment_features(spark, data_dir), "segment")


def _labelled_customers(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    scored = customers(spark, data_dir)
    features = clustering.cluster_features(scored, keep=scored.columns)
    return clustering.kmeans_clusters(features, k)


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    features = clustering.cluster_features(customer_metrics(spark, data_dir))
    return clustering.kmeans_clusters(features, k).select("customer_id", "cluster")


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    features = clustering.cluster_features(customer_metrics(spark, data_dir))
    return clustering.kmeans_sweep(features).table


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.best_k(kmeans_sweep(spark, data_dir))


def cluster_profile(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return clustering.cluster_profile(_labelled_customers(spark, data_dir, k))


def segment_cluster_crosstab(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return clustering.segment_cluster_crosstab(_labelled_customers(spark, data_dir, k), k)


def segment_agreement(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return clustering.segment_agreement(_labelled_customers(spark, data_dir, k))


def validate_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The verdict on the segments as one row; the labelled customers, the sweep over k and the
    cluster profile are written as tables beside it."""
    found = clustering.validate_segments(customers(spark, data_dir), k)
    folder = work_dir(spark, "segment_validation")
    tables = {"customers": found.labelled, "kmeans_sweep": found.sweep, "cluster_profile": found.profile,
              "summary": found.summary}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/summary")


# Ledger, uploads and the whole analysis


def upsert_customer_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next ledger version, written as a new table (reruns rewrite the same result)."""
    clean = clean_lines(spark, data_dir)
    nxt = ledger.upsert_ledger(read_customer_ledger(spark, data_dir), clean, rfm.rfm_table(clean))
    return write_table(nxt, "customer_ledger")


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is known of each customer from ledger, purchases and site visits, written as a table."""
    ledger_now = upsert_customer_ledger(spark, data_dir)
    return write_table(profiles.customer_profile(ledger_now, clean_lines(spark, data_dir), read_site_events(spark, data_dir)), "customer_profiles")


def merge_order_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and uploaded order lines, each once, written as a table; rejected uploads go to a quarantine table."""
    uploads, rejected = order_sources.type_uploads(read_landed_lines(spark, data_dir))
    write_table(rejected, "rejected_uploads")
    lines = read_order_lines(spark, data_dir)
    with small_tasks(spark, lines.count() + uploads.count()):
        return write_table(order_sources.merge_order_sources(lines, uploads), "merged_lines")


def clean_order_csv(spark: SparkSession, path: str, partitioned_by_file: bool = False) -> DataFrame:
    """Clean lines of the uploaded CSV files under ``path``, columns unknown here carried through; written as a table."""
    lines = analysis.load_order_csv(spark, path, partitioned_by_file)
    return write_table(cleaning.clean_transactions(lines), "clean_uploads")


def validate_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated landed rows: valid ones written as typed order lines, the rest
    to a quarantine table with their reason, and the row counts per reason to a
    third table; returns the rows, read back."""
    checked = landed.validate_landed(read_landed_lines(spark, data_dir)).persist()
    valid = write_table(checked.filter(F.col("reason").isNull()), "landed_valid")
    rejected = write_table(checked.filter(F.col("reason").isNotNull()), "landed_quarantine")
    write_table(landed.reason_counts(checked), "landed_reason_counts")
    checked.unpersist()
    return valid.unionByName(rejected)


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.export_reports(analysis.load_order_lines(spark, data_dir), work_dir(spark, "reports"))


def customer_value_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored and clustered customers; all result tables are written alongside."""
    lines = analysis.load_order_lines(spark, data_dir)
    return analysis.run_analysis(lines, work_dir(spark, "analysis")).customers


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.headline_metrics(analysis.load_order_lines(spark, data_dir))


# Approximate variants


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_customers(clean_lines(spark, data_dir))


def approx_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_price_bounds(read_order_lines(spark, data_dir))


def approx_rfm_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rfm_medians(customer_metrics(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rfm_scores(rfm.rfm_metrics(clean_lines(spark, data_dir)))


def approx_top_products_by_units(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return approx.approx_top_products_by_units(clean_lines(spark, data_dir), n)
