"""The whole batch analysis: clean, report, estimate the funnel, score and
cluster customers, and write the result tables.

The clean lines are written once as a Parquet table and every report reads
that table (column-pruned), so the raw input is scanned for cleaning only.
The customer table is checkpointed inside the scoring and its features are
cached across the K-Means fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillroll.operators import cleaning, clustering, funnel, rfm, sales
from tillroll.session import checkpointed
from tillroll.sources.csv_io import read_csv_report, read_order_csv, write_csv_report
from tillroll.sources.tables import read_order_lines

REPORTS = ["customers", "segment_revenue", "funnel", "monthly_sales", "country_sales", "top_products"]


@dataclass
class AnalysisResult:
    """Result tables of one analysis run."""

    clean: DataFrame
    customers: DataFrame
    reports: dict[str, DataFrame]
    cluster_profile: DataFrame
    sweep: DataFrame
    summary: DataFrame


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines under ``data_dir``; a missing path is an error, never a fallback."""
    try:
        return read_order_lines(spark, data_dir)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no order lines under {data_dir!r}") from exc


def load_order_csv(spark: SparkSession, path: str, partitioned_by_file: bool = False) -> DataFrame:
    """The order lines of uploaded CSV files, written once as a table; a missing path is an error."""
    try:
        return checkpointed(read_order_csv(spark, path, partitioned_by_file))
    except AnalysisException as exc:
        raise FileNotFoundError(f"no order files under {path!r}") from exc


def run_analysis(lines: DataFrame, out_dir: str, k: int = 4, ks: range | list[int] = range(2, 9),
                 n_init: int = 10, top_n: int = 10, replace: bool = False) -> AnalysisResult:
    """Run every step over ``lines`` and write the tables under ``out_dir``.

    Writes ``clean_lines`` and ``customers`` as Parquet, the six reports as
    CSV folders under ``reports/``, and the cluster profile and sweep.
    """
    spark = lines.sparkSession
    bounds = cleaning.price_outlier_bounds(lines)
    cleaning.clean_transactions(lines, bounds).write.mode("overwrite" if replace else "errorifexists").parquet(
        f"{out_dir}/clean_lines"
    )
    clean = spark.read.parquet(f"{out_dir}/clean_lines")

    scored = rfm.rfm_table(clean)
    validation = clustering.validate_segments(scored, k=k, ks=ks, n_init=n_init)
    customers = validation.labelled.select(*rfm.RFM_COLUMNS, "cluster")
    customers.write.mode("overwrite" if replace else "errorifexists").parquet(f"{out_dir}/customers")
    customers = spark.read.parquet(f"{out_dir}/customers")

    reports = {
        "customers": customers,
        "segment_revenue": rfm.segment_revenue(customers),
        "funnel": funnel.funnel_rates(funnel.funnel_estimate(clean)),
        "monthly_sales": sales.monthly_sales(clean),
        "country_sales": sales.country_sales(clean),
        "top_products": sales.top_products(clean, top_n),
    }
    for name, df in reports.items():
        write_csv_report(df, f"{out_dir}/reports/{name}", replace=replace, single_file=name != "customers")
    profile = clustering.cluster_profile(customers)
    write_csv_report(profile, f"{out_dir}/reports/cluster_profile", replace=replace, single_file=True)
    write_csv_report(validation.sweep, f"{out_dir}/reports/kmeans_sweep", replace=replace, single_file=True)
    return AnalysisResult(
        clean=clean,
        customers=customers,
        reports=reports,
        cluster_profile=profile,
        sweep=validation.sweep,
        summary=cleaning.cleaning_summary(lines, bounds),
    )


def export_reports(lines: DataFrame, out_dir: str, top_n: int = 10, replace: bool = False) -> DataFrame:
    """Write the six reports as CSV folders under ``out_dir`` and return
    (report, rows) per report, counted by reading each folder back.

    The clean lines are staged once as Parquet in ``out_dir/clean_lines``;
    the customer report is the scored table without clusters.
    """
    spark = lines.sparkSession
    mode = "overwrite" if replace else "errorifexists"
    cleaning.clean_transactions(lines).write.mode(mode).parquet(f"{out_dir}/clean_lines")
    clean = spark.read.parquet(f"{out_dir}/clean_lines")
    customers = rfm.rfm_table(clean)
    reports = {
        "customers": customers,
        "segment_revenue": rfm.segment_revenue(customers),
        "funnel": funnel.funnel_rates(funnel.funnel_estimate(clean)),
        "monthly_sales": sales.monthly_sales(clean),
        "country_sales": sales.country_sales(clean),
        "top_products": sales.top_products(clean, top_n),
    }
    counts = []
    for name, df in reports.items():
        path = f"{out_dir}/{name}"
        write_csv_report(df, path, replace=replace, single_file=name != "customers")
        counts.append((name, read_csv_report(spark, path, df.schema).count()))
    return spark.createDataFrame(counts, "report string, rows long")


def headline_metrics(lines: DataFrame, k: int = 4, n_init: int = 10, sample_size: int = 1000) -> DataFrame:
    """One row: raw and clean counts, customers, revenue, date range, funnel
    conversion and cart loss, and the Euclidean silhouette of the k-cluster labels."""
    bounds = cleaning.price_outlier_bounds(lines)
    summary = cleaning.cleaning_summary(lines, bounds)
    clean = cleaning.clean_transactions(lines, bounds)
    fsum = funnel.funnel_summary(funnel.funnel_estimate(clean))
    features = clustering.cluster_features(rfm.rfm_table(clean))
    labelled = clustering.kmeans_clusters(features, k, n_init)
    sil = clustering.euclidean_silhouette(labelled, "cluster", sample_size)
    return (
        summary.crossJoin(fsum)
        .crossJoin(sil)
        .select(
            F.col("original_count").alias("raw_lines"),
            F.col("clean_count").alias("clean_lines"),
            F.col("unique_customers").alias("customers"),
            F.col("total_revenue").alias("revenue"),
            "first_date",
            "last_date",
            "overall_conversion_pct",
            "cart_to_checkout_loss_pct",
            "silhouette",
        )
    )
