"""Distribution statistics of the customer table: summary statistics, medians,
equal-width histograms and correlations.

Quantiles are exact and interpolated (``exact_percentiles``), computed for all
metrics in one ranking by stacking them into (metric, value) rows. Per-value
counts are taken first, so repeated values cost one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import rnd
from tillroll.functions.ordering import exact_percentiles


def stack_metrics(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """(metric, value) rows, one per input row and metric, values as doubles."""
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), col.cast("double").alias("value"))
                    for name, col in metrics.items()
                ]
            )
        )
    )


def _metric_list(df: DataFrame, names: list[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], "metric string, _order int")


def value_counts(long: DataFrame) -> DataFrame:
    return long.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("_n"))


def describe_metrics(rfm: DataFrame, digits: int = 2) -> DataFrame:
    """Per metric (recency, frequency, monetary): count, mean, sample std, min,
    interpolated quartiles and max, each but count rounded half to even."""
    names = ["recency", "frequency", "monetary"]
    long = stack_metrics(rfm, {n: F.col(n) for n in names})
    simple = long.groupBy("metric").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_percentiles(value_counts(long), "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75},
                              group_cols=["metric"], weight_col="_n")
    out = _metric_list(rfm, names).join(simple, "metric", "left").join(quart, "metric", "left")
    return out.orderBy("_order").select(
        "metric",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        *[rnd(F.col(c), digits).alias(c) for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]],
    )


def rfm_series(rfm: DataFrame) -> DataFrame:
    """The three distribution series: recency, frequency, log_monetary = ln(1 + monetary)."""
    return stack_metrics(
        rfm,
        {"recency": F.col("recency"), "frequency": F.col("frequency"), "log_monetary": F.log1p("monetary")},
    )


def rfm_medians(rfm: DataFrame) -> DataFrame:
    """Median of recency, frequency and log monetary value (mean of the middle two)."""
    names = ["recency", "frequency", "log_monetary"]
    med = exact_percentiles(value_counts(rfm_series(rfm)), "value", {"median": 0.5}, group_cols=["metric"],
                            weight_col="_n", midpoint_median=True)
    return _metric_list(rfm, names).join(med, "metric", "left").orderBy("_order").select("metric", "median")


def rfm_histograms(rfm: DataFrame, bins: int = 40) -> DataFrame:
    """``bins`` equal-width bins per series with customer counts, empty bins kept.

    The maximum falls in the last bin; a constant series is widened by 0.5 on
    each side. Range bounds are a three-row broadcast.
    """
    long = rfm_series(rfm)
    rng = long.groupBy("metric").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    rng = rng.select(
        "metric",
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = long.join(F.broadcast(rng), "metric").select(
        "metric",
        F.least(F.lit(bins), F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1)
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("customers"))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (
        grid.join(counts, ["metric", "bin"], "left")
        .select(
            "metric",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("low"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("high"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        )
        .orderBy("metric", "bin")
    )


CORRELATION_PAIRS = [
    ("recency", "frequency"),
    ("recency", "monetary"),
    ("recency", "rfm_score"),
    ("frequency", "monetary"),
    ("frequency", "rfm_score"),
    ("monetary", "rfm_score"),
]


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; null for a constant column or fewer
    than two rows (``corr`` would raise under ANSI mode instead)."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def rfm_correlation(rfm: DataFrame, digits: int = 3) -> DataFrame:
    """The six pairwise correlations of recency, frequency, monetary and rfm_score."""
    cols = {c: F.col(c).cast("double") for c in ["recency", "frequency", "monetary", "rfm_score"]}
    agg = rfm.agg(*[pearson(cols[x], cols[y]).alias(f"{x}__{y}") for x, y in CORRELATION_PAIRS])
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), rnd(F.col(f"{x}__{y}"), digits).alias("r"))
                    for x, y in CORRELATION_PAIRS
                ]
            )
        )
    )
