"""Whether and when customers come back: cohorts, buying rhythm and the chance of another purchase."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import MICROS_PER_DAY, money_sum, whole_days_between
from tillroll.functions.ordering import one_row
from tillroll.operators.rfm import snapshot_time
from tillroll.session import checkpointed


def month_of(ts: Column | str) -> Column:
    return F.substring((F.col(ts) if isinstance(ts, str) else ts).cast("string"), 1, 7)


def cohort_retention(clean: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per month of first purchase and month of sale: who still buys, and how much.

    The first purchase is the earlier of the ledger's and that of the clean lines. Customers
    without clean lines count in the size of their cohort. Lines are reduced to customers and months first.
    """
    monthly = checkpointed(clean.where("invoice_ts is not null").groupBy("customer_id", "year_month").agg(
        F.min("invoice_ts").alias("first_ts"), money_sum("amount").alias("spent")))
    firsts = monthly.select("customer_id", "first_ts").unionByName(ledger.select("customer_id", F.col("first_purchase_ts").alias("first_ts")))
    customers = checkpointed(firsts.groupBy("customer_id").agg(month_of(F.min("first_ts")).alias("cohort_month")))
    sizes = customers.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    bought = monthly.join(customers, "customer_id").groupBy("cohort_month", "year_month").agg(
        F.count("*").alias("customers"), money_sum("spent").alias("revenue"))

    def months(col: str) -> Column:
        return F.substring(col, 1, 4).cast("int") * 12 + F.substring(col, 6, 2).cast("int")

    return bought.join(sizes, "cohort_month").select(
        "cohort_month", "year_month", (months("year_month") - months("cohort_month")).alias("months_since"), "cohort_customers",
        "customers", (100 * F.col("customers") / F.col("cohort_customers")).alias("retention_pct"), "revenue")


def repeat_purchase_intervals(clean: DataFrame) -> DataFrame:
    """Per customer: distinct invoices, spread of the days between one and the next, and days since the last.

    Lines are reduced to invoices before they are put in order. An invoice counts from its earliest line.
    """
    invoices = clean.where("invoice_ts is not null").groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_ts").alias("ts"), F.max("invoice_ts").alias("last_ts"))
    before = F.lag("ts").over(Window.partitionBy("customer_id").orderBy("ts", "invoice_no"))
    gap = F.timestamp_diff("MICROSECOND", before, F.col("ts")) / F.lit(float(MICROS_PER_DAY))
    per = checkpointed(invoices.withColumn("gap", gap).groupBy("customer_id").agg(
        F.count("*").alias("invoices"), F.avg("gap").alias("avg_days"), F.min("gap").alias("min_days"), F.max("gap").alias("max_days"),
        F.percentile("gap", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"), F.max("last_ts").alias("last_ts")))
    snapshot = one_row(per.agg((F.max("last_ts") + F.expr("INTERVAL 1 DAY")).alias("snapshot")))
    return per.crossJoin(F.broadcast(snapshot)).select(
        "customer_id", "invoices", "avg_days", "min_days", F.get("q", F.lit(0)).alias("p25_days"), F.get("q", F.lit(1)).alias("median_days"),
        F.get("q", F.lit(2)).alias("p75_days"), "max_days", whole_days_between(F.col("last_ts"), F.col("snapshot")).cast("int").alias("recency"))


FEATURES = ["log_recency", "log_frequency", "log_monetary", "log_tenure", "overdue"]


def purchase_history(clean: DataFrame, until: DataFrame) -> DataFrame:
    """Per customer with a line before the one-row time ``until``: recency, frequency, monetary and model features."""
    past = clean.where("invoice_ts is not null").crossJoin(F.broadcast(until)).where("invoice_ts < until")
    per = past.groupBy("customer_id", "until").agg(
        F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"), F.count_distinct("invoice_no").alias("frequency"),
        money_sum("amount").alias("monetary"))
    tenure = whole_days_between(F.col("first_ts"), F.col("until"))
    rhythm = tenure / F.col("frequency")
    return per.withColumn("recency", whole_days_between(F.col("last_ts"), F.col("until")).cast("int")).select(
        "customer_id", "recency", "frequency", "monetary", F.log1p("recency").alias("log_recency"), F.log1p("frequency").alias("log_frequency"),
        F.log1p(F.greatest("monetary", F.lit(0.0))).alias("log_monetary"), F.log1p(tenure).alias("log_tenure"),
        (F.col("recency") / (F.col("recency") + rhythm + 1)).alias("overdue"))


@dataclass
class RepurchaseResult:
    """``tested``: customers before the cutoff, each scored by a model fitted without it. ``current``: chances as of the
    snapshot. ``quality``: one row with the area under the ROC curve of the test."""

    tested: DataFrame
    current: DataFrame
    quality: DataFrame


def repurchase_probability(clean: DataFrame, days: int = 90, folds: int = 3) -> RepurchaseResult:
    """How likely customers are to buy again within ``days``, by logistic regression on their past purchases.

    The latest ``days`` serve as the test. Customers are dealt to folds by hash; those of a fold get their
    probability from a model fitted on the others. Where the others all did or all did not buy again, or there are none, it is
    their share of buyers, or one half. The model for the current chances is fitted on all tested customers.
    """
    spark = clean.sparkSession
    snapshot = one_row(snapshot_time(clean.where("invoice_ts is not null")))
    cutoff = snapshot.select((F.col("snapshot") - F.expr(f"INTERVAL {days} DAYS")).alias("until"))
    later = clean.join(F.broadcast(cutoff), F.col("invoice_ts") >= F.col("until")).select("customer_id").distinct().withColumn("again", F.lit(True))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = purchase_history(clean, cutoff).join(later, "customer_id", "left").withColumn("bought_again", F.coalesce("again", F.lit(False)))
    rows = checkpointed(vector.transform(rows).withColumn("label", F.col("bought_again").cast("double")).withColumn(
        "fold", F.pmod(F.xxhash64("customer_id"), F.lit(folds))).drop("again"))

    def scored(train: DataFrame, some: DataFrame) -> DataFrame:
        share = train.agg(F.avg("label")).first()[0]
        if share in (None, 0.0, 1.0):
            return some.withColumn("probability", F.lit(0.5 if share is None else share))
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(train.select("features", "label"))
        # Scored by built-in functions, so that no task needs the fitted model.
        log_odds = sum((F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, FEATURES, strict=True)), F.lit(float(model.intercept)))
        return some.withColumn("probability", 1 / (1 + F.exp(-log_odds)))

    tested = scored(rows.where("fold <> 0"), rows.where("fold = 0"))
    for fold in range(1, folds):
        tested = tested.unionByName(scored(rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)))
    tested = checkpointed(tested)
    now = purchase_history(clean, snapshot.withColumnRenamed("snapshot", "until"))
    mixed = tested.select("label").distinct().count() == 2
    area = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(tested.select("label", "probability")) if mixed else None
    quality = spark.createDataFrame([(tested.count(), area)], "customers long, ranked_rightly double")
    columns = ["customer_id", "recency", "frequency", "monetary"]
    return RepurchaseResult(tested.select(*columns, "bought_again", "probability"), scored(rows, now).select(*columns, "probability"), quality)
