"""How much of each product will be ordered next."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import MICROS_PER_DAY, ratio
from tillroll.functions.ordering import one_row
from tillroll.session import checkpointed

MEASURES = ["orders", "units"]
SPANS = [1, 3, 6, 13]


@dataclass
class DemandForecast:
    """``tested``: the latest period, forecast from the time before it. ``coming``: the period after the latest line.
    ``quality``: per measure the summed absolute error of the test, and that of repeating the period before."""

    tested: DataFrame
    coming: DataFrame
    quality: DataFrame


def demand_by_period(clean: DataFrame, days: int) -> DataFrame:
    """Orders and units of each product in periods of ``days`` counted back from the latest line, and what came before.

    Period 0 ends with the latest line and -1 follows it. A product has a row for every period after its first
    sale, with means over the last SPANS periods before it.
    """
    sold = clean.where("stock_code is not null and invoice_ts is not null")
    latest = one_row(sold.agg(F.max("invoice_ts").alias("latest")))
    ago = F.timestamp_diff("MICROSECOND", F.col("invoice_ts"), F.col("latest"))
    counts = checkpointed(sold.crossJoin(F.broadcast(latest)).groupBy(
        "stock_code", F.floor(ago / F.lit(days * MICROS_PER_DAY)).cast("int").alias("period")).agg(
        F.count_distinct("invoice_no").alias("orders"), F.sum("quantity").alias("units")))
    periods = counts.groupBy("stock_code").agg(F.max("period").alias("first")).select(
        "stock_code", "first", F.explode(F.sequence(F.lit(-1), "first")).alias("period"))
    every = periods.join(counts, ["stock_code", "period"], "left").fillna(0, MEASURES)
    before = Window.partitionBy("stock_code").orderBy(F.desc("period"))
    means = [F.avg(m).over(before.rowsBetween(-span, -1)).alias(f"{m}_{span}") for m in MEASURES for span in SPANS]
    return every.select("*", *means).where("period < first").drop("first")


def forecast(history: DataFrame, period: int) -> DataFrame:
    """Estimates for one period by linear regression on earlier ones, on a logarithmic scale as large products vary more.

    Without earlier periods to learn from, the last one repeats.
    """
    wanted, past = history.where(F.col("period") == period), history.where(F.col("period") > period)
    if past.isEmpty():
        return wanted.select("*", *[F.col(f"{m}_1").alias(f"{m}_forecast") for m in MEASURES])
    for m in MEASURES:
        inputs = [f"log_{m}_{span}" for span in SPANS]
        logs = {f"log_{m}_{span}": F.log1p(f"{m}_{span}") for span in SPANS}
        vector = VectorAssembler(inputCols=inputs, outputCol="features")
        model = LinearRegression(labelCol="label", regParam=1e-3).fit(
            vector.transform(past.withColumns(logs)).select("features", F.log1p(m).alias("label")))
        wanted = model.transform(vector.transform(wanted.withColumns(logs))).withColumn(
            f"{m}_forecast", F.greatest(F.lit(0.0), F.expm1("prediction"))).drop("features", "prediction", *inputs)
    return wanted


def forecast_product_demand(clean: DataFrame, days: int = 28) -> DemandForecast:
    """Orders and units of each product in the ``days`` after the latest line, and a test on the latest ``days``.

    The test learns from lines before the tested period only.
    """
    history = checkpointed(demand_by_period(clean, days))
    before = [F.col(f"{m}_1").cast("long").alias(f"{m}_before") for m in MEASURES]
    after = [F.col(m).alias(f"{m}_after") for m in MEASURES]
    estimates = [f"{m}_forecast" for m in MEASURES]
    tested = checkpointed(forecast(history, 0).select(
        "stock_code", before[0], before[1], after[0], after[1], *estimates))
    coming = forecast(history, -1).select("stock_code", *before, *estimates)

    def error(m: str, guess: str):
        return F.sum(F.abs(F.col(f"{m}_{guess}") - F.col(f"{m}_after")))

    errors = tested.agg(*[error(m, g).cast("double").alias(f"{m}_{g}") for m in MEASURES for g in ("forecast", "before")])
    quality = errors.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_forecast").alias("error"), F.col(f"{m}_before").alias("error_of_repeating"),
                 ratio(F.col(f"{m}_forecast"), F.col(f"{m}_before")).alias("ratio")) for m in MEASURES])))
    return DemandForecast(tested, coming, quality)
