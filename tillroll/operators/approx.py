"""Approximate variants for tables too large for exact answers: one pass,
bounded memory, with stated error.

* distinct customers per month: theta sketches, exact for months with few customers;
* quantiles: ``percentile_approx`` (Greenwald-Khanna style summaries merged
  across partitions; rank error at most n / accuracy);
* RFM scores from approximate quintile cut values;
* heavy products by units: Misra-Gries summaries built per partition and
  merged, giving upper estimates within U / (k + 1) of the truth, where U is
  the total units.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.operators.rfm import segment_of
from tillroll.operators.stats import rfm_series

DEFAULT_ACCURACY = 10_000


def approx_monthly_customers(clean: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct customers per month, from theta sketches.

    A sketch keeps up to 2^log_entries ids, so months with fewer customers are exact.
    """
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(customer_id, {log_entries}))")
    return clean.filter(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        sketch.cast("long").alias("customers_approx")).orderBy("year_month")


def approx_price_bounds(lines: DataFrame, low_p: float = 0.01, high_p: float = 0.99,
                        accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """rows_in (exact) and approximate low and high price percentiles, each a
    price of the eligible lines, in one aggregate."""
    eligible = lines.filter(cleaning.passes_row_rules())
    agg = eligible.agg(
        F.count(F.lit(1)).cast("long").alias("rows_in"),
        F.percentile_approx("unit_price", [low_p, high_p], accuracy).alias("_q"),
    )
    return agg.select(
        "rows_in", F.col("_q")[0].cast("double").alias("low"), F.col("_q")[1].cast("double").alias("high")
    )


def approx_rfm_medians(rfm: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate medians of recency, frequency and log monetary value."""
    long = rfm_series(rfm)
    return long.groupBy("metric").agg(
        F.percentile_approx("value", 0.5, accuracy).cast("double").alias("median_approx")
    )


def text_key(text: Column, start: int) -> Column:
    """A number that grows with text in code-point order, from six UTF-8 bytes after ``start``
    (six bytes fit a double exactly)."""
    hexed = F.rpad(F.hex(F.substring(F.encode(text, "UTF-8"), start + 1, 6)), 12, "0")
    return F.conv(hexed, 16, 10).cast("double")


def id_near(customers: DataFrame, position: int, count: int, close: int, accuracy: int) -> bytes:
    """An id prefix (UTF-8) near a 1-based position among ``count`` customers in id order.

    Narrows six bytes at a time until at most ``close`` ids share the prefix.
    """
    prefix = b""
    while True:
        key = text_key(F.col("customer_id"), len(prefix))
        share = min(1.0, max(0.0, (position - 1) / max(count - 1, 1)))
        cut = customers.agg(F.percentile_approx(key, share, accuracy)).first()[0]
        if cut is None:
            return prefix.rstrip(b"\0")
        prefix += int(cut).to_bytes(6, "big")
        below, count = customers.agg(F.count_if(key < cut), F.count_if(key == cut)).first()
        if count <= close or prefix.endswith(b"\0"):
            return prefix.rstrip(b"\0")
        customers, position = customers.filter(key == cut), position - below


def approx_rfm_scores(rfm_metrics: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Scores and segments from approximate quintile cut values.

    Recency and monetary cuts are ``percentile_approx`` values at 20..80 %.
    Frequency cuts follow the (frequency, customer_id) order: an approximate
    quantile gives each cut's frequency, and the cut among the customers who
    share it is an id found near the remaining position.
    """
    m = rfm_metrics.select("customer_id", "recency", "frequency", "monetary")
    probs = [0.2, 0.4, 0.6, 0.8]
    rm = m.agg(
        F.percentile_approx("recency", probs, accuracy).alias("r"),
        F.percentile_approx("monetary", probs, accuracy).alias("m"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    n = rm["n"]
    places = [place for j in range(1, 5) if n and (place := (j * (n - 1)) // 5 + 2) <= n]
    cuts: list[tuple[int, bytes]] = []
    if places:
        shares = [(place - 1) / max(n - 1, 1) for place in places]
        found = m.agg(F.percentile_approx("frequency", shares, accuracy)).first()[0]
        counts = m.agg(*[c for f in found for c in (F.count_if(F.col("frequency") < f), F.count_if(F.col("frequency") == f))]).first()
        for i, (place, f) in enumerate(zip(places, found, strict=True)):
            before, tied = counts[2 * i], counts[2 * i + 1]
            cuts.append((f, id_near(m.filter(F.col("frequency") == f), place - before, tied, n // accuracy + 1, accuracy)))
    rec, mon, freq = F.col("recency"), F.col("monetary"), F.col("frequency")
    id_bytes = F.encode(F.col("customer_id"), "UTF-8")

    def count_true(conds: list[Column]) -> Column:
        total = F.lit(0)
        for c in conds:
            total = total + F.when(c, 1).otherwise(0)
        return total

    r_cuts = list(rm["r"] or [])
    m_cuts = list(rm["m"] or [])
    r_score = 6 - (1 + count_true([F.lit(float(v)) < rec for v in r_cuts]))
    m_score = 1 + count_true([F.lit(float(v)) < mon for v in m_cuts])
    f_score = 1 + count_true([
        (freq > F.lit(f)) | ((freq == F.lit(f)) & (id_bytes >= F.lit(bytearray(start))))
        for f, start in cuts
    ])
    scored = m.select(
        "customer_id",
        r_score.cast("int").alias("r_score"),
        f_score.cast("int").alias("f_score"),
        m_score.cast("int").alias("m_score"),
    )
    return scored.withColumn("rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")) \
        .withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        removed = 0
        for pdf in batches:
            if pdf.empty:
                continue
            batch = pdf.groupby("stock_code", sort=False)["quantity"].sum().astype("int64")
            counters = counters.add(batch, fill_value=0).astype("int64")
            if len(counters) > k:
                # Codes that reach zero stay among the k, so equal codes never cancel out.
                counters = counters.sort_index().nlargest(k + 1)
                cut = int(counters.iloc[-1])
                counters = counters.iloc[:k] - cut
                removed += cut
        out = pd.DataFrame({"stock_code": counters.index.astype(object), "units": counters.values,
                            "removed": 0})
        yield pd.concat([out, pd.DataFrame({"stock_code": [None], "units": [0], "removed": [removed]})])

    return summarize


def approx_top_products_by_units(clean: DataFrame, n: int = 10, k: int = 2_000) -> DataFrame:
    """The n codes with the highest estimated units.

    Each partition keeps at most ``k`` Misra-Gries counters (memory bounded by
    ``k``) and reports how much it subtracted. Summed over partitions, counter
    plus the total subtracted is an upper estimate within U / (k + 1) of the
    true units.
    """
    from tillroll.session import ship_library

    ship_library(clean.sparkSession)
    rows = clean.filter(F.col("stock_code").isNotNull()).select("stock_code", F.col("quantity").cast("long"))
    summaries = rows.mapInPandas(_misra_gries(k), "stock_code string, units long, removed long")
    # The row without a code holds what was subtracted. It sorts first and joins the n best codes.
    top = summaries.groupBy("stock_code").agg(F.sum("units").alias("units"), F.sum("removed").alias("removed")).orderBy(
        F.col("stock_code").isNotNull(), F.desc("units"), "stock_code").limit(n + 1)
    estimate = F.col("units") + F.sum("removed").over(Window.partitionBy())
    return top.select("stock_code", estimate.cast("long").alias("units_estimate")).filter(
        F.col("stock_code").isNotNull()).orderBy(F.desc("units_estimate"), "stock_code")
