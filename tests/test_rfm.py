"""RFM scoring: the segment rule, repartition invariance and plan shape."""

from __future__ import annotations

import itertools
from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators import cleaning, rfm
from tillroll.sources.tables import read_order_lines


def test_all_score_triples(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    labels = [r[0] for r in df.select(rfm.segment_of(F.col("r"), F.col("f"), F.col("m"))).collect()]
    assert Counter(labels) == {"Champion": 16, "Loyal": 41, "Potential": 34, "At Risk": 16, "Lost": 9, "New": 9}
    assert dict(zip(triples, labels))[(1, 5, 5)] == "Loyal"


def test_repartitioning_changes_nothing(spark, data_root):
    lines = read_order_lines(spark, f"{data_root}/sf0.01")
    a = sorted(tuple(r) for r in rfm.rfm_table(cleaning.clean_transactions(lines)).collect())
    b = sorted(tuple(r) for r in rfm.rfm_table(cleaning.clean_transactions(lines.repartition(3))).collect())
    assert a == b


def test_scores_are_monotone(spark, data_root):
    table = rfm.rfm_table(cleaning.clean_transactions(read_order_lines(spark, f"{data_root}/sf0.01"))).collect()
    by_m = sorted(table, key=lambda r: r["monetary"])
    assert all(a["m_score"] <= b["m_score"] for a, b in zip(by_m, by_m[1:]))
    by_r = sorted(table, key=lambda r: r["recency"])
    assert all(a["r_score"] >= b["r_score"] for a, b in zip(by_r, by_r[1:]))


def test_scoring_plan_stays_in_the_jvm(spark, data_root):
    table = rfm.rfm_table(cleaning.clean_transactions(read_order_lines(spark, f"{data_root}/sf0.001")))
    plan = table._jdf.queryExecution().executedPlan().toString()
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]:
        assert node not in plan


def test_caller_snapshot_can_make_recency_negative(spark):
    import datetime as dt

    clean = spark.createDataFrame(
        [("1", "A", dt.datetime(2024, 1, 10, 12), 5.0)],
        "customer_id string, invoice_no string, invoice_ts timestamp_ntz, amount double",
    )
    got = rfm.rfm_metrics(clean, snapshot=dt.datetime(2024, 1, 9)).first()
    assert got["recency"] == -2
