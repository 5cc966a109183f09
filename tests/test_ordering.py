"""Exact order statistics and quintile cuts against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.functions.ordering import exact_percentiles, quintile_thresholds


def bucket(p: int, n: int) -> int:
    return 1 if n == 1 else max(1, math.ceil(5 * (p - 1) / (n - 1)))


def rank_buckets(values: list[float]) -> list[int]:
    n = len(values)
    return [bucket(1 + sum(1 for w in values if w < v), n) for v in values]


def cut_buckets(spark, values: list[float]) -> list[int]:
    df = spark.createDataFrame([(float(v),) for v in values], "value double")
    hist = df.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    cuts = [r["value"] for r in quintile_thresholds(hist, ["value"], weight_col="n").collect()]
    return [1 + sum(1 for c in cuts if c < v) for v in values]


def test_quintiles_of_seven_values(spark):
    assert cut_buckets(spark, [1, 2, 3, 4, 5, 6, 7]) == [1, 1, 2, 3, 4, 5, 5]


def test_quintiles_with_a_large_tie(spark):
    values = [1, 1, 1, 1, 1, 1, 2, 3, 4, 5]
    assert cut_buckets(spark, values) == [1, 1, 1, 1, 1, 1, 4, 4, 5, 5]


def test_single_value_scores_one(spark):
    assert cut_buckets(spark, [42.0]) == [1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_quintiles_match_rank_formula(spark, seed):
    rng = random.Random(seed)
    values = [float(rng.randint(0, 12)) for _ in range(rng.randint(2, 60))]
    assert cut_buckets(spark, values) == rank_buckets(values)


def test_unique_positions_follow_text_order(spark):
    # Equal frequency: positions follow the id as text, so "10" comes before "9".
    ids = ["10", "11", "7", "8", "9"]
    df = spark.createDataFrame([(1, i) for i in ids], "frequency long, customer_id string")
    cuts = quintile_thresholds(df, ["frequency", "customer_id"], after=2).collect()
    cut_ids = [r["customer_id"] for r in sorted(cuts, key=lambda r: r["j"])]
    scores = [1 + sum(1 for c in cut_ids if i >= c) for i in ids]
    assert scores == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("seed", [5, 6])
def test_percentiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.round(rng.gamma(2.0, 3.0, size=500), 2)
    values[:40] = 1.25
    df = spark.createDataFrame([(float(v),) for v in values], "value double")
    got = exact_percentiles(df, "value", {"a": 0.01, "b": 0.25, "c": 0.5, "d": 0.99}).first()
    for name, p in {"a": 0.01, "b": 0.25, "c": 0.5, "d": 0.99}.items():
        assert got[name] == pytest.approx(np.quantile(values, p), rel=1e-12)


def test_weighted_percentiles_equal_expanded(spark):
    rows = [(1.0, 3), (2.0, 1), (5.0, 6)]
    df = spark.createDataFrame(rows, "value double, n long")
    got = exact_percentiles(df, "value", {"q": 0.3}, weight_col="n", count_name="rows").first()
    expanded = [v for v, n in rows for _ in range(n)]
    assert got["rows"] == 10
    assert got["q"] == pytest.approx(np.quantile(expanded, 0.3))


def test_percentiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([], "value double")
    got = exact_percentiles(df, "value", {"q": 0.5}, count_name="rows").collect()
    assert len(got) == 1 and got[0]["q"] is None


def test_grouped_percentiles(spark):
    rows = [("a", float(v)) for v in range(1, 6)] + [("b", 10.0), ("b", 20.0)]
    df = spark.createDataFrame(rows, "g string, value double")
    got = {r["g"]: r["m"] for r in exact_percentiles(df, "value", {"m": 0.5}, group_cols=["g"]).collect()}
    assert got == {"a": 3.0, "b": 15.0}


def test_many_values_matches_numpy(spark):
    rng = np.random.default_rng(12)
    values = np.round(rng.gamma(2.0, 3.0, size=700), 1)
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(values)], "value double, g int")
    got = exact_percentiles(df, "value", {"a": 0.01, "m": 0.5, "z": 0.99}).first()
    for name, p in {"a": 0.01, "m": 0.5, "z": 0.99}.items():
        assert got[name] == pytest.approx(np.quantile(values, p), rel=1e-12)
    grouped = {r["g"]: r["m"] for r in exact_percentiles(df, "value", {"m": 0.5}, group_cols=["g"]).collect()}
    for g in range(3):
        assert grouped[g] == pytest.approx(np.quantile(values[g::3], 0.5), rel=1e-12)


def test_many_values_matches_rank_formula(spark):
    rng = random.Random(21)
    values = [float(rng.randint(0, 40)) for _ in range(300)]
    assert cut_buckets(spark, values) == rank_buckets(values)


def test_cuts_are_not_joined_by_group_alone(spark):
    df = spark.range(1000).selectExpr("cast(id % 2 as string) as metric", "cast(id as double) as value")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = quintile_thresholds(df, ["value"], ["metric"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    rows_join = plan[:plan.index("pos_start")]
    assert "_part" in rows_join and plan.count("hashpartitioning(_part") >= 2
