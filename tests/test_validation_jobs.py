"""Cluster reports on fixed labels, silhouettes of equal points, released storage, funnel plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import clustering, funnel, rfm
from tillroll.streaming.sinks import KeyedTable


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up customers: segment A sits in cluster 0 but for one, B is split evenly."""
    rows = [("1", 10, 1, 5.0, 6, "A", 0), ("2", 20, 2, 15.0, 8, "A", 0), ("3", 30, 3, 25.0, 9, "A", 1),
            ("4", 40, 4, 35.0, 3, "B", 1), ("5", 50, 5, 45.0, 4, "B", 0)]
    return spark.createDataFrame(
        rows, "customer_id string, recency int, frequency long, monetary double, rfm_score int, segment string, cluster int")


def test_cluster_profile(labelled):
    assert [tuple(r) for r in clustering.cluster_profile(labelled).collect()] == [
        (0, 3, 26.67, 2.67, 21.67, 6.0), (1, 2, 35.0, 3.5, 30.0, 6.0)]


def test_crosstab_and_agreement(labelled):
    assert [tuple(r) for r in clustering.segment_cluster_crosstab(labelled, k=3).collect()] == [
        ("A", 0, 0.667), ("A", 1, 0.333), ("A", 2, 0.0), ("B", 0, 0.5), ("B", 1, 0.5), ("B", 2, 0.0)]
    assert [tuple(r) for r in clustering.segment_agreement(labelled).collect()] == [
        ("A", 0, 0.667, True), ("B", 0, 0.5, False)]


def test_squared_silhouette_of_equal_points_is_zero(spark):
    points = spark.range(12).select(
        (F.col("id") % 2).alias("segment"), F.lit(0.1).alias("z_recency"), F.lit(0.7).alias("z_frequency"),
        F.lit(-1.3).alias("z_monetary"))
    assert clustering.squared_silhouette(points, "segment").first()["silhouette"] == 0


def test_scoring_and_clustering_hold_no_storage(spark):
    lines = spark.range(60).selectExpr(
        "cast(id % 20 as string) as customer_id", "cast(id as string) as invoice_no", "cast(id * 1.5 as double) as amount",
        "timestamp_ntz'2024-01-01' + make_dt_interval(cast(id as int)) as invoice_ts")
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    scored = rfm.rfm_table(lines)
    checked = clustering.validate_segments(scored, k=2, ks=[2, 3], n_init=2)
    assert checked.labelled.count() == 20 and checked.summary.first()["k"] == 2
    sweep = {r["k"]: r for r in checked.sweep.collect()}
    assert checked.summary.first()["inertia"] == sweep[2]["inertia"] >= sweep[3]["inertia"]
    assert sum(r["customers"] for r in checked.profile.collect()) == 20
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= before


def test_measured_funnel_scans_each_stage_once(spark, tmp_path):
    times = [dt.datetime(2024, 1, 1, h) for h in range(5)]
    rows = [(f"s{s}", stage, t) for s in range(3) for stage, t in list(zip(funnel.STAGES, times, strict=True))[:s + 3]]
    spark.createDataFrame(rows, "session_id string, event_type string, event_ts timestamp_ntz").write.parquet(f"{tmp_path}/e")
    counts = funnel.funnel_from_events(spark.read.parquet(f"{tmp_path}/e"))
    assert counts._jdf.queryExecution().executedPlan().toString().count("FileScan") <= 5
    assert [r["users"] for r in counts.orderBy("stage_no").collect()] == [3, 3, 3, 2, 1]


def test_keyed_table_merges_replays_and_deletes(spark, tmp_path):
    schema = spark.createDataFrame([], "k string, v int").schema
    for parts in (1, 3):
        table = KeyedTable(f"{tmp_path}/t{parts}", ["k"], schema, parts)

        def rows(*pairs):
            return spark.createDataFrame(list(pairs), schema)

        def now(before=None):
            return {r.k: r.v for r in table.current(spark, before).collect()}

        assert now() == {}
        table.upsert(rows(("a", 1), ("b", 1), (None, 1)), 0)
        for _ in range(2):
            table.upsert(rows(("a", 2), (None, 3)), 1, deleted=rows(("b", 0)).select("k"))
            assert now() == {"a": 2, None: 3} and now(1) == {"a": 1, "b": 1, None: 1}
        table.upsert(rows(), 2, deleted=rows(("a", 0), (None, 0)).select("k"))
        assert now() == {}
        files = table._newest(spark).select("part", "batch_id").distinct()
        assert files.count() <= parts
