"""Silhouettes, inertia and K-Means laws."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import clustering

SCHEMA = "customer_id string, z_recency double, z_frequency double, z_monetary double, label int"


def points(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_one_feature_hand_case(spark):
    df = points(spark, [("a", 0.0, 0.0, 0.0, 0), ("b", 1.0, 0.0, 0.0, 0), ("c", 4.0, 0.0, 0.0, 1),
                        ("d", 5.0, 0.0, 0.0, 1)])
    sil = clustering.euclidean_silhouette(df, "label").first()
    assert (sil["sample_size"], sil["segments"]) == (4, 2)
    assert sil["silhouette"] == pytest.approx(0.7460, abs=1e-4)
    inertia = clustering.group_inertia(df, "label").agg(F.sum("inertia")).first()[0]
    assert inertia == pytest.approx(1.0)


def brute_silhouette(rows, squared: bool):
    xs = np.array([r[1:4] for r in rows])
    labels = [r[4] for r in rows]
    out = []
    for i, li in enumerate(labels):
        d = ((xs - xs[i]) ** 2).sum(axis=1)
        d = d if squared else np.sqrt(d)
        own = [d[j] for j in range(len(rows)) if labels[j] == li and j != i]
        if not own:
            out.append(0.0)
            continue
        a = float(np.mean(own))
        b = min(float(np.mean([d[j] for j in range(len(rows)) if labels[j] == lj]))
                for lj in set(labels) if lj != li)
        out.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def random_rows(seed: int, n: int = 80):
    rng = random.Random(seed)
    return [(f"c{i}", rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1), rng.randint(0, 2)) for i in range(n)]


def test_squared_silhouette_matches_brute_force(spark):
    rows = random_rows(3)
    got = clustering.squared_silhouette(points(spark, rows), "label").first()
    assert got["customers"] == len(rows)
    assert got["silhouette"] == pytest.approx(brute_silhouette(rows, squared=True), rel=1e-9)


def test_euclidean_silhouette_matches_brute_force(spark):
    rows = random_rows(4)
    got = clustering.euclidean_silhouette(points(spark, rows), "label").first()
    assert got["silhouette"] == pytest.approx(brute_silhouette(rows, squared=False), rel=1e-9)


def test_sample_takes_smallest_hashes(spark):
    rows = random_rows(5, 30)
    sample = clustering.euclidean_silhouette(points(spark, rows), "label", sample_size=10).first()
    assert sample["sample_size"] == 10


def test_kmeans_recovers_blobs(spark):
    rng = random.Random(11)
    centres = [(-4.0, 0.0, 0.0), (0.0, 4.0, 0.0), (0.0, 0.0, 4.0)]
    rows = [(f"c{i}", *[c + rng.gauss(0, 0.3) for c in centres[i % 3]], i % 3) for i in range(150)]
    features = points(spark, rows).drop("label")
    labelled = clustering.kmeans_clusters(features, k=3, n_init=3, max_iter=50).collect()
    by_truth = {}
    for row, truth in zip(sorted(labelled, key=lambda r: int(r["customer_id"][1:])), [r[4] for r in rows]):
        by_truth.setdefault(truth, set()).add(row["cluster"])
    assert all(len(v) == 1 for v in by_truth.values())
    # Clusters are numbered by ascending centroid z_monetary: the blob at z_monetary = 4 is last.
    assert by_truth[2] == {2}
    # Each point is no farther from its own cluster mean than from any other.
    xs = np.array([[r["z_recency"], r["z_frequency"], r["z_monetary"]] for r in labelled])
    lab = np.array([r["cluster"] for r in labelled])
    means = np.array([xs[lab == c].mean(axis=0) for c in range(3)])
    d = ((xs[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(xs)), lab] <= d.min(axis=1) + 1e-6)


def test_features_are_standardized(spark, data_root):
    from tillroll.operators import cleaning, rfm
    from tillroll.sources.tables import read_order_lines

    scored = rfm.rfm_table(cleaning.clean_transactions(read_order_lines(spark, f"{data_root}/sf0.01")))
    feats = clustering.cluster_features(scored).toPandas()
    for c in clustering.FEATURES:
        assert feats[c].mean() == pytest.approx(0.0, abs=1e-9)
        assert feats[c].var(ddof=0) == pytest.approx(1.0, rel=1e-9)


def test_sweep_laws(spark):
    rows = random_rows(8, 60)
    features = points(spark, rows).drop("label")
    sweep = clustering.kmeans_sweep(features, ks=[2, 3], n_init=2, max_iter=30)
    table = {r["k"]: r for r in sweep.table.collect()}
    xs = np.array([r[1:4] for r in rows])
    total = float(((xs - xs.mean(axis=0)) ** 2).sum())
    for k, row in table.items():
        assert row["inertia"] <= total + 1e-9
        assert -1 <= row["silhouette"] <= 1
    best = clustering.best_k(sweep.table).first()
    assert best["silhouette"] == max(r["silhouette"] for r in table.values())
    assert math.isfinite(best["silhouette"])


def test_no_customers_gives_no_clusters(spark):
    empty = points(spark, []).drop("label")
    assert clustering.kmeans_clusters(empty, k=4, n_init=2).count() == 0
    sweep = clustering.kmeans_sweep(empty, ks=[2, 3], n_init=1).table.collect()
    assert [(r["k"], r["inertia"], r["silhouette"]) for r in sweep] == [(2, None, None), (3, None, None)]


def test_few_tasks_hold_the_feature_vectors(spark, monkeypatch):
    features = spark.range(0, 90, 1, 30).selectExpr("id AS customer_id", *[f"id * 1.0D AS {c}" for c in clustering.FEATURES])
    for rows, tasks in [(1_000_000, 1), (40, 3)]:
        monkeypatch.setattr(clustering, "ROWS_PER_TASK", rows)
        vectors = clustering._assemble(features)
        assert (vectors.count(), vectors.rdd.getNumPartitions()) == (90, tasks)
        vectors.unpersist()
