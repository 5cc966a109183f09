"""Checking the rule-based segments in feature space, and K-Means clustering.

Features are ln(1 + x) of raw recency, frequency and monetary value,
standardized with the population deviation. K-Means uses MLlib: the seeded
starts of a fit (and the fits of a sweep over k) run as concurrent Spark jobs
from a driver thread pool, over cached features. The best start is kept, and
clusters are numbered by ascending centroid (z_monetary, z_frequency,
z_recency).

Silhouettes: the Euclidean one is computed on a fixed sample of at most 1,000
customers (smallest MD5 of the id), as a broadcast self-join of the sample.
The squared-Euclidean one covers all customers in linear time from
per-cluster sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio, rnd
from tillroll.session import checkpointed

FEATURES = ["z_recency", "z_frequency", "z_monetary"]
ROWS_PER_TASK = 1_000_000


LOG_NAMES = ["recency", "frequency", "monetary"]


def log_features(rfm: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """ln(1 + x) of raw recency, frequency and monetary value (not the scores).

    A negative recency, possible only with a caller's snapshot, raises an error.
    """
    keep = [c for c in keep if c != "customer_id"]
    return rfm.select(
        "customer_id",
        *keep,
        F.when(F.col("recency") < 0, F.raise_error(F.lit("negative recency: snapshot precedes a purchase")))
        .otherwise(F.log1p(F.col("recency").cast("double")))
        .alias("l_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("l_frequency"),
        F.log1p(F.col("monetary").cast("double")).alias("l_monetary"),
    )


def standardize_features(logged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """z = (x - mean) / population sd per feature, 0 for a constant feature.

    Mean and deviation are one aggregate, joined back as a one-row broadcast.
    """
    keep = [c for c in keep if c != "customer_id"]
    moments = logged.agg(
        *[F.avg(f"l_{n}").alias(f"mu_{n}") for n in LOG_NAMES],
        *[F.stddev_pop(f"l_{n}").alias(f"sd_{n}") for n in LOG_NAMES],
    )
    joined = logged.crossJoin(F.broadcast(moments))
    return joined.select(
        "customer_id",
        *[
            F.when(F.col(f"sd_{n}") == 0, F.lit(0.0))
            .otherwise((F.col(f"l_{n}") - F.col(f"mu_{n}")) / F.col(f"sd_{n}"))
            .alias(f"z_{n}")
            for n in LOG_NAMES
        ],
        *keep,
    )


def cluster_features(rfm: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """customer_id, the three standardized log features, then ``keep`` columns."""
    return standardize_features(log_features(rfm, keep), keep)


def _assemble(features: DataFrame) -> DataFrame:
    """Cached feature vectors, ROWS_PER_TASK in each partition.

    Every step of every start sends a report of each task to the driver. Starts run side by side, so few
    tasks for each still keep all cores busy.
    """
    from pyspark.ml.feature import VectorAssembler

    tasks = max(1, -(-features.count() // ROWS_PER_TASK))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features.select(*FEATURES)).coalesce(tasks).persist()


def _fit_one(vectors: DataFrame, k: int, seed: int, max_iter: int, tol: float):
    from pyspark.ml.clustering import KMeans

    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features").fit(vectors)
    centers = [[float(v) for v in c] for c in model.clusterCenters()]
    return k, seed, float(model.summary.trainingCost), centers


def fit_starts(vectors: DataFrame, ks: list[int], n_init: int = 10, seed: int = 42,
               max_iter: int = 300, parallelism: int = 8, tol: float = 0.0) -> dict[int, list[list[float]]]:
    """Best start's centers per k, from ``n_init`` seeded starts each (seeds
    ``seed``, ``seed + 1``, ...), run as concurrent jobs. Lowest cost wins,
    then the lowest seed. With ``tol=0`` a start runs until no center moves
    (or ``max_iter``)."""
    if vectors.isEmpty():
        return {k: [] for k in ks}
    tasks = [(k, seed + i) for k in ks for i in range(n_init)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        results = list(pool.map(lambda t: _fit_one(vectors, t[0], t[1], max_iter, tol), tasks))
    best: dict[int, tuple[float, int, list[list[float]]]] = {}
    for k, s, cost, centers in results:
        if k not in best or (cost, s) < (best[k][0], best[k][1]):
            best[k] = (cost, s, centers)
    return {k: v[2] for k, v in best.items()}


def _sq_dist(center: list[float]) -> Column:
    total = F.lit(0.0)
    for name, c in zip(FEATURES, center):
        total = total + (F.col(name) - F.lit(float(c))) * (F.col(name) - F.lit(float(c)))
    return total


def nearest_center(centers: list[list[float]]) -> Column:
    """Index of the nearest center (lowest index on ties), as a JVM expression;
    null when there are no centers (no customers to fit)."""
    if not centers:
        return F.lit(None).cast("int")
    dists = [_sq_dist(c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    label = F.lit(len(centers) - 1)
    for i in reversed(range(len(centers) - 1)):
        label = F.when(dists[i] == best, F.lit(i)).otherwise(label)
    return label.cast("int")


def _order_centers(centers: list[list[float]]) -> list[list[float]]:
    # Number clusters by ascending centroid z_monetary, then z_frequency, then z_recency.
    return sorted(centers, key=lambda c: (c[2], c[1], c[0]))


def label_with(features: DataFrame, centers: list[list[float]]) -> DataFrame:
    """features plus ``cluster``, the nearest of the ordered centers."""
    return features.withColumn("cluster", nearest_center(_order_centers(centers)))


def kmeans_clusters(features: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42,
                    max_iter: int = 300) -> DataFrame:
    """customer_id and cluster 0..k-1 from the best of ``n_init`` K-Means starts."""
    features = checkpointed(features)
    vectors = _assemble(features)
    centers = fit_starts(vectors, [k], n_init, seed, max_iter)[k]
    vectors.unpersist()
    return label_with(features, centers)


def group_inertia(features: DataFrame, label_col: str) -> DataFrame:
    """Per label: customers and the sum of squared distances to the label's mean.

    Means are a small table, one row per label (segments or clusters).
    """
    means = features.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"mu_{c}") for c in FEATURES]
    )
    dev = F.lit(0.0)
    for c in FEATURES:
        dev = dev + (F.col(c) - F.col(f"mu_{c}")) * (F.col(c) - F.col(f"mu_{c}"))
    joined = features.join(F.broadcast(means), label_col)
    return joined.groupBy(label_col).agg(
        F.first("customers").cast("long").alias("customers"), F.sum(dev).alias("inertia")
    )


def cluster_inertia(features: DataFrame, label_col: str = "cluster") -> DataFrame:
    """Sum of squared distances of every customer to its label's mean (one row)."""
    return group_inertia(features, label_col).agg(F.sum("inertia").alias("inertia"))


def silhouette_sample(features: DataFrame, sample_size: int = 1000) -> DataFrame:
    """The customers with the smallest lower-case hex MD5 of their id."""
    return features.orderBy(F.md5(F.col("customer_id").cast("string")), "customer_id").limit(sample_size)


def euclidean_silhouette(features: DataFrame, label_col: str, sample_size: int = 1000) -> DataFrame:
    """One row: sample_size, segments (labels in the sample) and the mean
    Euclidean silhouette of the sample; null with fewer than two labels."""
    sample = checkpointed(silhouette_sample(features, sample_size).select(
        "customer_id", F.col(label_col).alias("label"), *FEATURES
    ))
    other = sample.select(
        F.col("customer_id").alias("o_id"), F.col("label").alias("o_label"),
        *[F.col(c).alias(f"o_{c}") for c in FEATURES],
    )
    sq = F.lit(0.0)
    for c in FEATURES:
        sq = sq + (F.col(c) - F.col(f"o_{c}")) * (F.col(c) - F.col(f"o_{c}"))
    # The sample has at most sample_size rows, so the pair table is bounded.
    pairs = sample.crossJoin(F.broadcast(other)).filter(F.col("customer_id") != F.col("o_id"))
    per = pairs.groupBy("customer_id", "label", "o_label").agg(F.avg(F.sqrt(sq)).alias("mean_d"))
    per_point = per.groupBy("customer_id", "label").agg(
        F.max(F.when(F.col("o_label") == F.col("label"), F.col("mean_d"))).alias("a"),
        F.min(F.when(F.col("o_label") != F.col("label"), F.col("mean_d"))).alias("b"),
    )
    points = sample.select("customer_id", "label").join(per_point, ["customer_id", "label"], "left")
    s = (
        F.when(F.col("a").isNull(), F.lit(0.0))
        .when((F.col("a") == 0) & (F.col("b") == 0), F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b")))
    )
    agg = points.agg(
        F.count(F.lit(1)).cast("long").alias("sample_size"),
        F.count_distinct("label").cast("long").alias("segments"),
        F.avg(s).alias("_s"),
    )
    return agg.select(
        "sample_size", "segments", F.when(F.col("segments") >= 2, F.col("_s")).alias("silhouette")
    )


def squared_silhouette(features: DataFrame, label_col: str) -> DataFrame:
    """One row: customers and the mean silhouette with squared Euclidean
    distance over all customers, from per-label sums in linear time.

    For a point x and label c with n members, sum S and sum of squared norms Q,
    the summed squared distance to the members is Q - 2 x.S + n |x|^2.
    """
    norm2 = F.lit(0.0)
    for c in FEATURES:
        norm2 = norm2 + F.col(c) * F.col(c)
    stats = features.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(f"s_{c}") for c in FEATURES],
        F.sum(norm2).alias("q"),
    )
    # One struct per label: a short array (six segments or k clusters).
    packed = stats.agg(
        F.collect_list(
            F.struct(F.col(label_col).alias("label"), "n", *[f"s_{c}" for c in FEATURES], "q")
        ).alias("labels")
    )
    pts = features.select(F.col(label_col).alias("label"), *FEATURES, norm2.alias("x2")).crossJoin(
        F.broadcast(packed)
    )

    def summed(s: Column) -> Column:
        dot = F.lit(0.0)
        for c in FEATURES:
            dot = dot + F.col(c) * s[f"s_{c}"]
        total = s["q"] - 2 * dot + s["n"] * F.col("x2")
        # What is left of equal points after rounding is no distance.
        return F.when(total > 1e-12 * (s["q"] + s["n"] * F.col("x2")), total).otherwise(0.0)

    own = F.filter("labels", lambda s: s["label"] == F.col("label"))[0]
    a = F.when(own["n"] > 1, summed(own) / (own["n"] - 1))
    b = F.array_min(
        F.transform(F.filter("labels", lambda s: s["label"] != F.col("label")), lambda s: summed(s) / s["n"])
    )
    scored = pts.select(
        F.size("labels").alias("labels_n"),
        F.when(a.isNull(), F.lit(0.0))
        .when((a == 0) & (b == 0), F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
        .alias("s"),
    )
    agg = scored.agg(F.count(F.lit(1)).cast("long").alias("customers"), F.avg("s").alias("_s"),
                     F.max("labels_n").alias("_labels"))
    return agg.select("customers", F.when(F.col("_labels") >= 2, F.col("_s")).alias("silhouette"))


@dataclass
class Sweep:
    """Result of a sweep over k: one row per k and each k's labelled customers."""

    table: DataFrame
    labelled: dict[int, DataFrame]
    features: DataFrame


def kmeans_sweep(features: DataFrame, ks: range | list[int] = range(2, 9), n_init: int = 10, seed: int = 42,
                 max_iter: int = 300, sample_size: int = 1000) -> Sweep:
    """Inertia and Euclidean silhouette (sampled) of the best K-Means fit per k.

    Feature vectors stay cached across all fits and are released after the
    last; every start of every k runs as a concurrent job.
    """
    spark = features.sparkSession
    features = checkpointed(features)
    vectors = _assemble(features)
    best = fit_starts(vectors, list(ks), n_init, seed, max_iter)
    vectors.unpersist()
    # The silhouette sample depends on customer ids only: take it once.
    sample = checkpointed(silhouette_sample(features, sample_size))

    def finish(k: int):
        centers = best[k]
        lab = label_with(features, centers)
        inertia = group_inertia(lab, "cluster").agg(F.sum("inertia")).first()[0]
        sil = euclidean_silhouette(label_with(sample, centers), "cluster", sample_size).first()["silhouette"]
        return k, lab, (k, float(inertia) if inertia is not None else None, sil)

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(list(ks))))) as pool:
        done = list(pool.map(finish, list(ks)))
    labelled = {k: lab for k, lab, _ in done}
    rows = [row for _, _, row in sorted(done, key=lambda d: d[0])]
    table = spark.createDataFrame(rows, "k int, inertia double, silhouette double")
    return Sweep(table=table, labelled=labelled, features=features)


def best_k(sweep_table: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The smallest k with the highest silhouette, and whether it exceeds ``threshold``."""
    top = sweep_table.filter(F.col("silhouette").isNotNull()).orderBy(F.desc("silhouette"), F.asc("k")).limit(1)
    return top.select("k", "silhouette", (F.col("silhouette") > threshold).alias("reasonable"))


def cluster_profile(labelled_rfm: DataFrame) -> DataFrame:
    """Per cluster: customers and mean R, F, M and total score (2 dp)."""
    return (
        labelled_rfm.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).cast("long").alias("customers"),
            rnd(F.avg("recency"), 2).alias("avg_recency"),
            rnd(F.avg("frequency"), 2).alias("avg_frequency"),
            rnd(F.avg("monetary"), 2).alias("avg_monetary"),
            rnd(F.avg("rfm_score"), 2).alias("avg_rfm_score"),
        )
        .orderBy("cluster")
    )


def segment_cluster_pairs(labelled_rfm: DataFrame) -> DataFrame:
    return labelled_rfm.groupBy("segment", "cluster").agg(F.count(F.lit(1)).alias("n"))


def segment_cluster_crosstab(labelled_rfm: DataFrame, k: int = 4) -> DataFrame:
    """Share of each segment's customers in each cluster 0..k-1 (3 dp), empty pairs 0."""
    pairs = segment_cluster_pairs(labelled_rfm)
    totals = pairs.groupBy("segment").agg(F.sum("n").alias("total"))
    grid = totals.withColumn("cluster", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    return (
        grid.join(pairs, ["segment", "cluster"], "left")
        .select(
            "segment",
            F.col("cluster").cast("int").alias("cluster"),
            rnd(ratio(F.coalesce(F.col("n"), F.lit(0)), F.col("total")), 3).alias("share"),
        )
        .orderBy("segment", "cluster")
    )


def segment_agreement(labelled_rfm: DataFrame) -> DataFrame:
    """Each segment's dominant cluster (lowest on ties), its share and whether it exceeds half."""
    pairs = segment_cluster_pairs(labelled_rfm)
    w = Window.partitionBy("segment")
    ranked = pairs.select(
        "*",
        F.sum("n").over(w).alias("total"),
        F.row_number().over(w.orderBy(F.desc("n"), F.asc("cluster"))).alias("_rank"),
    ).filter(F.col("_rank") == 1)
    share = ratio(F.col("n"), F.col("total"))
    return ranked.select(
        "segment",
        F.col("cluster").cast("int").alias("dominant_cluster"),
        rnd(share, 3).alias("share"),
        (share > 0.5).alias("agrees"),
    ).orderBy("segment")


@dataclass
class Validation:
    """Segments checked with K-Means: labelled customers, sweep, profile, summary row."""

    labelled: DataFrame
    sweep: DataFrame
    profile: DataFrame
    summary: DataFrame


def validate_segments(rfm: DataFrame, k: int = 4, ks: range | list[int] = range(2, 9), n_init: int = 10,
                      seed: int = 42, max_iter: int = 300, sample_size: int = 1000) -> Validation:
    """Sweep k, reuse the sweep's fit for ``k``, label customers and profile clusters."""
    features = cluster_features(rfm, keep=rfm.columns)
    sweep = kmeans_sweep(features, ks, n_init, seed, max_iter, sample_size)
    if k not in sweep.labelled:
        raise ValueError(f"k={k} is outside the sweep {list(ks)}")
    labelled = sweep.labelled[k].select(*rfm.columns, "cluster")
    chosen = sweep.table.filter(F.col("k") == k).select("k", "inertia", "silhouette")
    best = best_k(sweep.table).select(F.col("k").alias("best_k"))
    summary = chosen.join(best, F.lit(True), "left").select(
        F.col("k").cast("int").alias("k"), "inertia", "silhouette",
        F.col("best_k").cast("int").alias("best_k"),
        (F.col("silhouette") > 0.3).alias("reasonable"),
    )
    return Validation(labelled=labelled, sweep=sweep.table, profile=cluster_profile(labelled), summary=summary)
