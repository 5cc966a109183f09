"""Near-duplicate vectors by Euclidean p-stable hashing with exact cosine checks.

Normalized vectors are projected on random directions and quantized; vectors sharing all
quantized projections of a table meet in a bucket. Several tables catch what one misses. Pairs
in a bucket are compared by exact cosine, and a pair counts only in the first table where it
meets. Equal vectors collapse to one before hashing, so copies cost nothing.

The number of projections grows with the logarithm of the number of vectors, so that a vector meets
few unrelated ones however many there are, and the number of tables follows from the wanted recall.
Only ids and buckets are dealt for all tables; vectors travel to the buckets that hold several.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.grouped import compare_cells, whole_groups
from tillroll.session import checkpoint_root, ship_library

CELL_ROWS = 2048
SMALL_CELL = 16
BLOCK_ROWS = 256
PROJECTED_VALUES = 1_000_000


def chance_to_meet(distance: float, width: float) -> float:
    """Probability that one quantized random projection is equal for two points at this distance."""
    steps = width / distance
    return math.erf(steps / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * steps) * (1 - math.exp(-steps * steps / 2))


def hash_plan(rows: int, least_cosine: float, recall: float, width: float) -> tuple[int, int]:
    """Projections and tables for this many vectors.

    In each table at most a tenth of a vector, on average, is unrelated (orthogonal) to a given one and shares its
    bucket: a row that meets another carries its whole vector, which costs far more than a bucket number. A pair just
    at the least cosine meets in at least one table with probability ``recall``.
    """
    near = chance_to_meet(math.sqrt(max(2 - 2 * least_cosine, 1e-6)), width)
    far = chance_to_meet(math.sqrt(2), width)
    projections = max(4, math.ceil(math.log(10 * max(rows, 2)) / -math.log(far)))
    return projections, math.ceil(math.log(1 - recall) / math.log1p(-near ** projections))


def bucket_codes(vectors: np.ndarray, *, tables: int, projections: int, width: float, seed: int = 0) -> np.ndarray:
    """Per unit vector and table, a hash of its quantized projections.

    Vectors are projected a few at a time, so memory does not follow the number of tables.
    """
    rng = np.random.default_rng([seed, vectors.shape[1]])
    lines = rng.normal(size=(vectors.shape[1], tables * projections))
    shift = rng.uniform(0, width, tables * projections)
    mix = rng.integers(1, 1 << 62, projections, dtype=np.int64) | 1
    codes, rows = np.empty((len(vectors), tables), np.int64), max(1, PROJECTED_VALUES // (tables * projections))
    for first in range(0, len(vectors), rows):
        some = vectors[first:first + rows]
        steps = np.floor((some @ lines + shift) / width).astype(np.int64).reshape(len(some), tables, projections)
        with np.errstate(over="ignore"):
            codes[first:first + rows] = steps @ mix
    return codes


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the boolean matrix connects, no more than one per row."""
    left, links = set(range(len(linked))), []
    while left:
        front = [left.pop()]
        while front:
            node = front.pop()
            new = left.intersection(np.flatnonzero(linked[node]).tolist())
            left -= new
            front += new
            links += [(node, other) for other in new]
    return links


def _compare(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links within one cell: per vector the linked copies (its degree), and links that connect."""
    x = np.stack(rows["unit"].to_numpy())
    codes, table = np.stack(rows["codes"].to_numpy()), int(rows["slot"].iloc[0])
    part, copies = rows["part"].to_numpy(), rows["copies"].to_numpy()
    linked, degree = np.zeros((len(rows), len(rows)), bool), np.zeros(len(rows), np.int64)
    for first in range(0, len(rows), BLOCK_ROWS):
        a, b = np.nonzero(x[first:first + BLOCK_ROWS] @ x[first:].T >= least_cosine)
        a, b = a[a < b] + first, b[a < b] + first
        if rows["crosses"].iloc[0]:
            a, b = a[part[a] != part[b]], b[part[a] != part[b]]
        linked[a, b] = linked[b, a] = True
        # One table at a time: a group of near copies links nearly all pairs of its rows.
        for earlier in range(table):
            new = codes[a, earlier] != codes[b, earlier]
            a, b = a[new], b[new]
        degree += (np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))).astype(np.int64)
    ids = rows["vec_id"].to_numpy()
    links = spanning_links(linked)
    return pd.concat([
        pd.DataFrame({"a": ids, "b": -1, "links": degree, "is_link": False})[degree > 0],
        pd.DataFrame({"a": ids[[i for i, _ in links]], "b": ids[[j for _, j in links]], "links": 0, "is_link": True})])


def _compare_small(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """The same for many small cells at once: each row is set against those 1, 2, ... places after it in its cell."""
    x, codes = np.stack(rows["unit"].to_numpy()), np.stack(rows["codes"].to_numpy())
    cell, part, ids, copies = (rows[c].to_numpy() for c in ("cell", "part", "vec_id", "copies"))
    earlier = np.arange(codes.shape[1]) < rows["slot"].to_numpy()[:, None]
    crosses, found = rows["crosses"].to_numpy(), []
    for ahead in range(1, SMALL_CELL):
        a = np.flatnonzero(cell[:-ahead] == cell[ahead:])
        if not len(a):
            break
        b = a + ahead
        linked = (np.einsum("ij,ij->i", x[a], x[b]) >= least_cosine) & (~crosses[a] | (part[a] != part[b]))
        a, b = a[linked], b[linked]
        new = ~((codes[a] == codes[b]) & earlier[a]).any(axis=1)
        a, b = a[new], b[new]
        found += [pd.DataFrame({"a": ids[a], "b": -1, "links": copies[b], "is_link": False}),
                  pd.DataFrame({"a": ids[b], "b": -1, "links": copies[a], "is_link": False}),
                  pd.DataFrame({"a": ids[a], "b": ids[b], "links": 0, "is_link": True})]
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "links": [], "is_link": []})


def link_vectors(vectors: DataFrame, *, least_cosine: float = 0.93, recall: float = 0.99, width: float = 2.0) -> DataFrame:
    """Per vector: vec_id, n_links and component_id, comparing only vectors of equal label.

    ``vectors`` needs vec_id, embedding and label. Vectors that are null, empty, zero or hold a
    null or non-finite component, and those with null label, link with nothing. Repeated rows
    count as vectors of their own. Every bucket is compared whole: large ones in cells of two
    parts each. A pair just at ``least_cosine`` is found with probability ``recall``, closer ones more surely.
    An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_library(spark)
    double = F.col("embedding").cast("array<double>")
    finite = F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(double, lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "label", double.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = rows.where("usable").groupBy("label", "vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    projections, tables = hash_plan(distinct.count(), least_cosine, recall, width)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, some in batch.groupby(batch["vector"].map(len)):
                x = np.stack(some["vector"].to_numpy()).astype(float)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                codes = bucket_codes(x, tables=tables, projections=projections, width=width)
                yield pd.DataFrame({"vec_id": some["first_id"], "label": some["label"], "copies": some["copies"],
                                    "size": size, "unit": list(x), "codes": list(codes)})

    coded = distinct.mapInPandas(
        hashed, f"vec_id long, label {distinct.schema['label'].dataType.simpleString()}, copies long, size int, "
                "unit array<double>, codes array<long>").withColumn("vector_key", F.xxhash64("label", "unit")).checkpoint()
    met = coded.select("vec_id", "vector_key", "label", "size", F.posexplode("codes").alias("slot", "code")).select(
        "vec_id", "vector_key", "slot", F.xxhash64("slot", "code", "label", "size").alias("bucket"))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in whole_groups(batches, ["cell"]):
            size = groups.groupby("cell")["cell"].transform("size")
            for _, alike in groups[(size > 1) & (size <= SMALL_CELL)].groupby(groups["unit"].map(len)):
                yield _compare_small(alike, least_cosine)
            for _, cell in groups[size > SMALL_CELL].groupby("cell", sort=False):
                yield _compare(cell, least_cosine)

    sizes = met.groupBy("bucket").agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    cells = compare_cells(met, sizes, "bucket", "vec_id", CELL_ROWS).join(
        coded.select("vec_id", "vector_key", "copies", "unit", "codes"), ["vec_id", "vector_key"])
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(
        compared, "a long, b long, links long, is_link boolean").checkpoint()
    degrees = found.where("not is_link").groupBy("a").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("is_link").select("a", "b"))
    classes = distinct.join(degrees, F.col("first_id") == F.col("a"), "left").join(
        components, F.col("first_id") == F.col("id"), "left").select(
        F.col("label").alias("of_label"), F.col("vector").alias("of_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component_id", "first_id").alias("component"))
    same = F.col("usable") & (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector"))
    return rows.join(classes, same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
