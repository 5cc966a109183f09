"""Size-aware Jaccard join of texts as sets of word n-grams.

Small sets enumerate their subsets of the sizes that a partner must share: equal subsets prove
the link. Large sets go to inverted lists of their rarest n-grams; any two similar sets share
one of those. The size where lists become cheaper than subsets follows from the mean list length.

Lists are scanned inside tasks with a compact sketch that bounds the difference of two sets, so
pairs that cannot link are never written out. A first scan proposes only enough pairs to
connect each list; a second one proposes every remaining pair between different groups. All
proposed pairs are checked on the full sets, so no link between groups is lost, and groups of
thousands of near copies cost about as many checks as they have members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.grouped import checked_broadcast, compare_cells, small_batches, whole_groups
from tillroll.session import checkpoint_root, ship_library

SUBSET_SPARES = (0, 1, 2)
SKETCH_WORDS = 8
CELL_ROWS = 2048
BLOCK_ROWS = 256
SMALL_CELL = 8
CHUNK_BYTES = 500_000
COUNT_BITS = 18
LEAST_HASHES = 1024
MULTIPLY = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finalizer of a common hash function)."""
    x = (x ^ (x >> np.uint64(30))) * MULTIPLY[1]
    x = (x ^ (x >> np.uint64(27))) * MULTIPLY[2]
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its word n-grams, A-Z in lower case.

    A text of fewer words is one n-gram; without words its set is empty.
    """
    blobs = [b"" if t is None else t.encode().lower() for t in texts]
    data = np.frombuffer(b" ".join([b"", *blobs, b""]), np.uint8)
    blank = SPACE[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in texts]
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    inside = np.flatnonzero(~blank)
    lengths = ends - starts
    place = np.arange(len(inside)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), MULTIPLY[0]))
    words = mix(np.add.reduceat(BYTE_VALUES[data[inside]] * powers[place], np.cumsum(lengths) - lengths))
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(b) + 1 for b in blobs)]))
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        own = words[first:last]
        n = min(width, len(own))
        sums = np.full(max(0, len(own) - n + 1) if n else 0, n, np.uint64)
        for k in range(n):
            sums = sums * MULTIPLY[0] + own[k:k + len(sums)]
        sets.append(np.unique(mix(sums)))
    return sets


def chunks(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Pieces of a frame with about CHUNK_BYTES of text each, as hashing needs several times that."""
    size = frame["text"].str.len().fillna(0).cumsum() // CHUNK_BYTES
    for _, piece in frame.groupby(size, sort=False):
        yield piece


def spare(size: int, percent: int) -> int:
    """How many elements of a set of this size a linked set may lack."""
    return (100 - percent) * size // 100


def largest_size(lacking: int, percent: int) -> int:
    """The largest set of which a linked set lacks at most so many elements."""
    return -(-100 * (lacking + 1) // (100 - percent)) - 1


def subset_count(size: int, percent: int) -> int:
    return sum(comb(size, k) for k in range(spare(size, percent) + 1))


def subset_keys(own: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """(key, size) of each subset that lacks at most the spare number of elements."""
    total, values = own.sum(), own
    out = []
    for lacking in range(spare(len(own), percent) + 1):
        left = [total - sum((values[i] for i in gone), np.uint64(0)) for gone in combinations(range(len(own)), lacking)]
        keys = mix(np.array(left, np.uint64) * MULTIPLY[0] + np.uint64(len(own) - lacking))
        out += [(k, len(own) - lacking) for k in keys.view(np.int64).tolist()]
    return out


def sketch(own: np.ndarray) -> bytes:
    """Parities of hash buckets, at least as many as elements.

    Two sketches of one length differ in no more bits than their sets in elements.
    """
    buckets = 64 * SKETCH_WORDS << max(0, (len(own) - 1) // (64 * SKETCH_WORDS)).bit_length()
    bits = np.bincount((own % np.uint64(buckets)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


class Sketches:
    """Size and sketch of each row, to rule out links between many pairs of rows at once."""

    def __init__(self, rows: pd.DataFrame, percent: int):
        self.percent = percent
        self.size = rows["n"].to_numpy().astype(np.int64)
        self.words = rows["sketch"].map(len).to_numpy() // 8
        self.at: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for words in np.unique(self.words).tolist():
            some = np.flatnonzero((self.words == words) | (self.words == 2 * words))
            place = np.zeros(len(rows), np.int64)
            place[some] = np.arange(len(some))
            table = np.zeros((len(some), words), np.uint64)
            for k, blob in enumerate(rows["sketch"].iloc[some]):
                own = np.frombuffer(blob, np.uint64)
                table[k] = own if len(own) == words else own[:words] ^ own[words:]
            self.at[words] = place, table

    def possible(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those of the pairs (a, b) that may link, and in how many bits they differ.

        Sets link if they differ in at most (|a| + |b|) * (1 - t) / (1 + t) elements. Linked
        sizes are so close that the longer sketch is at most twice the other, and folds onto it.
        """
        most = (self.size[a] + self.size[b]) * (100 - self.percent) // (100 + self.percent)
        near = np.abs(self.size[a] - self.size[b]) <= most
        a, b, most = a[near], b[near], most[near]
        words, differ = np.minimum(self.words[a], self.words[b]), np.zeros(len(a), np.int64)
        for length in np.unique(words).tolist():
            place, table = self.at[length]
            pairs = np.flatnonzero(words == length)
            for some in np.array_split(pairs, len(pairs) * length // 1_000_000 + 1):
                differ[some] = np.bitwise_count(table[place[a[some]]] ^ table[place[b[some]]]).sum(axis=1)
        near = differ <= most
        return a[near], b[near], differ[near]


def connecting_pairs(a: np.ndarray, b: np.ndarray, differ: np.ndarray) -> list[tuple[int, int]]:
    """Of weighted pairs those that connect what all connect, nearest first (a spanning forest)."""
    some, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    far = np.iinfo(np.int16).max
    weight = np.full((len(some), len(some)), far, np.int16)
    i, j = ends[:len(a)], ends[len(a):]
    weight[i, j] = weight[j, i] = np.minimum(differ, far - 1)
    best, source = np.full(len(some), far, np.int32), np.zeros(len(some), np.int64)
    left, pairs = np.ones(len(some), bool), []
    for _ in range(len(some)):
        node = int(np.argmin(np.where(left, best, far + 1)))
        if best[node] < far:
            pairs.append((some[source[node]], some[node]))
        left[node] = False
        closer = weight[node] < best
        best[closer], source[closer] = weight[node][closer], node
    return pairs


def _propose(rows: pd.DataFrame, percent: int) -> np.ndarray:
    """Pairs of rows that may link, from whole cells.

    With a column component_id these are all pairs between different groups. Without it, large
    cells give only pairs enough to connect them. Small cells are handled all at once.
    """
    sketches, cell = Sketches(rows, percent), rows["cell"].to_numpy()
    part, crosses = rows["part"].to_numpy(), rows["crosses"].to_numpy()
    group = rows["component_id"].to_numpy() if "component_id" in rows else None

    def comparable(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart = ~crosses[a] | (part[a] != part[b])
        return apart if group is None else apart & (group[a] != group[b])

    bounds = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
    sizes = np.diff(bounds)
    small, found = np.repeat(sizes <= SMALL_CELL, sizes), []
    for lag in range(1, SMALL_CELL):
        a = np.flatnonzero(small[:-lag] & (cell[:-lag] == cell[lag:]))
        a = a[comparable(a, a + lag)]
        a, b, _ = sketches.possible(a, a + lag)
        found.append(np.stack([a, b], axis=1))
    for k in np.flatnonzero(sizes > SMALL_CELL):
        if group is not None and (group[bounds[k]:bounds[k + 1]] == group[bounds[k]]).all():
            continue
        possible = []
        for first in range(bounds[k], bounds[k + 1], BLOCK_ROWS):
            block, all_rows = np.arange(first, min(first + BLOCK_ROWS, bounds[k + 1])), np.arange(first, bounds[k + 1])
            a, b = np.nonzero(block[:, None] < all_rows)
            a, b = a + first, b + first
            fit = comparable(a, b)
            possible.append(sketches.possible(a[fit], b[fit]))
        a, b, differ = map(np.concatenate, zip(*possible, strict=True))
        pairs = connecting_pairs(a, b, differ) if group is None and len(a) else np.stack([a, b], axis=1)
        found.append(np.array(pairs, np.int64).reshape(-1, 2))
    return np.concatenate(found)


def _scan(cells: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of documents (a > b) that the cells propose."""

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["cell"]):
            pairs = np.unique(np.sort(rows["doc_id"].to_numpy()[_propose(rows, percent)], axis=1), axis=0)
            yield pd.DataFrame({"a": pairs[:, 1], "b": pairs[:, 0]})

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(scanned, "a long, b long").distinct()


def _count_slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, width: int) -> tuple[np.ndarray, float]:
    """How often n-grams occur in all documents, by the first COUNT_BITS bits of their hash, and the mean list length.

    The counts order the elements of each set, so that lists stay short. The mean needs the number of distinct
    n-grams, which follows from the LEAST_HASHES smallest hashes of all and is exact up to that number.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, least = np.zeros(1 << COUNT_BITS, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            for piece in chunks(batch):
                values = np.concatenate(shingle_sets(list(piece["text"]), width))
                counts += np.bincount(_count_slot(values), minlength=len(counts))
                below = values if len(least) < LEAST_HASHES else values[values < least[-1]]
                least = np.unique(np.concatenate([least, below]))[:LEAST_HASHES]
        at = np.flatnonzero(counts)
        yield pd.DataFrame({"is_hash": False, "value": at, "n": counts[at]})
        yield pd.DataFrame({"is_hash": True, "value": least.view(np.int64), "n": 0})

    found = docs.mapInPandas(counted, "is_hash boolean, value long, n long").groupBy("is_hash", "value").agg(F.sum("n").alias("n")).toPandas()
    some = found[~found["is_hash"]]
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[some["value"].to_numpy(np.int64)] = some["n"]
    least = np.sort(found["value"][found["is_hash"]].to_numpy(np.int64).view(np.uint64))[:LEAST_HASHES]
    distinct = len(least) if len(least) < LEAST_HASHES else (LEAST_HASHES - 1) * 2.0 ** 64 / float(least[-1])
    return counts, counts.sum() / max(1, distinct)


def _fingerprints(docs: DataFrame, counts: np.ndarray, boundary: int, width: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit key of its set, subset keys or rarest n-grams, and sketch."""

    def rarest(own: np.ndarray) -> np.ndarray:
        return own[np.lexsort((own, counts[_count_slot(own)]))[:spare(len(own), percent) + 1]]

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for piece in chunks(batch):
                sets = shingle_sets(list(piece["text"]), width)
                listed = [len(s) * 100 >= percent * (boundary + 1) for s in sets]
                yield pd.DataFrame({
                    "doc_id": piece["doc_id"].to_numpy(), "n": [len(s) for s in sets],
                    "k1": [int(s.sum().view(np.int64)) for s in sets],
                    "k2": [int(mix(s * MULTIPLY[1]).sum().view(np.int64)) for s in sets],
                    "subsets": [[{"key": k, "size": c} for k, c in subset_keys(s, percent)] if 0 < len(s) <= boundary else [] for s in sets],
                    "rare": [rarest(s).view(np.int64).tolist() if x else [] for s, x in zip(sets, listed, strict=True)],
                    "sketch": [sketch(s) for s in sets]})

    return docs.mapInPandas(made, "doc_id long, n long, k1 long, k2 long, subsets array<struct<key:long,size:int>>, "
                                  "rare array<long>, sketch binary")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for piece in chunks(batch):
                yield pd.DataFrame({"doc_id": piece["doc_id"].to_numpy(),
                                    "own": [s.view(np.int64) for s in shingle_sets(list(piece["text"]), width)]})

    return docs.mapInPandas(made, "doc_id long, own array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose full sets reach the similarity."""
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def similar_groups(docs: DataFrame, *, width: int, percent: int) -> DataFrame:
    """Group documents by chains of links: doc_id, n_shingles, component_id (the smallest id of its group).

    ``docs`` needs doc_id and text; other columns are ignored. Two documents link when their sets
    of ``width``-word shingles have a Jaccard similarity of ``percent`` / 100 or more (51 to 99).
    Null and blank texts have an empty set and link with nothing. Documents with equal sets are
    one class from the start. Repeated rows with one id and text are one document with a row each.
    """
    if not 50 < percent < 100:
        raise ValueError(f"percent must be from 51 to 99, not {percent}")
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_library(spark)
    docs = docs.select("doc_id", "text")
    with small_batches(spark):
        counts, list_length = shingle_counts(docs, width)
        sizes = {k: largest_size(k, percent) for k in SUBSET_SPARES}
        boundary = max([0, *(n for k, n in sizes.items() if subset_count(n, percent) <= (k + 1) * list_length)])
        prints = _fingerprints(docs, counts, boundary, width, percent).checkpoint()
    classes = prints.where("n > 0").groupBy("k1", "k2", "n").agg(F.min("doc_id").alias("first_id"))
    firsts = prints.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    # Sharing a subset of c elements proves the link of sizes a and b if c / (a + b - c) is enough.
    # Where any two owners of a subset link, both link with its smallest owner.
    subsets = firsts.select("doc_id", "n", F.inline("subsets"))
    owner = subsets.groupBy("key", "size").agg(F.min(F.struct("n", "doc_id")).alias("least"))
    proven = subsets.join(owner, ["key", "size"]).where(
        (F.col("doc_id") != F.col("least.doc_id"))
        & (100 * F.col("size") >= percent * (F.col("n") + F.col("least.n") - F.col("size")))).select(
        F.col("doc_id").alias("a"), F.col("least.doc_id").alias("b"))

    listed = firsts.select("doc_id", "n", F.explode("rare").alias("shingle"))
    # A list of two sets whose sizes are too far apart holds no link.
    sizes = listed.groupBy("shingle").agg(F.count("*").alias("n_rows"), F.min("n").alias("least"), F.max("n").alias("most"))
    sizes = sizes.where((F.col("n_rows") > 2) | (F.col("n_rows") == 2) & (100 * F.col("least") >= percent * F.col("most")))
    cells = compare_cells(listed.drop("n"), sizes, "shingle", "doc_id", CELL_ROWS).select("cell", "part", "crosses", "doc_id").checkpoint()
    sketches = firsts.select("doc_id", "n", "sketch")
    first_pairs = _scan(cells.join(sketches, "doc_id"), percent).checkpoint()
    ends = first_pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    ends = checked_broadcast(ends)
    with small_batches(spark):
        sets = _full_sets(docs.join(ends, "doc_id", "left_semi"), width).dropDuplicates(["doc_id"]).checkpoint()
    links = _linked(first_pairs, sets, percent).union(proven).checkpoint()

    groups = connected_components(links).withColumnRenamed("id", "doc_id")
    grouped = cells.join(ends, "doc_id", "left_semi").join(sketches, "doc_id").join(groups, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))
    more_pairs = _scan(grouped, percent).join(first_pairs, ["a", "b"], "left_anti")
    final = connected_components(_linked(more_pairs, sets, percent).union(links))

    named = classes.join(final, F.col("first_id") == F.col("id"), "left").select(
        "k1", "k2", "n", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.select("doc_id", "n", "k1", "k2").join(named, ["k1", "k2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
