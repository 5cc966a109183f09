"""Merkle manifest of a dataset: one hash tree per group of rows, and one over the groups' roots.

A row's leaf is the hash of its fields, and its place in the tree is its rank by id within its
group. Ranks come from an index instead of a sort: 64 neighbouring ids share one word of a
bitmap, of which only words that hold an id are kept, and a directory says how many ids lie before
each word. Leaves then fill arrays by place, and each array reduces eight levels of the tree.

A row's path lists the other half of each pair from its leaf to the root. Whoever holds the
root can check a single row with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.grouped import checked_broadcast
from tillroll.session import checkpointed, ship_library

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WORD_BITS = 6
DIRECTORY_BITS = 16
LEVELS_AT_ONCE = 8
WIDTH = 1 << LEVELS_AT_ONCE


def row_hash(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 of the fields one after another, each as byte length, colon and value, or a dash for null."""
    values = [F.col(f"`{f}`").cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def group_key(group: str) -> Column:
    """Text that is never null and sorts like the group, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))


def counts_before(nodes: DataFrame) -> DataFrame:
    """Adds ``before``: the sum of n over smaller nodes of the same key, from rows (key, node, n).

    Nodes with the same upper bits are summed together, so no task gets all nodes of a key.
    """
    low, high = nodes.agg(F.min("node"), F.max("node")).first()
    few = low is None or high - low < 1 << DIRECTORY_BITS
    parent = F.lit(0) if few else F.shiftright("node", DIRECTORY_BITS)
    inside = Window.partitionBy("key", "parent").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    summed = nodes.withColumn("parent", parent).withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    if few:
        return summed.drop("parent")
    above = checkpointed(nodes.groupBy("key", parent.alias("node")).agg(F.sum("n").alias("n")))
    offsets = counts_before(above).select("key", F.col("node").alias("parent"), F.col("before").alias("offset"))
    return summed.join(offsets, ["key", "parent"]).withColumn("before", F.col("before") + F.col("offset")).drop("parent", "offset")


def ranked_leaves(leaves: DataFrame) -> DataFrame:
    """One row (key, id, leaf, slot, n) per id of (key, id, leaf): its rank from 0 and the ids of its key."""
    bit = F.col("id").bitwiseAND(F.lit((1 << WORD_BITS) - 1)).cast("int")
    node = F.shiftright("id", WORD_BITS)
    one, ones = F.lit(1).cast("long"), F.lit(-1).cast("long")
    words = checkpointed(leaves.groupBy("key", node.alias("node")).agg(F.bit_or(F.call_function("shiftleft", one, bit)).alias("bits"))
                         .withColumn("n", F.bit_count("bits").cast("long")))
    sizes = words.groupBy("key").agg(F.sum("n").alias("n"))
    index = counts_before(words).drop("n").join(checked_broadcast(sizes), "key")
    lower = F.bitwise_not(F.call_function("shiftleft", ones, bit))
    slot = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower))
    return leaves.withColumn("node", node).join(index, ["key", "node"]).withColumn("slot", slot).groupBy(
        "key", "node", "id", "slot", "n").agg(F.min("leaf").alias("leaf")).drop("node")


def pair_levels(hashes: Sequence[str], n: int) -> list[list[str]]:
    """The levels of one array's part of a tree with n nodes: its own hashes, then those of pairs, and so on."""
    levels = [list(hashes)]
    for _ in range(LEVELS_AT_ONCE if n > WIDTH else (n - 1).bit_length()):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def path_of(levels: list[list[str]], place: int) -> list[str]:
    """Per level the other half of the pair, after < if it stands on the left and > if on the right or absent."""
    path = []
    for level in levels[:-1]:
        other = place ^ 1
        path.append(("<" if other < place else ">") + (level[other] if other < len(level) else ""))
        place >>= 1
    return path


@F.pandas_udf(T.StringType())
def _top(hashes: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([pair_levels(h, k)[-1][0] for h, k in zip(hashes, n, strict=True)], dtype=object)


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _paths(hashes: pd.Series, n: pd.Series) -> pd.Series:
    trees = [pair_levels(h, k) for h, k in zip(hashes, n, strict=True)]
    return pd.Series([[path_of(tree, i) for i in range(len(tree[0]))] for tree in trees], dtype=object)


def hash_trees(nodes: DataFrame) -> DataFrame:
    """Per node (key, id, leaf, slot, n) its path to the root of its key: key, id, leaf, path, root."""
    members = F.array_sort(F.collect_list(F.struct("slot", "leaf", "id")))
    arrays = checkpointed(nodes.groupBy("key", F.shiftright("slot", LEVELS_AT_ONCE).alias("place"), "n").agg(members.alias("members")))
    hashes = F.col("members.leaf")
    if arrays.where(F.col("n") > WIDTH).isEmpty():
        above = arrays.select("key", "place", F.array().cast("array<string>").alias("rest"), _top(hashes, "n").alias("root"))
    else:
        tops = arrays.select("key", F.col("place").alias("id"), _top(hashes, "n").alias("leaf"), F.col("place").alias("slot"),
                             F.ceil(F.col("n") / WIDTH).alias("n"))
        above = hash_trees(tops).select("key", F.col("id").alias("place"), F.col("path").alias("rest"), "root")
    found = arrays.join(above, ["key", "place"]).select(
        "key", "rest", "root", F.explode(F.arrays_zip("members", _paths(hashes, "n").alias("paths"))).alias("m"))
    return found.select("key", "m.members.id", "m.members.leaf", F.concat("m.paths", "rest").alias("path"), "root")


def build_manifest(docs: DataFrame, *, row_id: str = "doc_id", group: str = "lang", fields: Sequence[str] = FIELDS) -> DataFrame:
    """One row per group and integer id: ``group_key``, ``row_id``, leaf, path, subroot (of its group) and root.

    Within a group ids ascend, groups ascend by their UTF-8 bytes with null first, and at every
    level each two neighbours hash to one; a last one without a neighbour is hashed alone. Null
    fields count as a dash and empty text as empty. An id stands for one row: of several rows with
    one id in a group the smallest leaf counts, so equal copies pass a check and others fail
    it. Rows without id are left out. An empty table gives an empty manifest. Columns beyond the
    fields play no part.
    """
    ship_library(docs.sparkSession)
    leaves = checkpointed(docs.where(F.col(f"`{row_id}`").isNotNull()).select(
        group_key(group).alias("key"), F.col(f"`{row_id}`").cast("long").alias("id"), row_hash(fields).alias("leaf")))
    trees = hash_trees(ranked_leaves(leaves))
    subroots = checkpointed(trees.groupBy("key").agg(F.min("root").alias("leaf")))
    in_order = Window.partitionBy("one").orderBy("group")
    groups = subroots.select(F.lit("").alias("key"), F.lit(1).alias("one"), F.col("key").alias("group"), "leaf")
    numbered = groups.withColumn("slot", F.row_number().over(in_order).cast("long") - 1).withColumn("id", F.col("slot")).withColumn(
        "n", F.count("*").over(Window.partitionBy("one")))
    numbered = checkpointed(numbered)
    tops = hash_trees(numbered.select("key", "id", "leaf", "slot", "n")).join(numbered.select("id", "group"), "id").select(
        F.col("group").alias("key"), F.col("path").alias("rest"), F.col("root").alias("whole"))
    return trees.join(checked_broadcast(tops), "key").select(
        F.col("key").alias("group_key"), F.col("id").alias(row_id), "leaf", F.concat("path", "rest").alias("path"),
        F.col("root").alias("subroot"), F.col("whole").alias("root"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    def up(below: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(other, below)).otherwise(F.concat(below, other)), 256)

    return F.aggregate(path, leaf, up)


def path_hash(path: Column) -> Column:
    """SHA-256 of all hashes on a path in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.substring(step, 2, 64)), ""), 256)


def check_rows(docs: DataFrame, manifest: DataFrame, *, row_id: str = "doc_id", group: str = "lang",
               fields: Sequence[str] = FIELDS) -> DataFrame:
    """Check rows against a manifest: ``row_id``, the manifest's leaf, path, subroot and root, folded_root, verified.

    Every row of ``docs`` comes back once. Where the manifest lacks its id in its group, or the row
    has no id, verified is false and the other columns are null.
    """
    rows = docs.select(F.col(f"`{row_id}`").alias(row_id), group_key(group).alias("group_key"), row_hash(fields).alias("__own"))
    found = rows.join(manifest, ["group_key", row_id], "left").withColumn("folded_root", folded(F.col("__own"), F.col("path")))
    return found.select(row_id, "leaf", "path", "subroot", "root", "folded_root",
                        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
