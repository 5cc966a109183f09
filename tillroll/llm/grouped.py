"""Whole groups from sorted partitions, and even splits of large groups.

Python group functions cost time per group. Where groups are many and small, rows are
partitioned and sorted by key instead, and each task walks over the groups it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut batches of rows sorted by ``keys`` so that no group spans two batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        start = len(last) - int(last[::-1].cumprod().sum())
        if start or (held and not (held[-1][keys].iloc[-1] == batch[keys].iloc[0]).all()):
            done = [*held, batch.iloc[:start]]
            held = []
            yield pd.concat(done, ignore_index=True)
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


@contextmanager
def small_batches(spark: SparkSession, size: int = 4_000_000) -> Iterator[None]:
    """Queries run inside hand Python about ``size`` bytes at a time, as thousands of long texts fill a worker."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checked_broadcast(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Broadcast a table of ids if it has few rows; beyond that Spark picks the join. Counts the rows."""
    return F.broadcast(ids) if ids.limit(most + 1).count() <= most else ids


def compare_cells(rows: DataFrame, sizes: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """Deal the rows of each ``key`` to cells so that every pair of rows meets in one cell.

    ``sizes`` has the number of rows (n_rows) of each key to compare. Up to ``limit`` rows make
    one cell. A larger group is split by hash into parts, and each cell holds two parts, so no
    task ever gets a whole large group. Adds ``cell`` (hash of key and parts), ``part`` and
    ``crosses`` (the cell compares two different parts).
    """
    parts = F.ceil(F.col("n_rows") / limit).cast("int")
    own = F.pmod(F.xxhash64(F.col(member)), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(other, F.col("part")).alias("low"), F.greatest(other, F.col("part")).alias("high")))
    return (
        rows.join(sizes.select(key, "n_rows"), key).withColumn("parts", parts).withColumn("part", own)
        .withColumn("pair", F.explode(others))
        .withColumn("cell", F.xxhash64(key, "pair.low", "pair.high"))
        .withColumn("crosses", F.col("pair.low") != F.col("pair.high"))
        .drop("n_rows", "parts", "pair")
    )
