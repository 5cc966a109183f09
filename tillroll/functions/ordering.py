"""Exact order statistics without sending a whole column to one task.

Spark's ``percentile`` gathers every distinct value of a group into one task,
and a window with no partition key sorts the whole table in one task. Both break
at scale. Here the rows are range-partitioned on the sort key (Spark samples the
bounds), sorted within each partition and numbered. One small table of
per-partition counts then turns local numbers into global positions. The
numbered rows are checkpointed first, because range bounds are sampled and a
recomputation could place rows differently.

A wanted position is first looked up in that small table, which says in which
partition it lies. Only then is it joined to the rows, by partition and group, so
that no join is dealt by the few groups alone.

With ``weight_col`` a row stands for that many equal values, so a column with
few distinct values (prices, day counts) can be pre-aggregated with
``groupBy(value).count()`` before ranking: a value held by a third of all rows
is then a single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

_LOCAL_BITS = 33


class Ranking(NamedTuple):
    """``rows`` with positions, ``totals`` per group, and the positions each partition holds per group."""

    rows: DataFrame
    totals: DataFrame
    parts: DataFrame


def rank_positions(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
    num_partitions: int | None = None,
) -> Ranking:
    """Number rows in the order of ``order_cols`` within each group.

    ``rows`` of the result is ``df`` plus ``pos_start`` and ``pos_end``: the 1-based positions the row covers in its group's sorted
    order (``pos_end - pos_start + 1`` is its weight). ``totals`` has one row
    per group with ``group_n``, the group's total weight. Rows that tie on the
    order columns get consecutive, arbitrary positions.
    """
    groups = list(group_cols)
    keys = [F.col(c) for c in groups] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    checkpoint_root(df.sparkSession)
    num_partitions = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.withColumn("_w", weight)
        .repartitionByRange(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
        .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint(eager=True)
    )
    part_keys = ["_part", *groups]
    if weight_col:
        before_in_part = Window.partitionBy(*part_keys).orderBy("_local").rowsBetween(
            Window.unboundedPreceding, -1
        )
        numbered = numbered.withColumn(
            "_cum_local", F.coalesce(F.sum("_w").over(before_in_part), F.lit(0))
        )
        stats = numbered.groupBy(*part_keys).agg(F.sum("_w").alias("_pw"))
    else:
        stats = numbered.groupBy(*part_keys).agg(
            F.count(F.lit(1)).alias("_pw"), F.min("_local").alias("_first")
        )
    earlier_parts = (
        Window.partitionBy(*groups).orderBy("_part") if groups else Window.orderBy("_part")
    ).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_pw").over(earlier_parts), F.lit(0)))
    same_part = F.col("n._part") == F.col("s._part")
    for g in groups:
        same_part = same_part & F.col(f"n.{g}").eqNullSafe(F.col(f"s.{g}"))
    joined = numbered.alias("n").join(stats.drop("_first").alias("s") if weight_col else stats.alias("s"), same_part).select(
        "n.*", *[f"s.{c}" for c in stats.columns if c not in part_keys])
    local = F.col("_cum_local") if weight_col else F.col("_local") - F.col("_first")
    ranked = (
        joined.withColumn("pos_start", F.col("_off") + local + 1)
        .withColumn("pos_end", F.col("pos_start") + F.col("_w") - 1)
        .drop("_w", "_rid", "_local", "_cum_local", "_pw", "_first", "_off")
    )
    totals = stats.groupBy(*groups).agg(F.sum("_pw").alias("group_n"))
    parts = stats.select(*groups, "_part", "_off", (F.col("_off") + F.col("_pw")).alias("_upto"))
    return Ranking(ranked, totals, parts)


def rows_at_positions(ranking: Ranking, targets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Join each target row (``group_cols`` + ``position``) to the ranked row covering it (aliases t and r)."""

    def same_group(left: str, right: str) -> Column:
        same = F.lit(True)
        for g in group_cols:
            same = same & F.col(f"{left}.{g}").eqNullSafe(F.col(f"{right}.{g}"))
        return same

    placed = targets.alias("w").join(
        ranking.parts.alias("p"),
        same_group("w", "p") & (F.col("w.position") > F.col("p._off")) & (F.col("w.position") <= F.col("p._upto")),
    ).select("w.*", "p._part")
    covered = (F.col("t.position") >= F.col("r.pos_start")) & (F.col("t.position") <= F.col("r.pos_end"))
    return placed.alias("t").join(ranking.rows.alias("r"),
                                  (F.col("t._part") == F.col("r._part")) & same_group("t", "r") & covered)


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    probs: dict[str, float],
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
    midpoint_median: bool = False,
    count_name: str | None = None,
) -> DataFrame:
    """Linear-interpolation percentiles, one row per group and one column per name.

    With sorted values v1..vn and h = 1 + (n - 1) p, the percentile is
    v[floor(h)] + (h - floor(h)) (v[floor(h)+1] - v[floor(h)]). With
    ``midpoint_median`` a percentile whose fraction is exactly one half is
    taken as the mean of its two neighbours. Groups with no rows are absent;
    a global call on empty input gives one row of nulls.
    """
    groups = list(group_cols)
    ranking = rank_positions(df.select(*groups, value_col, *([weight_col] if weight_col else [])),
                             [value_col], groups, weight_col)
    totals = ranking.totals
    prob_rows = F.array(*[F.struct(F.lit(k).alias("pname"), F.lit(float(p)).alias("p")) for k, p in probs.items()])
    h = F.lit(1.0) + (F.col("group_n") - 1).cast("double") * F.col("p")
    lo = F.floor(h).cast("long")
    targets = (
        totals.withColumn("pr", F.explode(prob_rows))
        .select(*groups, "group_n", F.col("pr.pname").alias("pname"), F.col("pr.p").alias("p"))
        .withColumn("h", h)
        .withColumn("lo", lo)
        .withColumn("hi", F.least(F.col("lo") + 1, F.col("group_n")))
        .withColumn("frac", F.col("h") - F.col("lo"))
        .withColumn("which", F.explode(F.array(F.lit("lo"), F.lit("hi"))))
        .withColumn("position", F.when(F.col("which") == "lo", F.col("lo")).otherwise(F.col("hi")))
    )
    hits = rows_at_positions(ranking, targets, groups).select(
        *[F.col(f"t.{g}").alias(g) for g in groups],
        F.col("t.pname").alias("pname"),
        F.col("t.which").alias("which"),
        F.col("t.frac").alias("frac"),
        F.col(f"r.{value_col}").cast("double").alias("v"),
    )
    per_prob = hits.groupBy(*groups, "pname").agg(
        F.max(F.when(F.col("which") == "lo", F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("which") == "hi", F.col("v"))).alias("v_hi"),
        F.max("frac").alias("frac"),
    )
    interp = F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))
    if midpoint_median:
        interp = F.when(F.col("frac") == 0.5, (F.col("v_lo") + F.col("v_hi")) / 2).otherwise(interp)
    per_prob = per_prob.withColumn("value", F.when(F.col("frac") == 0, F.col("v_lo")).otherwise(interp))
    wide = per_prob.groupBy(*groups).agg(
        *[F.max(F.when(F.col("pname") == k, F.col("value"))).alias(k) for k in probs]
    )
    if count_name:
        counted = totals.select(*groups, F.col("group_n").alias(count_name))
        wide = counted.join(wide, groups, "left") if groups else counted.crossJoin(wide)
    if groups:
        return wide
    # A global percentile always has one row, with nulls on empty input.
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return one.join(wide.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")


def quintile_thresholds(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
    after: int | Column = 1,
) -> DataFrame:
    """Rows at the four quintile cut positions of each group.

    The quintile bucket of a row at 1-based position p among n is
    max(1, ceil(5 (p - 1) / (n - 1))), and 1 when n = 1. For j = 1..4 it
    exceeds j exactly when p - 1 >= floor(j (n - 1) / 5) + 1. With RANK
    positions (p = 1 + rows with a smaller value) this means the row at
    position floor(j (n - 1) / 5) + 1 is smaller than the value (``after=1``).
    With unique positions it means the value is at or after the row at
    position floor(j (n - 1) / 5) + 2 (``after=2``); ``after`` may be a column
    of the totals (the group columns), to mix both kinds. Returns ``group_cols``,
    ``j`` and the order columns of the cut rows; cuts beyond n are absent.
    """
    groups = list(group_cols)
    ranking = rank_positions(df, list(order_cols), groups, weight_col)
    targets = (
        ranking.totals.withColumn("j", F.explode(F.array(*[F.lit(j) for j in range(1, 5)])))
        .withColumn("position", F.expr("(j * (group_n - 1)) div 5")
                    + (after if isinstance(after, Column) else F.lit(after)))
        .filter(F.col("position") <= F.col("group_n"))
    )
    return rows_at_positions(ranking, targets, groups).select(
        *[F.col(f"t.{g}").alias(g) for g in groups],
        F.col("t.j").alias("j"),
        F.col("t.group_n").alias("group_n"),
        *[F.col(f"r.{c}").alias(c) for c in order_cols],
    )


def one_row(df: DataFrame) -> DataFrame:
    """Evaluate a one-row result once and return it as a literal one-row table.

    Used for scalars (bounds, cut values, snapshot) that several later plans
    read, so each consumer broadcasts a literal instead of re-running the plan.
    """
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError(f"expected exactly one row, got {len(rows)}")
    return df.sparkSession.createDataFrame(rows, df.schema)
