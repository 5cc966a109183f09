"""Mix sources to target weights by weighted sampling without replacement.

Sources share a token budget by weight, each up to a number of repeats of its own size.
Complete passes over a source come first. The rest of its target is filled with documents
in the order of exponential keys divided by document weight (Efraimidis and Spirakis), so
better documents tend to come earlier. Keys derive from the document id: reruns agree.

No source is ever sorted as a whole. Sizes are summed per source and leading bits of the
key, which narrows the point where a source's budget ends to one small range at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import count_words
from tillroll.session import checkpoint_root

KEY_BITS = 50
STEP_BITS = 10
BROADCAST_SOURCES = 100_000


def text_quality(text: Column) -> Column:
    """Sampling weight in [0.1, 1]: falls with the share of symbols that mark junk text."""
    size = F.char_length(text)
    symbols = size - F.char_length(F.translate(text, "#*$%&|<>", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 10 * symbols / F.greatest(size, F.lit(1))), F.lit(0.1))


def sampling_order(doc_id: Column, weight: Column, seed: int = 0) -> Column:
    """A document's exponential key as an integer below 2^50; smaller keys are drawn first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 1) / F.lit(2.0**53)
    key = -F.ln(uniform) / weight
    return F.least(key / (1 + key) * F.lit(2.0**KEY_BITS), F.lit(2.0**KEY_BITS - 1)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Give each source its part of ``share`` times all tokens, by weight and below its cap.

    ``sizes`` has one row per source (source, source_size). Sources take the weights in
    turn, ordered by name with null last. What a capped source cannot take goes to the
    others by weight: sources fill up in the order of cap per weight, so the common level
    is found at the first source that stays below its cap.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                    .over(everything)["level"])
        .select("source", "source_size",
                F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")).alias("target"))
    )


def _cut_points(items: DataFrame, targets: DataFrame, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per source: whole passes, and the largest key that the fractional pass still takes.

    Each round sums sizes per source and the next ten bits of the key and keeps the range
    in which the budget ends. After the last round that range is one key.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("passes", passes).withColumn("prefix", F.lit(0).cast("long")).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size"))
    for shift in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        at = state.select(F.col("source").alias("of"), "prefix", "rest")
        inside = items.join(small(at), F.col("source").eqNullSafe(F.col("of"))
                            & (F.shiftright("sort_key", shift + STEP_BITS) == F.col("prefix")))
        sums = inside.groupBy("of", F.shiftright("sort_key", shift).alias("range")).agg(
            F.sum("size").alias("size"), F.first("rest").alias("rest"))
        left = F.col("rest") - F.coalesce(
            F.sum("size").over(Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0))
        # A range stays open while budget is left. A single key is taken if that brings the sum nearer.
        reached = F.col("left") >= (F.col("size") / 2 if shift == 0 else 0)
        cut = sums.withColumn("left", left).groupBy("of").agg(
            F.max(F.when(reached, F.struct("range", "left"))).alias("cut"))
        state = state.join(small(cut), F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "passes",
            F.coalesce("cut.range", F.shiftleft("prefix", STEP_BITS) - 1).alias("prefix"),
            F.coalesce("cut.left", F.lit(0.0)).alias("rest")).checkpoint()
    return state.select("source", "source_size", "target", "passes", F.col("prefix").alias("last_key"))


def mix_sources(docs: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                max_repeats: float = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, text and source. Returns its columns under ``doc`` (a struct, so
    that no name clashes) with size, source_size, target and copies. Null texts have size 0,
    null sources form a source of their own, repeated rows share a key and are taken alike,
    and an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("source").alias("doc_source"),
        count_words(F.col("text")).alias("size"),
        sampling_order(F.col("doc_id"), text_quality(F.col("text")), seed).alias("sort_key"))
    items = sized.select(F.col("doc_source").alias("source"), "size", "sort_key").checkpoint()
    totals = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, max_repeats).checkpoint()
    # One row per source: broadcast up to a checked number of sources, beyond it Spark picks the join.
    small = F.broadcast if targets.count() <= BROADCAST_SOURCES else lambda per_source: per_source
    cuts = _cut_points(items, targets, small)
    extra = (F.col("sort_key") <= F.col("last_key")).cast("int")
    return sized.join(small(cuts), F.col("doc_source").eqNullSafe(F.col("source"))).select(
        "doc", "size", "source_size", "target",
        F.least(F.col("passes") + extra, F.lit(int(max_repeats))).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns."""
    mixed = mix_sources(docs, **options)
    return mixed.select(F.explode(F.expr("array_repeat(doc, copies)")).alias("doc")).select("doc.*")
