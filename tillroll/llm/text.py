"""Column helpers on whole texts: words, positions of pattern matches, running totals.

Everything here is a Spark SQL expression, so a text never leaves its row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column, pattern: str = WORD) -> Column:
    """All words of the text in order; null text has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))


def count_words(text: Column, pattern: str = WORD) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def running_before(items: Column, zero: int, merge: Callable[[Column, Column], Column]) -> Column:
    """For each element of a number array, the merge (sum, maximum, ...) of all elements before it.

    Works block by block, as appending to one growing array would cost the square of its length.
    """
    empty = F.array().cast("array<bigint>")
    first = F.lit(zero).cast("bigint")

    def scan(values: Column) -> Column:
        return F.aggregate(values, F.struct(first.alias("upto"), empty.alias("before")), lambda seen, x: F.struct(
            merge(seen["upto"], x).alias("upto"), F.array_append(seen["before"], seen["upto"]).alias("before")))

    def joined(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))
        blocks = F.transform(starts, lambda at: scan(F.slice(values, at, BLOCK)))
        return let(blocks, lambda b: F.flatten(F.zip_with(
            b, scan(F.transform(b, lambda x: x["upto"]))["before"],
            lambda block, offset: F.transform(block["before"], lambda x: merge(offset, x)))))

    return let(items.cast("array<bigint>"), lambda a: F.when(F.size(a) > 0, joined(a)).otherwise(empty))


def outermost(spans: Column, *order: str) -> Column:
    """Drop spans that lie inside another span; of equal spans the first by ``order`` stays.

    ``spans`` are structs with start and end. The result is sorted by start.
    """
    fields = [lambda x: x["start"], lambda x: -x["end"], *[lambda x, f=f: x[f] for f in order]]
    ranked = F.transform(F.array_sort(F.transform(spans, lambda x: F.struct(
        *[field(x).alias(f"k{i}") for i, field in enumerate(fields)], x.alias("span")))), lambda x: x["span"])
    return let(ranked, lambda s: F.transform(
        F.filter(F.zip_with(s, running_before(F.transform(s, lambda x: x["end"]), -1, F.greatest),
                            lambda x, reach: F.struct(x.alias("span"), reach.alias("reach"))),
                 lambda x: x["span"]["end"] > x["reach"]),
        lambda x: x["span"]))


def matches(text: Column, pattern: Column, group: int = 0) -> Column:
    """Leftmost, non-overlapping matches as ``array<struct<start, end, value>>``.

    Positions count code points from 0 and ``end`` is exclusive. ``value`` is the asked group.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern)

    def placed(f: Column) -> Column:
        sizes = F.zip_with(f, F.slice(gaps, F.lit(1), F.size(f)),
                           lambda m, gap: F.struct(F.char_length(gap).alias("gap"), F.char_length(m).alias("own")))
        values = f if group == 0 else F.regexp_extract_all(text, pattern, F.lit(group))
        return let(sizes, lambda s: F.zip_with(
            F.zip_with(s, running_before(F.transform(s, lambda x: x["gap"] + x["own"]), 0, lambda a, b: a + b),
                       lambda x, before: F.struct((before + x["gap"]).alias("start"),
                                                  (before + x["gap"] + x["own"]).alias("end"))),
            values, lambda x, v: F.struct(x["start"].alias("start"), x["end"].alias("end"), v.alias("value"))))

    return let(found, placed)
