"""Quality rules: per-text counts, and removal of lines that many documents of a host share.

A line is normalized (lower case, white space runs as one space) and hashed. Per host and
hash the number of distinct documents is counted. Lines in more than a few documents and in
more than a small share of their host's documents are boilerplate and get removed, on small
hosts as on large ones; a document that loses too many of its words is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import count_words, let, words

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"


def repeated_window_words(word_list: Column, width: int = 3) -> Column:
    """Words standing in windows of ``width`` words that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        keyed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeats = let(keyed, lambda k: F.sort_array(F.transform(
            F.filter(k, lambda x, i: (x["h"] == F.get(k, i - 1)["h"]) | (x["h"] == F.get(k, i + 1)["h"])),
            lambda x: x["at"])))
        start = F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last"))
        return F.aggregate(repeats, start, lambda seen, at: F.struct(
            (seen["words"] + F.least(F.lit(width), at - seen["last"])).alias("words"), at.alias("last")))["words"]

    def counted(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - width),
                              lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
        return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    return let(word_list, lambda w: F.when(F.size(w) > width, counted(w)).otherwise(0)).cast("long")


def text_counts(text: Column) -> dict[str, Column]:
    """Counts by name for one text; null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.char_length(text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.char_length(F.translate(line, SPACES, "")) > 0)
    return {
        "n_words": count_words(text),
        "word_chars": F.char_length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (size - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(words(text)),
    }


def line_key(line: Column) -> Column:
    """Hash of the normalized line."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D]+", " ")))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per distinct line of a document with the words all its occurrences hold."""
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda x: F.struct(line_key(x).alias("line"), count_words(x).alias("words"))),
        lambda x: x["words"] > 0)
    ordered = let(F.sort_array(lines), lambda s: F.transform(s, lambda x, i: F.struct(
        x["line"].alias("line"), x["words"].alias("words"),
        F.when(x["line"] == F.get(s, i - 1)["line"], 0).otherwise(1).alias("first"))))
    return docs.select("doc_id", F.col("source").alias("host"), F.inline(ordered))


def removed_lines(docs: DataFrame, *, max_docs: int = 3, max_docs_pct: int = 2) -> DataFrame:
    """Per document with words: doc_id, line_words, removed_words, and the hashes of its removed lines.

    ``docs`` has doc_id, text and source (the host; null is a host of its own). A line goes if it
    is in more than ``max_docs`` documents and ``max_docs_pct`` percent of all documents of its
    host. Documents with null or blank texts have no row. Rows that share a doc_id are judged as
    one document.
    """
    hosts = docs.groupBy(F.col("source").alias("of_host")).agg(F.count("*").alias("host_docs"))
    lines = _lines(docs.select("doc_id", "text", "source"))
    frequent = lines.groupBy("host", "line").agg(F.sum("first").alias("n_docs")).where(F.col("n_docs") > max_docs)
    frequent = frequent.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).where(
        100 * F.col("n_docs") > max_docs_pct * F.col("host_docs"))
    frequent = frequent.select(F.col("host").alias("on_host"), F.col("line").alias("common"))
    marked = lines.join(frequent, F.col("host").eqNullSafe(F.col("on_host")) & (F.col("line") == F.col("common")), "left")
    return marked.groupBy("doc_id").agg(
        F.sum("words").alias("line_words"),
        F.sum(F.when(F.col("common").isNotNull(), F.col("words")).otherwise(0)).alias("removed_words"),
        F.collect_set("common").alias("removed"))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines whose hashes are in ``removed``."""
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(removed, line_key(x)))
    return F.when(F.size(removed) > 0, F.array_join(kept, "\n")).otherwise(text)


def apply_quality_rules(docs: DataFrame, *, max_docs: int = 3, max_docs_pct: int = 2, min_words: int = 50,
                        max_repeat_pct: int = 50, max_removed_pct: int = 50) -> DataFrame:
    """Judge every document: counts, the text without boilerplate lines, and whether it is kept.

    ``docs`` needs doc_id, text and source; other columns are ignored. base_failed marks texts
    that are too short or repeat themselves. kept is false for those and for documents that
    lose more than ``max_removed_pct`` percent of their words with removed lines.
    """
    own = docs.select("doc_id", "text", "source")
    counted = own.withColumns(text_counts(F.col("text"))).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")))
    removed = removed_lines(own, max_docs=max_docs, max_docs_pct=max_docs_pct).withColumnRenamed("doc_id", "of")
    depleted = F.coalesce(100 * F.col("removed_words") > max_removed_pct * F.col("line_words"), F.lit(False))
    return counted.join(removed, F.col("doc_id") == F.col("of"), "left").select(
        *counted.columns, F.coalesce("removed_words", F.lit(0)).alias("removed_words"),
        (~F.col("base_failed") & ~depleted).alias("kept"),
        without_lines(F.col("text"), F.coalesce("removed", F.array().cast("array<bigint>"))).alias("clean_text"))
