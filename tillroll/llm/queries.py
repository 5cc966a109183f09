"""Each operator applied to its whole table with production settings.

Functions take ``(spark, data_dir)``. Texts, spans and ids stay with the operators; results
carry integer ids with counts, verdicts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, chunk_bpe, language_id, license_scan, line_frequency, secret_scan, set_join, source_mix, toxicity, vector_neighbours


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are long, varied and original enough to keep."""
    return line_frequency.apply_quality_rules(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_words")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    mixed = source_mix.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def license_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document states, and how surely."""
    report = license_scan.license_report(F.col("text"))
    return _table(spark, data_dir, "documents").select("doc_id", report.alias("r")).select(
        "doc_id", "r.n_words", "r.n_base", "r.first_word", "r.last_word", "r.base_labels", "r.labels", "r.score")


def secret_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = secret_scan.train_on_corpus(spark, docs)
    names = F.array(*[F.lit(k) for k in secret_scan.KINDS])
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), model).alias("spans"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, data_dir, "documents")
    model = language_id.train_languages(docs.where(~held_out))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text read back from them."""
    path = byte_bpe.tokenizer_file()
    encoded = byte_bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"))


def chunk_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same digests for encoding by shared chunks, special tokens in texts included."""
    path = chunk_bpe.tokenizer_file()
    encoded = chunk_bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(chunk_bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal embeddings, and which vector of each group stays."""
    return vector_neighbours.link_vectors(_table(spark, data_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents."""
    return set_join.similar_groups(_table(spark, data_dir, "documents"), width=3, percent=90)
