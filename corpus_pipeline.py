"""From raw documents to a tokenized training mix, stage by stage.

Every stage takes what the one before kept, as a table with the columns of ``documents``
(doc_id, text, lang, source, n_chars). The last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, language_id, secret_scan, set_join, source_mix
from tillroll.session import work_dir

BROADCAST_IDS = 1_000_000
BLOCK_CHARS = 4_000_000


def _use_small_batches(spark: SparkSession) -> None:
    """From now on, Python gets about 4 MB at a time in this session.

    Spark reads the setting when a query runs. Stages return tables that run later, so it has to stay.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4_000_000)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language is not recognized, and record the recognized one in ``lang``."""
    _use_small_batches(spark)
    found = language_id.identify_languages(docs, language_id.train_languages(docs))
    return found.where("not lang_rejected").withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id.

    Near copies share four fifths of their five-word sequences. Rows are told apart by id and
    text, so repeated rows leave one, and a text that shares its id with a copy stays.
    """
    # Small ids keep their order in the row's key, so that keys compress well wherever they are shuffled.
    in_order = F.shiftleft("doc_id", 20) + F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    rows = docs.withColumn("__row", F.when(F.col("doc_id").between(0, 1 << 42), in_order).otherwise(F.xxhash64("doc_id", "text")))
    groups = set_join.similar_groups(rows.select(F.col("__row").alias("doc_id"), "text"), width=5, percent=80)
    groups = groups.groupBy(F.col("doc_id").alias("__row"), "component_id").agg(F.count("*").alias("n_rows"))
    members = groups.join(rows.select("__row", "doc_id").distinct(), "__row").checkpoint()
    firsts = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "__row")).alias("first"), F.count("*").alias("n"))
    copies = members.join(firsts.where("n > 1"), "component_id").where("__row <> first.__row").select("__row")
    repeated = members.where("n_rows > 1").select("__row")
    left_out = _few(copies.union(repeated).distinct().checkpoint())
    one_each = rows.join(_few(repeated.join(copies, "__row", "left_anti").checkpoint()), "__row", "left_semi").dropDuplicates(["__row"])
    return rows.join(left_out, "__row", "left_anti").select(*docs.columns).union(one_each.select(*docs.columns))


def _few(keys: DataFrame) -> DataFrame:
    """Broadcast keys unless they are very many."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_IDS else keys


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    model = secret_scan.train_on_corpus(spark, docs)
    found = docs.withColumn("__spans", secret_scan.secret_spans(F.col("text"), model))
    return found.withColumn("text", secret_scan.redact(F.col("text"), F.col("__spans"))).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return source_mix.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    _use_small_batches(spark)
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "lang", "text"), byte_bpe.tokenizer_file(), block_chars=BLOCK_CHARS)
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", keep_identified),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each reading what the one before wrote."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
