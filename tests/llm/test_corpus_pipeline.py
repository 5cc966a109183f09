"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import language_id, pieces
from tillroll.llm.grouped import small_batches

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_near_copies_are_told_by_five_word_sequences(spark):
    words = [f"w{i}" for i in range(50)]
    # One changed word leaves 41 of 51 five-word sequences in common, but 45 of 51 three-word ones.
    texts = [" ".join(words), " ".join([*words[:25], "other", *words[26:]]), " ".join(words[::-1])]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], COLUMNS)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 2]


def test_one_row_stays_of_each_group_of_near_copies(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, one), (1, one), (2, f"{one} more"), (2, two), (3, three), (3, three), (4, None), (4, None), (5, None), (6, two)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, one), (2, two), (3, three), (4, ""), (5, "")]


def test_python_gets_few_texts_at_a_time(spark, monkeypatch):
    @F.pandas_udf("string")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([str(len(texts))] * len(texts))

    monkeypatch.setattr(language_id, "train_languages", lambda docs: None)
    monkeypatch.setattr(language_id, "identify_languages", lambda docs, model: docs.withColumns(
        {"lang_pred": together("text"), "lang_rejected": F.lit(False)}))
    docs = spark.range(0, 12, 1, 1).selectExpr("id AS doc_id", "repeat('a', 1000000) AS text", "'en' AS lang", "'a' AS source", "1L AS n_chars")
    with small_batches(spark, 1 << 28):  # sets the session back afterwards
        kept = corpus_pipeline.keep_identified(spark, docs, "").select("doc_id", "lang").collect()
    assert len(kept) == 12 and max(int(r.lang) for r in kept) <= 5


def test_blocks_span_batches():
    batches = [pa.RecordBatch.from_arrays([pa.array(texts), pa.array(ids)], names=["text", "others"])
               for texts, ids in [(["aa", "b"], [1, 2]), (["ccc", "", "dd"], [3, 4, 5])]]
    found = [(texts, others.to_pylist()) for texts, others in pieces.blocks_of(iter(batches), 6)]
    assert found == [(["aa", "b", "ccc"], [1, 2, 3]), (["", "dd"], [4, 5])]
