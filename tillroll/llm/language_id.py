"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

A text is the mean of the embeddings of its byte 3-grams and 4-grams, hashed to a fixed number
of rows. Embeddings and softmax are trained together by stochastic gradient descent. A part of
the sample is held back to calibrate: a temperature makes scores match accuracy, and texts
below the score that nearly all right answers reach are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ship_library

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
ROWS = 1 << 15
PIECE = 1_000_000

# Upper case to lower case; digits, punctuation and white space all to a space.
FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)], np.uint32)


def subwords(text: str) -> np.ndarray:
    """Hashed 3-grams and 4-grams of a text."""
    c = FOLD[np.frombuffer(b" " + text.encode() + b"    ", np.uint8)]
    three = c[:-3] * np.uint32(0x9E3779B1) + c[1:-2] * np.uint32(0x85EBCA6B) + c[2:-1] * np.uint32(0xC2B2AE35)
    four = three * np.uint32(31) + c[3:] * np.uint32(0x27D4EB2F) + np.uint32(7)
    return np.concatenate([three, four]) >> np.uint32(17)


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and its calibrated probability."""
        means = np.zeros((len(texts), len(self.languages)))
        for k, text in enumerate(texts):
            # Pieces bound the memory that a very long text takes; they overlap by one n-gram.
            pieces = [subwords(text[i:i + PIECE + 3]) for i in range(0, max(1, len(text)), PIECE)]
            means[k] = sum(self.logits[x].sum(axis=0, dtype=np.float64) for x in pieces) / sum(map(len, pieces))
        z = (means + self.bias) / self.temperature
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        return p.argmax(axis=1), p.max(axis=1)


def fit(texts: list[str], languages: list[str], *, dim: int = 12, epochs: int = 8, rate: float = 0.5,
        seed: int = 0) -> LanguageModel:
    """Train on labelled texts; each text's lines are examples too, so short texts are learned."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    held = rng.random(len(texts)) < 0.2
    examples = [(part, names.index(lang)) for t, lang, h in zip(texts, languages, held, strict=True) if not h
                for part in {t, *t.split("\n")[:4]} if LETTER.search(part)]
    embed, soft = rng.normal(0, 0.1, (ROWS, dim)), rng.normal(0, 0.1, (dim, len(names)))
    bias = np.zeros(len(names))
    sparse = []
    for text, label in examples:
        rows, n = np.unique(subwords(text), return_counts=True)
        sparse.append((rows.astype(np.uint16), (n / n.sum()).astype(np.float32), label))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(sparse)):
            rows, share, label = sparse[i]
            mean = share @ embed[rows]
            z = mean @ soft + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[label] -= 1
            embed[rows] -= step * 20 * np.outer(share, soft @ error)
            soft -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
    model = LanguageModel(names, (embed @ soft).astype(np.float32), bias)
    checks = [(t, names.index(lang)) for t, lang, h in zip(texts, languages, held, strict=True) if h and LETTER.search(t)]
    return calibrate(model, checks) if checks else model


def calibrate(model: LanguageModel, checks: list[tuple[str, int]], right_kept: float = 0.999) -> LanguageModel:
    """Pick the temperature with the least log loss on held-back texts, then the score to reject below."""
    labels = np.array([label for _, label in checks])

    def log_loss(temperature: float) -> float:
        model.temperature = temperature
        best, p = model.predict([t for t, _ in checks])
        return -np.log(np.clip(np.where(best == labels, p, 1 - p), 1e-6, 1)).mean()

    model.temperature = min([0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0], key=log_loss)
    best, p = model.predict([t for t, _ in checks])
    right = p[best == labels]
    model.least_score = float(min(np.quantile(right, 1 - right_kept), 0.5)) if len(right) else 0.0
    return model


def train_languages(labelled: DataFrame, *, sample_docs: int = 2000) -> LanguageModel | None:
    """Fit on at most ``sample_docs`` whole texts (columns doc_id, text, lang), an equal number for each language.

    Rows are chosen by hash of the id before any text is read; a language with fewer rows gives all it
    has. Rows without id, language or a letter in the text are not used. Returns None where none is left.
    """
    ids = labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    sizes = ids.groupBy("lang").agg(F.count("*").alias("n")).cache()
    each = max(1, sample_docs // max(1, sizes.count()))
    # Three times the wanted number is drawn, so that the window over each language stays small.
    drawn = ids.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40) * F.col("n") < 3 * each)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    chosen = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= each).select("doc_id").distinct()
    usable = labelled.where("lang is not null").select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
    rows = usable.where(F.col("text").rlike(r"\p{L}")).orderBy("doc_id", "text", "lang").limit(sample_docs).toPandas()
    sizes.unpersist()
    return fit(list(rows["text"]), list(rows["lang"])) if len(rows) else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds lang_pred, lang_score and lang_rejected to the columns of ``docs``, which needs text.

    Null texts and texts without a letter are ``und`` with score 0 and rejected, as is every
    text where there is no model. Columns of ``docs`` with these names are replaced.
    """
    ship_library(docs.sparkSession)

    @F.pandas_udf("struct<lang:string,score:double,rejected:boolean>")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "rejected": True}, index=range(len(texts)))
            at = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if model else []
            if at:
                best, p = model.predict([texts.iloc[i] for i in at])
                out.loc[at, "lang"] = np.array(model.languages, object)[best]
                out.loc[at, "score"] = p
                out.loc[at, "rejected"] = p < model.least_score
            yield out

    # Not deterministic for Spark, or a filter on the result would predict every text twice.
    found = docs.select("*", predicted.asNondeterministic()("text").alias("__found"))
    return found.withColumns({"lang_pred": F.col("__found.lang"), "lang_score": F.col("__found.score"),
                              "lang_rejected": F.col("__found.rejected")}).drop("__found")
