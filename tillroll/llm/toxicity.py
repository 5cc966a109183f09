"""Toxicity scores by a subsequence string kernel and a linear support vector machine.

The kernel compares two words by the character triples they share in order, gaps allowed and
discounted, so an insult still matches with letters inserted or endings changed. A few words
serve as Nystroem landmarks. A text is described by how close it comes to each landmark, the
best word counting, and the machine separates labelled texts in that space.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ship_library

SPAN = 5
DECAY = 0.7
NEAR = 0.5
CODES = 1 << 18
# Byte to a code below 64: letters keep their own, digits and UTF-8 bytes share the rest.
CODE = np.array([c - 96 if 97 <= c <= 122 else 27 + c % 5 if 48 <= c <= 57 else 32 + (c & 31) if c >= 128 else 0
                 for c in range(256)], np.int32)


def triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every ordered character triple spanning up to SPAN characters: word number, triple, discount.

    Punctuation (code 0) takes part in no triple and only widens gaps.
    """
    codes = CODE[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
    found = []
    for middle, last in combinations(range(1, SPAN), 2):
        a, b, c = codes[:-last or None], codes[middle:len(codes) - last + middle], codes[last:]
        whole = (owner[:len(a)] == owner[last:]) & (a > 0) & (b > 0) & (c > 0) if len(codes) > last else np.zeros(0, bool)
        if len(codes) > last:
            found.append((owner[:len(a)][whole], (a[whole] << 12) | (b[whole] << 6) | c[whole],
                          np.full(int(whole.sum()), DECAY ** (last - 2), np.float32)))
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class Landmarks:
    """Kernel values of many words against a fixed list of words."""

    def __init__(self, words: list[bytes]):
        self.words = words
        owner, code, weight = triples(words)
        known = np.unique(code)
        self.row = np.zeros(CODES, np.int32)
        self.row[known] = np.arange(1, len(known) + 1)
        self.weights = np.zeros((len(known) + 1, len(words)), np.float32)
        np.add.at(self.weights, (self.row[code], owner), weight)
        self.weights /= np.sqrt((self.weights**2).sum(axis=0)) + 1e-9
        self.reach = self.weights.max(axis=1)

    def kernel(self, words: list[bytes], least: float = 0.0) -> np.ndarray:
        """Normalized kernel, one row per word and one column per landmark, in [0, 1].

        Values below ``least`` come out as 0. Words that cannot reach it are skipped early.
        """
        owner, code, weight = triples(words)
        own = np.sqrt(np.bincount(owner, weight.astype(np.float64) ** 2, len(words))) + 1e-9
        bound = np.bincount(owner, weight * self.reach[self.row[code]], len(words))
        hit = (self.row[code] > 0) & (bound >= least * own)[owner]
        owner, code, weight = owner[hit], code[hit], weight[hit]
        order = np.argsort(owner, kind="stable")
        owner, values = owner[order], self.weights[self.row[code[order]]] * weight[order, None]
        out = np.zeros((len(words), len(self.words)), np.float32)
        if len(owner):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            out[owner[first]] = np.add.reduceat(values, first, axis=0)
        out = np.minimum(out / own[:, None], 1)
        return np.where(out >= least, out, 0)


def split_words(text: str) -> list[bytes]:
    """Lower-case words as bytes; very long ones in overlapping pieces."""
    words = text.lower().encode().split()
    return words if max(map(len, words), default=0) <= 40 else [piece for w in words for piece in
        ([w] if len(w) <= 40 else [w[i:i + 40] for i in range(0, len(w) - SPAN, 40 - SPAN)])]


@dataclass
class ToxicityModel:
    landmarks: Landmarks
    whitening: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def closeness(self, texts: list[str]) -> np.ndarray:
        """Per text and landmark, the largest kernel value over the text's words."""
        split = [split_words(t) for t in texts]
        codes, distinct = pd.factorize(pd.Series([w for ws in split for w in ws], dtype=object))
        out = np.zeros((len(texts), len(self.landmarks.words)), np.float32)
        if not len(codes):
            return out
        values = np.concatenate([self.landmarks.kernel(list(distinct[i:i + 20_000]), NEAR) for i in range(0, len(distinct), 20_000)])
        near = values.max(axis=1) > 0
        owner = np.repeat(np.arange(len(texts)), [len(ws) for ws in split])
        keep = near[codes]
        pairs = np.unique(np.stack([owner[keep], codes[keep]], axis=1), axis=0)
        if len(pairs):
            first = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1))
            out[pairs[first, 0]] = np.maximum.reduceat(values[pairs[:, 1]], first, axis=0)
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        margin = self.closeness(texts) @ self.whitening @ self.weights + self.bias
        return 1 / (1 + np.exp(-(self.slope * margin + self.offset)))


def choose_landmarks(texts: list[str], toxic: np.ndarray, most: int = 48) -> Landmarks:
    """Words and word beginnings that set toxic texts apart, each unlike those chosen before it.

    Beginnings gather the forms of one stem, none of which may be frequent by itself.
    """
    seen = [Counter(), Counter()]
    for text, label in zip(texts, toxic, strict=True):
        distinct = {w.strip(b".,;:!?") for w in split_words(text)}
        seen[int(label)].update({w[:size] for w in distinct for size in (4, 5, 6, 40) if len(w) >= 4})
    n = [max(1, int((toxic == k).sum())) for k in (0, 1)]

    def odds(w: bytes) -> float:
        return np.log((seen[1][w] + 0.2) / n[1]) - np.log((seen[0][w] + 0.2) / n[0])

    ranked = sorted((w for w, k in seen[1].items() if k >= 2), key=lambda w: (-odds(w) * np.sqrt(seen[1][w]), w))[:2000]
    chosen: list[bytes] = []
    while ranked and len(chosen) < most:
        chosen.append(ranked[0])
        alike = Landmarks(chosen[-1:]).kernel(ranked)[:, 0]
        ranked = [w for w, k in zip(ranked, alike, strict=True) if k < 0.7 and w != chosen[-1]]
    return Landmarks(chosen or [b"none"])


def fit(texts: list[str], toxic: list[int], *, epochs: int = 30, penalty: float = 1e-4, seed: int = 0) -> ToxicityModel:
    """Choose landmarks, train the hinge loss by gradient steps, fit scores on held-back texts."""
    y, rng = np.array(toxic), np.random.default_rng(seed)
    held = rng.random(len(y)) < 0.25
    landmarks = choose_landmarks([t for t, h in zip(texts, held, strict=True) if not h], y[~held])
    values, vectors = np.linalg.eigh(landmarks.kernel(landmarks.words).astype(float))
    whitening = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.05))) @ vectors.T
    model = ToxicityModel(landmarks, whitening, np.zeros(len(landmarks.words)), 0.0)
    x = np.concatenate([model.closeness(texts[i:i + 250]) for i in range(0, len(texts), 250)]) @ whitening
    sign = 2.0 * y - 1
    cost = np.where(y == 1, max(1.0, (y == 0).sum() / max(1, (y == 1).sum())), 1.0)
    train, step = np.flatnonzero(~held), 0
    for _ in range(epochs):
        for i in rng.permutation(train):
            step += 1
            rate = 1 / (5 + 0.002 * step)
            wrong = sign[i] * (x[i] @ model.weights + model.bias) < 1
            model.weights *= 1 - rate * penalty
            if wrong:
                model.weights += rate * cost[i] * sign[i] * x[i]
                model.bias += rate * cost[i] * sign[i]
    margin = x[held] @ model.weights + model.bias
    for _ in range(500 if held.any() else 0):
        p = 1 / (1 + np.exp(-(model.slope * margin + model.offset)))
        model.slope -= 0.5 * float(np.mean((p - y[held]) * margin))
        model.offset -= 0.5 * float(np.mean(p - y[held]))
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, *, sample_docs: int = 5000) -> ToxicityModel | None:
    """Fit on at most ``sample_docs`` whole texts of ``docs`` (doc_id, text), labelled 0 or 1 by ``labels`` (doc_id, toxic).

    Labels are drawn by hash of the id, in the shares they have, before any text is read. Null
    texts and labels are not used. Returns None unless both labels occur.
    """
    drawn = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_docs)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id", "text", "toxic").limit(sample_docs).toPandas()
    return fit(list(rows["text"]), list(rows["toxic"])) if rows["toxic"].nunique() == 2 else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Adds toxicity in [0, 1] to the columns of ``docs``, which needs text.

    Null and empty texts get the score of a text without any near word; without a model all get 0.
    A column of ``docs`` with this name is replaced.
    """
    ship_library(docs.sparkSession)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            whole = texts.fillna("").tolist()
            yield pd.Series(np.concatenate([model.score(whole[i:i + 500]) for i in range(0, len(whole), 500)])
                            if model and whole else np.zeros(len(whole)))

    return docs.withColumn("toxicity", scored("text"))
