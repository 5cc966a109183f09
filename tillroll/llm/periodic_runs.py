"""Runs of words that repeat with a period inside a text, by an online DP over sparse diagonals.

Two equal words, some lag apart, lie on the diagonal of that lag. A pass over the text looks at the
earlier occurrences of each word. Each adds to the match length of its lag, or opens that
diagonal; the length grows by all words that match in a row at once, and a diagonal that ends long
enough is a run right away.

Only earlier occurrences that can grow into a run count. A run matches for at least its own period, so
at lag q the words before must agree too, as many as the largest power of two up to q. Where these
repeat at a short lag themselves, that lag's diagonal is open already, and farther occurrences
matter only at its beginning. So one word repeated through a long text costs little more than prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ship_library

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NEAR = 8
NEAR_CONTEXT = 6

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
FOUND = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def near_occurrences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places where the last NEAR_CONTEXT words have just come to match at a lag below NEAR, and the lags."""
    for lag in range(1, min(NEAR, len(codes) - NEAR_CONTEXT + 1)):
        same = codes[lag:] == codes[:-lag]
        if np.count_nonzero(same) >= NEAR_CONTEXT:
            breaks = np.concatenate([[-1], np.flatnonzero(~same), [len(same)]])
            first = breaks[:-1][np.diff(breaks) > NEAR_CONTEXT] + NEAR_CONTEXT
            yield first + lag, np.full(len(first), lag)


def far_occurrences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags from NEAR on where as many words agree as the lag's largest power of two.

    Contexts double in length; only places whose context occurs twice go on to the next.
    """
    at, ids, size = np.arange(len(codes)), codes, 1
    everywhere = np.full(len(codes), -1)
    while True:
        order = np.argsort(ids, kind="stable")
        equal = ids[order[1:]] == ids[order[:-1]]
        again = np.zeros(len(at), bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        if size >= NEAR:
            before = np.full(len(codes), -1)
            before[at[order[1:][equal]]] = at[order[:-1][equal]]
            place = at[before[at] >= 0]
            place = place[place - before[place] > size // 2]
            earlier = before[place]
            while len(place):
                near = (earlier >= 0) & (place - earlier < 2 * size)
                place, earlier = place[near], earlier[near]
                yield place[place - earlier >= size], (place - earlier)[place - earlier >= size]
                earlier = before[earlier]
        at, ids = at[again], ids[again]
        everywhere[:] = -1
        everywhere[at] = ids
        long = at >= size
        at, ids = at[long], ids[long]
        left = everywhere[at - size]
        at, ids = at[left >= 0], left[left >= 0] * len(codes) + ids[left >= 0]
        size *= 2
        if len(at) < 2 or 2 * size > len(codes):
            return
        ids = np.unique(ids, return_inverse=True)[1]


def matching_words(codes: np.ndarray, place: int, lag: int) -> tuple[int, int]:
    """First and last of the words in a row around ``place`` that equal those ``lag`` earlier.

    Compares ever more words at once, so a long match takes few steps.
    """
    ends = []
    for way in (-1, 1):
        at, step = place, 16
        while lag <= at < len(codes):
            upto = min(at + step, len(codes)) if way > 0 else max(at - step, lag - 1)
            low, high = (at, upto) if way > 0 else (upto + 1, at + 1)
            differ = np.flatnonzero(codes[low:high] != codes[low - lag:high - lag])
            if len(differ):
                at = low + int(differ[0 if way > 0 else -1])
                break
            at, step = upto, 2 * step
        ends.append(at - way)
    return ends[0], ends[1]


def periodic_runs(codes: np.ndarray, least: int = 12) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of numbered words, by start and period.

    A run is as long as it can be, at least ``least`` words (12 or more) and two periods, and has no smaller period.
    """
    occurrences: dict[int, list[int]] = {}
    for places, lags in [*near_occurrences(codes), *far_occurrences(codes)]:
        for place, lag in zip(places.tolist(), lags.tolist(), strict=True):
            occurrences.setdefault(place, []).append(lag)
    active: dict[int, int] = {}
    found: dict[tuple[int, int], int] = {}
    for place in sorted(occurrences):
        for lag in occurrences[place]:
            if active.get(lag, -1) >= place:
                continue
            first, active[lag] = matching_words(codes, place, lag)
            matched = active[lag] - first + 1
            if matched >= max(lag, least - lag):
                run = (first - lag, matched + lag)
                found[run] = min(lag, found.get(run, lag))
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda r: (r[0], r[2]))


def runs_in_text(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
    """Number of words, runs, and the words that stay once every run keeps only its first period."""
    words = WORD.findall(text or "")
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    runs = periodic_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    if runs:
        drop = np.zeros(len(words), bool)
        for start, length, period in runs:
            drop[start + period:start + length] = True
        return len(words), runs, " ".join([words[i] for i in np.flatnonzero(~drop).tolist()])
    return len(words), runs, " ".join(words)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Adds n_words, runs (structs of start, length, period) and collapsed to ``docs``, which needs text.

    Words are separated by white space. ``collapsed`` joins by single spaces the words that stay. Null, empty
    and blank texts have no words, no runs and an empty collapsed text. Each row is searched by
    itself and whole, so repeated rows give equal results. Columns of ``docs`` with these names are
    replaced.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf(FOUND)
    def searched(texts: pa.Array) -> pa.Array:
        found = [runs_in_text(t.as_py()) for t in texts]
        runs = [[{"start": s, "length": n, "period": p} for s, n, p in r] for _, r, _ in found]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _, _ in found], pa.int64()), pa.array(runs, RUNS), pa.array([c for _, _, c in found], pa.string())],
            names=["n_words", "runs", "collapsed"])

    found = docs.withColumn("__found", searched("text"))
    return found.withColumns({c: F.col(f"__found.{c}") for c in ("n_words", "runs", "collapsed")}).drop("__found")


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of ``find_periodic_runs``: doc_id, n_runs, its longest run and digests of the runs and of the collapsed text."""
    ranked = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("__best", ranked).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("__best.before")).alias("start"), "__best.length",
        (-F.col("__best.shorter")).alias("period"),
        F.expr("1000 * __best.length div -__best.shorter").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
