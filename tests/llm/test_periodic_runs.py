"""Repeated runs against a search of every lag."""

from __future__ import annotations

import itertools
import random

import numpy as np

from tillroll.llm import periodic_runs


def every_lag(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 2 + 1):
        for same, places in itertools.groupby(range(lag, len(words)), lambda i, lag=lag: words[i] == words[i - lag]):
            at = list(places)
            if same and len(at) + lag >= max(12, 2 * lag):
                found.setdefault((at[0] - lag, len(at) + lag), lag)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_of_every_lag():
    rng = random.Random(5)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [list(fibonacci[-1]), ["a"] * 40 + ["b"] + ["a"] * 40, (["a"] * 30 + ["b"]) * 5, list("ab" * 30 + "a" + "ab" * 30)]
    for _ in range(1500):
        words: list[int] = []
        while len(words) < rng.randrange(10, 150):
            words += ([rng.randrange(3) for _ in range(rng.randrange(1, 25))] * rng.randrange(1, 6))[:80]
        texts.append(words)
    for words in texts:
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        assert periodic_runs.periodic_runs(np.array([numbers[w] for w in words])) == every_lag(words)


def test_collapsed_text_and_digests(spark, odd_docs):
    # Made-up looping output.
    rows = [(1, "so it goes on and on " + "and on " * 8 + "until it ends", 0), (2, "a b c " * 3, 0), (3, "x " * 200_000, 0)]
    found = periodic_runs.find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int"))
    one, two, three = found.orderBy("doc_id").collect()
    assert one.collapsed == "so it goes on and until it ends" and [tuple(r) for r in one.runs] == [(3, 19, 2)]
    assert two.runs == [] and two.collapsed == "a b c a b c a b c" and two.n_words == 9
    assert [tuple(r) for r in three.runs] == [(0, 200_000, 1)] and three.collapsed == "x"
    digests = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.find_periodic_runs(odd_docs)).collect()}
    assert digests[0].n_runs == 0 and digests[0].start is None and digests[0].collapsed_sha256 == digests[1].collapsed_sha256
    assert digests[5].exponent_milli == 3_000_000 and digests[5].period == 1
    assert periodic_runs.find_periodic_runs(odd_docs).count() == odd_docs.count()
    assert periodic_runs.find_periodic_runs(odd_docs.limit(0)).count() == 0
