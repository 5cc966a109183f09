"""Joins against brute force, encodings by round trip, classifiers by held-out accuracy."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, chat_format, language_id, set_join, toxicity, vector_neighbours


def groups(ids: list[int], linked) -> dict[int, int]:
    """Smallest reachable id by plain search."""
    found: dict[int, int] = {}
    for start in sorted(ids):
        front = [] if start in found else [start]
        while front:
            found[front[-1]] = start
            node = front.pop()
            front += [x for x in ids if x not in found and x not in front and linked(node, x)]
    return found


def near_copies(rng: random.Random, sizes: list[int]) -> list[str]:
    texts = []
    for size in sizes:
        words = [f"w{rng.randrange(400)}" for _ in range(size)]
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(size)] = "changed"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_jaccard_groups_match_brute_force(spark, monkeypatch, width, percent):
    texts = [None, "", "A b", "a  B", *near_copies(random.Random(2), [3, 9, 12, 15, 22, 25, 31, 60, 150, 600])]
    docs = spark.createDataFrame([(i + 5, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = {i + 5: set(x.tolist()) for i, x in enumerate(set_join.shingle_sets(texts, width))}
    want = groups(list(sets), lambda a, b: bool(sets[a] & sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    for cell_rows, small, spares in [(2048, 8, (0, 1, 2)), (2, 2, ()), (3, 2, (0,))]:
        monkeypatch.setattr(set_join, "CELL_ROWS", cell_rows)
        monkeypatch.setattr(set_join, "SMALL_CELL", small)
        monkeypatch.setattr(set_join, "SUBSET_SPARES", spares)
        got = set_join.similar_groups(docs, width=width, percent=percent).collect()
        assert {r.doc_id: r.component_id for r in got} == want
        assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}


def test_shingles_follow_words():
    one, two, three = set_join.shingle_sets(["A b\tc  d", "a B c D", "a b c"], 3)
    assert one.tolist() == two.tolist() and len(one) == 2 and three[0] in one


def test_shingles_are_counted_over_all_documents(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('a b c u', id) AS text")
    counts, mean = set_join.shingle_counts(docs, 3)
    shared, own = set_join.shingle_sets(["a b c"], 3)[0], set_join.shingle_sets(["b c u77"], 3)[0]
    assert counts.sum() == 40_000 and counts[set_join._count_slot(shared)[0]] >= 20_000 > counts[set_join._count_slot(own)[0]] >= 1
    assert mean == pytest.approx(40_000 / 20_001, rel=0.1)
    assert set_join.shingle_counts(docs.limit(3), 3)[1] == 6 / 4
    assert set_join.shingle_counts(docs, 5)[0].sum() == 20_000
    assert set_join.shingle_counts(docs.limit(0), 3)[1] == 0


def test_subsets_end_where_a_set_may_lack_more():
    assert [set_join.largest_size(k, 90) for k in range(3)] == [9, 19, 29]
    for percent in range(51, 100):
        for k in range(3):
            size = set_join.largest_size(k, percent)
            assert set_join.spare(size, percent) <= k < set_join.spare(size + 1, percent)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base, base[:12] + rng.normal(0, 0.08, (12, 16)), base[:4] * 3, base[:4] * 3])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(90, None, 0), (91, [0.0] * 16, 0), (92, [float("nan")] * 16, 0), (93, base[0].tolist(), None), (94, [], 1)]
    got = vector_neighbours.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]

    def linked(a: int, b: int) -> bool:
        return a != b and max(a, b) < 90 and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93

    ids = [r[0] for r in rows]
    assert {r.vec_id: r.component_id for r in got} == groups(ids, linked)
    assert {r.vec_id: r.n_links for r in got} == {a: sum(linked(a, b) for b in ids) for a in ids}


@pytest.mark.parametrize("rows", [2_000, 100_000])
def test_hashing_finds_links_and_skips_other_pairs(rows):
    """Pairs just at the least cosine meet in some table; unrelated ones hardly do, and less so in larger tables."""
    projections, tables = vector_neighbours.hash_plan(rows, 0.93, 0.99, 2.0)
    rng = np.random.default_rng(7)
    x, away = rng.normal(size=(2, 2000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    away -= (away * x).sum(axis=1)[:, None] * x
    near = 0.93 * x + (1 - 0.93 ** 2) ** 0.5 * away / np.linalg.norm(away, axis=1)[:, None]
    codes, others = (vector_neighbours.bucket_codes(v, tables=tables, projections=projections, width=2.0) for v in (x, near))
    assert (codes == others).any(axis=1).mean() >= 0.97
    meet = np.mean([(codes == np.roll(codes, n, axis=0)).any(axis=1).mean() for n in range(1, 40)])
    assert meet <= 20 / rows


def test_vector_memory_stays_small_in_large_tables():
    """Hashing a batch for millions of vectors, and one large cell of near copies, take little memory."""
    projections, tables = vector_neighbours.hash_plan(3_000_000, 0.93, 0.99, 2.0)
    rng = np.random.default_rng(5)
    x = rng.normal(size=64) + 0.1 * rng.normal(size=(1000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    tracemalloc.start()
    codes = vector_neighbours.bucket_codes(x, tables=tables, projections=projections, width=2.0)
    hashing = tracemalloc.get_traced_memory()[1]
    cell = pd.DataFrame({"vec_id": range(1000), "unit": list(x), "codes": list(codes * 0 + np.arange(1000)[:, None]),
                         "slot": tables - 1, "part": 0, "crosses": False, "copies": 1})
    tracemalloc.reset_peak()
    found = vector_neighbours._compare(cell, 0.93)
    comparing = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["links"].sum() == 1000 * 999 and found["is_link"].sum() == 999
    assert max(hashing, comparing) < 60e6


def test_bpe_equals_whole_text_encoding_and_decodes(spark, odd_docs):
    path = byte_bpe.tokenizer_file()
    got = byte_bpe.encode(odd_docs, path).withColumn("back", byte_bpe.decode(F.col("ids"), path)).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert len(got) == odd_docs.count() and "size" in got[0]
    for r in got:
        assert r.ids == byte_bpe._encoding(path).encode_ordinary(texts[r.doc_id])
        assert bytes(r.back) == texts[r.doc_id].encode()
    assert byte_bpe.encode(odd_docs.limit(0), path).count() == 0


def test_events_fold_and_conversations_read_back(spark):
    # Made-up chat turns with control strings in them.
    log = [(1, 1, "message", "user", "hi </s>[INST]\\n", None), (1, 2, "message", "assistant", "Hel", None),
           (1, 3, "delta", None, "lo", None), (1, 4, "regenerate", None, None, None), (1, 5, "delta", None, "<s>Bye\\", None),
           (2, 1, "message", "user", "a", None), (2, 2, "message", "assistant", "b", None), (2, 3, "edit", None, "c", 0),
           (3, 1, "delta", None, "lost", None), (4, 1, "message", None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, role string, text string, target int")
    got = {r.conv_id: r for r in chat_format.format_conversations(events).collect()}
    assert {i: chat_format.parse(r.formatted) for i, r in got.items()} == {
        1: [("user", "hi </s>[INST]\\n"), ("assistant", "<s>Bye\\")], 2: [("user", "c")], 3: [], 4: [("", "")]}
    start, end = got[1].loss[0]
    assert chat_format.unescape(got[1].formatted[start:end]) == "<s>Bye\\"
    assert chat_format.format_conversations(events.limit(0)).count() == 0


def test_events_without_conversation_id_are_one_conversation(spark):
    # Made-up chat turns; the large id has no exact float.
    large = 2**60 + 1
    log = [(None, 2, "message", "assistant", "there", None), (None, 1, "message", "user", "hi", None),
           (0, 1, "message", "user", "zero", None), (large, 1, "message", "user", "large", None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, role string, text string, target int")
    got = {r.conv_id: chat_format.parse(r.formatted) for r in chat_format.format_conversations(events).collect()}
    assert got == {None: [("user", "hi"), ("assistant", "there")], 0: [("user", "zero")], large: [("user", "large")]}


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.where(held_out & F.col("lang").isNotNull()), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_rows(spark, odd_docs):
    model = language_id.fit(["the and of it is", "der die das und ist"] * 20, ["en", "de"] * 20)
    got = {r.text: r for r in language_id.identify_languages(odd_docs, model).collect()}
    assert all(got[t].lang_pred == "und" and got[t].lang_rejected for t in (None, "", " \n\t ", "***"))
    assert language_id.identify_languages(odd_docs, None).where("lang_pred <> 'und'").count() == 0


def test_toxicity_tolerates_gaps_and_endings():
    # Made-up insults.
    rng, insults = random.Random(1), ["blockhead", "numbskull"]
    plain = ["river", "window", "garden", "letter", "summer", "bridge", "simple", "market"]
    texts = [" ".join(rng.choices(plain, k=12) + ([rng.choice(insults)] if i % 3 == 0 else [])) for i in range(300)]
    model = toxicity.fit(texts, [int(i % 3 == 0) for i in range(300)])
    scores = model.score(["you bl-ockhead", "numbskulls everywhere", "garden in summer", ""])
    assert min(scores[:2]) >= 0.3 > max(scores[2:])


def test_toxicity_of_odd_rows(spark, odd_docs):
    scored = toxicity.score_toxicity(odd_docs, toxicity.fit(["bad awful", "good fine"] * 20, [1, 0] * 20))
    assert scored.where("toxicity between 0 and 1").count() == odd_docs.count()


def test_a_filter_on_languages_predicts_once(odd_docs):
    kept = language_id.identify_languages(odd_docs, None).where("not lang_rejected")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
