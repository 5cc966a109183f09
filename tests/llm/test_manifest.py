"""The dataset manifest against hash trees built by hand."""

from __future__ import annotations

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from tillroll.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, root int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def rows_of(sizes: dict, first: int = -40, step: int = 37) -> list[tuple]:
    ids = itertools.count(first, step)
    return [(next(ids), None if i % 5 == 0 else f"s{i % 3}", lang, None if i % 7 == 0 else i, None if i % 4 == 0 else "é" * (i % 9), "x", 1)
            for i in range(max(sizes.values())) for lang, n in sizes.items() if i < n]


@pytest.mark.parametrize("directory_bits", [5, 16])
def test_roots_match_trees_by_hand(spark, monkeypatch, directory_bits):
    monkeypatch.setattr(manifest, "DIRECTORY_BITS", directory_bits)
    rows = rows_of({"en": 21, None: 1, "de": 8, "": 3, "é": 2})
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    by_lang = {lang: tree([leaf(r) for r in sorted(rows, key=lambda r: r[0]) if r[2] == lang]) for lang in {r[2] for r in rows}}
    root = tree([by_lang[lang] for lang in sorted(by_lang, key=lambda v: (v is not None, (v or "").encode()))])
    found = manifest.check_rows(docs, manifest.build_manifest(docs)).collect()
    assert len(found) == len(rows) and all(r.verified and r.root == root for r in found)
    lang_of = {r[0]: r[2] for r in rows}
    assert all(r.subroot == by_lang[lang_of[r.doc_id]] for r in found)


def test_long_groups_take_several_arrays(spark):
    rows = rows_of({"en": 600, "de": 257}, first=2**40, step=1)
    docs = spark.createDataFrame(rows, SCHEMA)
    built = manifest.build_manifest(docs).collect()
    assert {r.subroot for r in built} == {tree([leaf(r) for r in rows if r[2] == lang]) for lang in ("en", "de")}


def test_changed_repeated_and_unknown_rows(spark):
    rows = rows_of({"en": 5, "de": 4})
    docs = spark.createDataFrame(rows, SCHEMA)
    built = manifest.build_manifest(docs.union(docs.limit(3)))
    changed = docs.withColumn("text", F.when(F.col("doc_id") == rows[2][0], "changed").otherwise(F.col("text")))
    odd = spark.createDataFrame([(None, "s", "en", 1, "no id", "x", 1), (999, "s", "en", 1, "unknown", "x", 1), rows[0], rows[0]], SCHEMA)
    found = [(r.doc_id, r.verified) for r in manifest.check_rows(changed.union(odd), built).collect()]
    assert sorted(found, key=str) == sorted([(r[0], r[0] != rows[2][0]) for r in rows] + [(None, False), (999, False), (rows[0][0], True), (rows[0][0], True)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    built = manifest.build_manifest(docs)
    assert built.count() == 0 and manifest.check_rows(docs, built).count() == 0
