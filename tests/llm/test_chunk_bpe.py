"""Encoding by shared chunks against the tokenizer library, on texts that are cut nearly everywhere."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tillroll.llm import chunk_bpe, pieces

PARTS = [" ", "  ", "\n", "\n\n", "\t", "a", "word", "'ll", "'s", "'", "é", "ß", "😀", " ", "　", "\xa0", "12", "3.5", "<|endoftext|>",
         "<|end", "oftext|>", "中文", "!!", "\r\n", "\x1c", "\x85", "Zürich", "I've"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_joins_are_repaired_exactly(monkeypatch, tokenizer):
    monkeypatch.setattr(chunk_bpe, "CHUNK_CHARS", 4)
    path, rng = chunk_bpe.tokenizer_file(), random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(40)))
        chunks = chunk_bpe.split_chunks(text)
        assert "".join(chunks) == text
        ids = [np.array(chunk_bpe._encoded(path, c), np.uint32) for c in chunks]
        if len(ids) > 1:
            ids = [chunk_bpe.repair_joins(np.concatenate(ids), np.cumsum([len(x) for x in ids[:-1]]), path)]
        assert [i for x in ids for i in x.tolist()] == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_passage_is_cut_alike_everywhere():
    passage = " ".join(f"word{i * i}" for i in range(600))
    chunks = set(chunk_bpe.split_chunks(passage))
    assert len(chunks & set(chunk_bpe.split_chunks("Something else before. " + passage + " And after."))) >= len(chunks) - 2 > 5


@pytest.mark.parametrize("block_chars", [1, 4_000_000])
def test_tables_with_odd_rows(spark, monkeypatch, odd_docs, tokenizer, block_chars):
    monkeypatch.setattr(pieces, "BLOCK_CHARS", block_chars)
    path = chunk_bpe.tokenizer_file()
    docs = odd_docs.withColumnRenamed("n", "block")
    encoded = chunk_bpe.encode(docs, path)
    assert encoded.columns == ["doc_id", "source", "lang", "size", "block", "ids"]
    got = encoded.select("doc_id", "ids", chunk_bpe.decode(encoded.ids, path).alias("text")).collect()
    assert len(got) == odd_docs.count()
    for row in got:
        text = ODD_TEXTS[row.doc_id % len(ODD_TEXTS)] or ""
        assert row.text == text and row.ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert chunk_bpe.encode(docs.limit(0), path).count() == 0
