"""Byte-level BPE encoding and decoding of whole texts by the rank file of a public tokenizer.

Texts split into pre-tokens, which repeat far more often than they differ. Each distinct one is
encoded once for all texts, and its ids are joined back by position. Texts themselves are never
shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import BLOCK_CHARS, encode_pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """The rank file in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


@cache
def _token_bytes(path: str) -> list[bytes]:
    ranks = _ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def encode(docs: DataFrame, path: str, *, text: str = "text", ids: str = "ids", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Replace the column ``text`` by ``ids`` (array<int>), as ordinary encoding without special tokens.

    Null and empty texts have no ids. Repeated rows stay and are encoded alike; all other
    columns are kept. ``docs`` must give its rows in the same order when read again, and
    ``block_chars`` bounds the memory of a task (see ``pieces``).
    """
    return encode_pieces(docs, text=text, ids=ids, split=SPLIT.findall, block_chars=block_chars,
                         encode=lambda word: _encoding(path).encode_ordinary(word))


def decode(ids: Column, path: str) -> Column:
    """The bytes that the ids stand for: each id looks up its row of the token-byte table."""

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = _token_bytes(path)
        for batch in batches:
            yield pd.Series([b"".join(map(table.__getitem__, row.tolist())) for row in batch], dtype=object)

    return joined(ids)
