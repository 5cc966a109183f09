"""Byte-level BPE by reuse of chunks that documents share, with special tokens recognized in texts.

A rolling hash over the last characters decides where a text is cut, so a passage is cut alike wherever it
stands. Each distinct chunk is encoded once for all documents. A cut may fall inside a word, and the
ids beside it then differ from those of the whole text. So each join is repaired: the stretch around
it is encoded anew, out to the nearest places on both sides where every encoding has to split, which
is before white space that follows a printable character. There the new ids agree with the old.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import PATTERN
from tillroll.llm.pieces import encode_pieces

END_OF_TEXT = "<|endoftext|>"
WINDOW = 16
CHUNK_CHARS = 512
FACTOR = 0x9E3779B1


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The rank file in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file; the end-of-text token follows the last rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chunks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(1 << 13)
def _encoded(path: str, text: str) -> list[int]:
    return _encoding(path).encode(text, allowed_special="all")


@cache
def _tokens(path: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Every token's bytes, whether it begins with white space, and whether it ends in a printable ASCII character."""
    encoding = _encoding(path)
    table = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    return table, np.array([t[:1] in (b" ", b"\n") for t in table]), np.array([0x20 < t[-1] < 0x7F for t in table])


def split_chunks(text: str) -> list[str]:
    """Cut where a hash of the last WINDOW characters says so, every CHUNK_CHARS characters on average."""
    hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    width = 1
    while width < WINDOW and width < len(hashes):
        wider = hashes.copy()
        wider[width:] += hashes[:-width] * np.uint32(pow(FACTOR, width, 1 << 32))
        hashes, width = wider, 2 * width
    cuts = np.flatnonzero((hashes >> np.uint32(8)) % CHUNK_CHARS == 0) + 1
    ends = [0, *cuts[(cuts >= WINDOW) & (cuts < len(text))].tolist(), len(text)]
    return [text[a:b] for a, b in zip(ends, ends[1:], strict=False)] if text else []


def repair_joins(ids: np.ndarray, joins: np.ndarray, path: str) -> np.ndarray:
    """The ids of a whole text from those of its chunks, which begin at ``joins``."""
    table, spaced, printable = _tokens(path)
    agreed = np.concatenate([[0], np.flatnonzero(printable[ids[:-1]] & spaced[ids[1:]]) + 1, [len(ids)]])
    after = np.searchsorted(agreed, joins)
    parts, upto = [], 0
    for k in np.unique(after[agreed[after] != joins]).tolist():
        start, end = int(agreed[k - 1]), int(agreed[k])
        stretch = b"".join([table[i] for i in ids[start:end].tolist()]).decode()
        parts += [ids[upto:start], np.array(_encoded(path, stretch), np.uint32)]
        upto = end
    return np.concatenate([*parts, ids[upto:]])


def encode(docs: DataFrame, path: str, *, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``ids`` (array<int>).

    An end-of-text mark inside a text becomes its special token; none are added. Null and
    empty texts have no ids. Texts are encoded whole, however long. Repeated rows stay and are encoded
    alike; all other columns are kept. ``docs`` must give its rows in the same order when read again
    (see ``pieces``).
    """
    return encode_pieces(docs, text=text, ids=ids, split=split_chunks,
                         encode=lambda chunk: _encoding(path).encode(chunk, allowed_special="all"),
                         mend=lambda found, joins: repair_joins(found, joins, path))


def decode(ids: Column, path: str) -> Column:
    """The text that the ids stand for, special tokens included; bytes that are no UTF-8 become U+FFFD."""

    @F.pandas_udf("string")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = _tokens(path)[0]
        for batch in batches:
            yield pd.Series([b"".join(map(table.__getitem__, row.tolist())).decode(errors="replace") for row in batch], dtype=object)

    return joined(ids)
