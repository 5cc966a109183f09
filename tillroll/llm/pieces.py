"""Encode texts piece by piece, each distinct piece once for all texts.

A block of neighbouring texts keeps its distinct pieces once and every text as their numbers, in order.
Only the distinct pieces are dealt to buckets by value, where equal ones from all blocks meet and are
encoded once. Their ids go back to the blocks and take the places of the numbers. Ids are half of what is
shuffled, and bz2 makes them about a sixth smaller than zstd does.

Memory is bounded by the size of a block and by the distinct pieces of one bucket. There are as many
buckets as shuffle partitions, so more data calls for more partitions, as in any shuffle.
"""

from __future__ import annotations

import bz2
import zlib
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.session import ship_library

BLOCK_CHARS = 8_000_000
BLOCK_TEXTS = 10_000
ZSTD_LEVEL = 6
LONG_PIECE = 32


class Numbering(dict):
    """Numbers keys from 0 as they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def to_bytes(numbers: list[int] | np.ndarray) -> bytes:
    """Numbers below 2^32 as bytes; the two halves of each stand apart, as the upper one is mostly 0."""
    return np.asarray(numbers, np.uint32).view(np.uint16).reshape(-1, 2).T.tobytes()


def from_bytes(flat: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(flat, np.uint16).reshape(2, -1).T).view(np.uint32).ravel()


def pack(numbers: list[int] | np.ndarray) -> bytes:
    return zstandard.compress(to_bytes(numbers), ZSTD_LEVEL)


def unpack(blob: bytes) -> np.ndarray:
    return from_bytes(zstandard.decompress(blob))


def blocks_of(batches: Iterator[pa.RecordBatch], block_chars: int) -> Iterator[tuple[list[str], pa.Array]]:
    """Runs of neighbouring texts of about ``block_chars`` characters, with the other column of their rows.

    A run may span batches, so that these can be small. Short texts end it at BLOCK_TEXTS.
    """
    texts, others, size = [], [], 0
    for batch in batches:
        start = 0
        for at, text in enumerate(batch.column(0), 1):
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= block_chars or len(texts) == BLOCK_TEXTS:
                yield texts, pa.concat_arrays([*others, batch.column(1).slice(start, at - start)])
                texts, others, size, start = [], [], 0, at
        others.append(batch.column(1).slice(start))
    if texts:
        yield texts, pa.concat_arrays(others)


def encode_pieces(docs: DataFrame, *, text: str, ids: str, split: Callable[[str], list[str]],
                  encode: Callable[[str], list[int]], mend: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Replace the column ``text`` by ``ids`` (array<int>): the ids of all its pieces in order.

    ``mend`` gets the ids of a text and the places where pieces after the first begin, and returns the
    ids that the text has as a whole. Null texts count as empty. Repeated rows stay; all other
    columns are kept. ``docs`` must give its rows in the same order when it is read again, as files
    do. Where it does not and a lost task is repeated, the job fails rather than mix up texts: write
    such rows to a table first. Smaller blocks (``block_chars``) take less memory, but shuffle more pieces twice.
    """
    ship_library(docs.sparkSession)
    n_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                       F.struct(*own, F.lit(0).alias("__none")).alias("others"))
    kind = rows.schema["others"].dataType.simpleString()
    others_type = to_arrow_type(DataType.fromDDL(kind))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text as numbers under its block, and the block's distinct pieces under buckets below 0."""
        names = ["target", "block", "numbers", "lengths", "letters", "others"]
        for texts, others in blocks_of(batches, block_chars):
            key, pieces, n = xxhash.xxh64(), Numbering(), len(texts)
            numbers = [pack(list(map(pieces.__getitem__, split(t)))) for t in texts]
            letters = [p.encode() for p in pieces]
            for part in (*numbers, *letters):
                key.update(part)
            block = key.intdigest() >> 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * n, pa.int64()), pa.array([block] * n, pa.int64()), pa.array(numbers, pa.binary()),
                 pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()), others.cast(others_type)], names=names)
            # Numbers of a bucket ascend, so only their steps are kept.
            bucket = np.array([zlib.crc32(p) % n_buckets for p in letters], np.int64)
            order = np.argsort(bucket, kind="stable")
            some = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1 - int(bucket[at[0]]) for at in some], pa.int64()), pa.array([block] * len(some), pa.int64()),
                 pa.array([pack(np.diff(at, prepend=0)) for at in some], pa.binary()),
                 pa.array([pack([len(letters[i]) for i in at]) for at in some], pa.binary()),
                 pa.array([zstandard.compress(b"".join([letters[i] for i in at]), ZSTD_LEVEL) for at in some], pa.binary()),
                 pa.nulls(len(some), others_type)], names=names)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of each piece; buckets come one after another, and what is known of one is then dropped."""
        bucket, known = 0, {}
        for batch in batches:
            for target, block, numbers, lengths, letters in zip(*(batch.column(i) for i in range(5)), strict=True):
                if target.as_py() >= 0:
                    continue
                if target.as_py() != bucket:
                    bucket, known = target.as_py(), {}
                joined, found, start = zstandard.decompress(letters.as_py()), [], 0
                for length in unpack(lengths.as_py()).tolist():
                    piece = joined[start:start + length]
                    start += length
                    key = piece if length <= LONG_PIECE else blake2b(piece, digest_size=16).digest()
                    if key not in known:
                        known[key] = np.array(encode(piece.decode()), np.uint32)
                    found.append(known[key])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()], pa.int64()), pa.array([numbers.as_py()], pa.binary()),
                     pa.array([pack([len(x) for x in found])], pa.binary()), pa.array([bz2.compress(to_bytes(np.concatenate(found)))], pa.binary())],
                    names=["block", "numbers", "lengths", "ids"])

    def assembled(texts: pa.Table, table: pa.Table) -> pa.Table:
        """Put the ids of every piece in the places of its number."""
        if not texts.num_rows or texts["numbers"].null_count or texts["lengths"].null_count < texts.num_rows:
            return pa.table({"others": pa.nulls(0, others_type), "ids": pa.array([], pa.list_(pa.int32()))})
        found: dict[int, np.ndarray] = {}
        for numbers, lengths, flat in zip(table["numbers"], table["lengths"], table["ids"], strict=True):
            some = np.split(from_bytes(bz2.decompress(flat.as_py())), np.cumsum(unpack(lengths.as_py()))[:-1])
            found.update(zip(np.cumsum(unpack(numbers.as_py())).tolist(), some, strict=True))
        lists, none = [], np.zeros(0, np.uint32)
        for numbers in texts["numbers"]:
            parts = [found[i] for i in unpack(numbers.as_py()).tolist()]
            joined = np.concatenate(parts) if parts else none
            if mend and len(parts) > 1:
                joined = mend(joined, np.cumsum([len(p) for p in parts[:-1]]))
            lists.append(joined)
        ends = np.cumsum([0, *map(len, lists)])
        flat = np.concatenate(lists).view(np.int32)
        del found, lists
        return pa.table({"others": texts["others"].cast(others_type),
                         "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))})

    dealt = rows.mapInArrow(numbered, "target long, block long, numbers binary, lengths binary, letters binary, "
                                      f"others {kind}").repartition("target")
    by_piece = dealt.sortWithinPartitions("target").mapInArrow(encoded, "block long, numbers binary, lengths binary, ids binary")
    out = dealt.groupBy("target").cogroup(by_piece.groupBy("block")).applyInArrow(assembled, f"others {kind}, ids array<int>")
    return out.select(*[F.col(f"others.`{c}`") for c in docs.columns if c != text], F.col("ids").alias(ids))
