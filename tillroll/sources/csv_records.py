"""Numbered records of CSV files that are read in splits.

A quoted field may hold line breaks, so a line is not always a record, and whether a split of a
large file begins inside a quoted field depends on all text before it. A first pass tells for every
split how many records end in it and whether a field is open at its end, once for each way it
may begin. Chained per file, these small facts give each split its beginning, and a second pass
cuts the records. Files stay split, and no file passes through one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed

BLANK = ("", "\r")
CLOSED = re.compile(r'[^"]*(?:""[^"]*)*"(?!")')


def field_open(line: str, opened: bool) -> bool:
    """Whether a quoted field is open at the end of a line; a quote opens one only where a field begins."""
    if '"' not in line:
        return opened
    at = 0
    while True:
        if opened or line.startswith('"', at):
            closed = CLOSED.match(line, at if opened else at + 1)
            if not closed:
                return True
            at, opened = closed.end(), False
        at = line.find(",", at) + 1
        if not at:
            return False


def _split_facts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per split: records ended and open field at the end, for a closed and for an open beginning; its first record."""
    facts: dict[tuple, list] = {}
    for batch in batches:
        for path, block, line in zip(batch["path"], batch["block"], batch["line"], strict=True):
            seen = facts.setdefault((path, block), [0, False, 0, True, []])
            if line not in BLANK or seen[1]:
                if not seen[0] and block == 0:
                    seen[4].append(line)
                seen[1] = field_open(line, seen[1])
                seen[0] += not seen[1]
            if line not in BLANK or seen[3]:
                seen[3] = field_open(line, seen[3])
                seen[2] += not seen[3]
    yield pd.DataFrame([(*key, *seen[:4], "\n".join(seen[4])) for key, seen in facts.items()],
                       columns=["path", "block", "n_closed", "open_after_closed", "n_open", "open_after_open", "header"])


def _chain(splits: pd.DataFrame) -> pd.DataFrame:
    """How each split of one file begins and ends: records before it, and whether a field is open."""
    number, opened, rows = 0, False, []
    for s in splits.sort_values("block").itertuples():
        after = bool(s.open_after_open if opened else s.open_after_closed)
        rows.append((s.path, s.block, number, opened, after))
        number += s.n_open if opened else s.n_closed
        opened = after
    return pd.DataFrame(rows, columns=["path", "block", "before", "opened", "open_after"])


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records of the lines of whole splits; parts of one that goes on in another split are marked."""
    columns = ["file_name", "path", "number", "block", "whole", "record"]
    split, held, of_split = None, [], None
    number, opened, whole = 0, False, True

    def left_over() -> list[tuple]:
        return [(of_split[0], of_split[1], number, of_split[2], False, "\n".join(held))] if held else []

    for batch in batches:
        rows = []
        for name, path, block, line, before, begins_open in batch[["file_name", "path", "block", "line", "before", "opened"]].itertuples(
                index=False, name=None):
            if (path, block) != split:
                rows += left_over()
                split, held, of_split = (path, block), [], (name, path, block)
                number, opened, whole = before + 1, begins_open, not begins_open
            if line not in BLANK or opened:
                held.append(line)
                opened = field_open(line, opened)
                if not opened:
                    rows.append((name, path, number, block, whole, "\n".join(held)))
                    held, number, whole = [], number + 1, True
        yield pd.DataFrame(rows, columns=columns)
    yield pd.DataFrame(left_over(), columns=columns)


def csv_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records (file_name, path, number, record) and headers (path, header) of text lines.

    ``lines`` are rows (file_name, path, block, line) as a text scan gives them: whole splits, in order.
    The header is record 1. Empty lines between records are no records. A quoted field that is never closed
    makes the rest of its file one record.
    """
    facts = checkpointed(lines.select("path", "block", "line").mapInPandas(
        _split_facts, "path string, block long, n_closed long, open_after_closed boolean, n_open long, open_after_open boolean, "
                      "header string"))
    starts = checkpointed(facts.drop("header").groupBy("path").applyInPandas(
        _chain, "path string, block long, before long, opened boolean, open_after boolean"))
    # One row per file split, a million for over 100 TB. A join that shuffles would lose the order of lines.
    placed = lines.join(F.broadcast(starts.drop("open_after")), ["path", "block"])
    cut = placed.mapInPandas(_cut, "file_name string, path string, number long, block long, whole boolean, record string")
    records = cut.where("whole")
    if not starts.where("open_after").isEmpty():
        parts = cut.where("not whole").groupBy("file_name", "path", "number").agg(
            F.array_sort(F.collect_list(F.struct("block", "record"))).alias("parts"))
        records = records.unionByName(parts.withColumn("record", F.array_join("parts.record", "\n")), allowMissingColumns=True)
    ended = {c: F.regexp_replace(c, "\\r$", "") for c in ("record", "header")}
    return (records.select("file_name", "path", "number", ended["record"].alias("record")),
            facts.where("block = 0").select("path", ended["header"].alias("header")))
