"""Rebuild conversations from event logs and render them as training text with a loss mask.

A conversation is a log of events ordered by ``seq``:

* ``message`` opens a message with its role and text;
* ``delta`` appends text to the last message, as streamed answers arrive;
* ``edit`` puts text in place of message number ``target`` and drops all later messages;
* ``regenerate`` empties the last message, which later deltas fill again.

Unknown kinds, and events that name no existing message, change nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.grouped import whole_groups
from tillroll.session import ship_library

ASSISTANT = "assistant"
MARKS = {True: ("<s>", "</s>"), False: ("[INST]", "[/INST]")}
CONTROL = re.compile(r"\\|(?<=<)(?=/?s>)|(?<=\[)(?=/?INST\])")
FORMATTED = "conv_id long, formatted string, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """Break control strings with a backslash; backslashes double."""
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


def fold_events(events: Iterator[tuple[str, str, str, int]]) -> list[tuple[str, str]]:
    """Final (role, text) messages after events (kind, role, text, target) in order."""
    messages: list[tuple[str, list[str]]] = []
    for kind, role, text, target in events:
        if kind == "message":
            messages.append((role, [text]))
        elif kind == "delta" and messages:
            messages[-1][1].append(text)
        elif kind == "edit" and 0 <= target < len(messages):
            del messages[target + 1:]
            messages[target] = (messages[target][0], [text])
        elif kind == "regenerate" and messages:
            messages[-1] = (messages[-1][0], [])
    return [(role, "".join(parts)) for role, parts in messages]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation and the ranges of it that hold assistant texts."""
    parts, loss, at = [], [], 0
    for role, text in messages:
        opening, closing = MARKS[role == ASSISTANT]
        head, body = opening + escape(role).replace("\n", "\\n") + "\n", escape(text)
        if role == ASSISTANT:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, closing]
        at += len(head) + len(body) + len(closing)
    return "".join(parts), loss


def parse(formatted: str) -> list[tuple[str, str]]:
    """Read the (role, text) messages back from a formatted conversation."""
    messages, at = [], 0
    while at < len(formatted):
        opening, closing = MARKS[formatted.startswith("<s>", at)]
        newline = formatted.index("\n", at)
        end = formatted.index(closing, newline)
        messages.append((unescape(formatted[at + len(opening):newline]), unescape(formatted[newline + 1:end])))
        at = end + len(closing)
    return messages


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss.

    ``events`` needs conv_id, seq, kind, role, text and target; other columns are ignored. Null
    texts and roles count as empty. Events with equal seq are taken in the order of their other
    columns, repeated rows each count, and an empty log gives an empty result. Events without a
    conv_id form one conversation whose conv_id is null.
    """
    ship_library(events.sparkSession)
    columns = ["conv_id", "seq", "kind", "role", "text", "target"]

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["named", "conv_id"]):
            out = []
            for (named, conv_id), log in rows.groupby(["named", "conv_id"], sort=False):
                text, loss = render(fold_events(zip(log["kind"], log["role"], log["text"], log["target"], strict=True)))
                out.append((named, conv_id, text, loss))
            yield pd.DataFrame(out, columns=["named", "conv_id", "formatted", "loss"])

    # Python gets no null ids, as they would turn the others into floats.
    log = events.select(*columns, F.col("conv_id").isNotNull().alias("named")).withColumns({
        "conv_id": F.coalesce("conv_id", F.lit(0)),
        "text": F.coalesce("text", F.lit("")), "role": F.coalesce("role", F.lit("")),
        "target": F.coalesce("target", F.lit(-1))})
    found = log.repartition("named", "conv_id").sortWithinPartitions("named", *columns).mapInPandas(formatted, f"named boolean, {FORMATTED}")
    return found.select(F.when(F.col("named"), F.col("conv_id")).alias("conv_id"), "formatted", "loss")


def read_back(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
    """What a formatted conversation holds: number of turns, all turns as lines, text under the loss mask."""
    turns = [parse(f) for f in formatted]
    return pd.DataFrame({
        "n_turns": [len(t) for t in turns],
        "turns": ["".join(f"{role}\n{text}\n" for role, text in t) for t in turns],
        "loss_text": ["".join(unescape(f[s["start"]:s["end"]]) for s in spans)
                      for f, spans in zip(formatted, loss, strict=True)]})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, all read back from the output."""
    found = F.pandas_udf(read_back, "struct<n_turns:long,turns:string,loss_text:string>")("formatted", "loss")
    return formatted.select("conv_id", found.alias("r"), F.char_length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", "r.n_turns", F.sha2("r.turns", 256).alias("turns_sha256"),
        F.char_length("r.loss_text").cast("long").alias("loss_chars"), F.sha2("r.loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
