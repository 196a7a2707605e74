"""Conversations for training, rebuilt from the event log of a chat service.

A log row belongs to a conversation and has a sequence number, a message number, a
role and a text. ``delta`` adds its text to the message, ``edit`` puts its text in the
message's place, ``regenerate`` empties it for another attempt. Spark deals the log out by
conversation and sorts it by sequence; each task folds one conversation after the other
into final messages, so that it holds one conversation at a time, and renders it.

In the rendered form every turn stands between control strings. Where a text holds such
a string itself, a backslash after its first character tells it apart; one more is put
where some are there already, so reading back restores every text exactly.

Results: one row per conversation (a null id is a conversation too). A null text is
empty, a null role has no name. Messages stand in the order of their first events; equal
sequence numbers are taken by message, then kind, then text. An empty log gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

LOG_COLUMNS = ["seq", "message", "kind", "role", "text"]
MARKS = {"user": ("[INST] ", " [/INST]"), "system": ("<<SYS>> ", " <</SYS>>"), "assistant": ("<s> ", " </s>")}
_CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|</?SYS>>|/?s>|ROLE |/ROLE\])")
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|<<SYS>> (.*?) <</SYS>>|<s> (.*?) </s>|\[ROLE ([^\]]*)\] (.*?) \[/ROLE\]", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda found: found[1] + found[2][1:] + found[3], text)


def fold(events: Iterator[tuple]) -> list[tuple[str, str]]:
    """Final (role, text) messages of one conversation's sorted events."""
    messages: dict[object, tuple[str, list[str]]] = {}
    for _, message, kind, role, text in events:
        parts = messages.setdefault(message, (role or "", []))[1]
        if kind in ("edit", "regenerate"):
            parts.clear()
        if kind != "regenerate":
            parts.append(text or "")
    return [(role, "".join(parts)) for role, parts in messages.values()]


def render(messages: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation and the spans of the texts to learn, in code points."""
    parts, spans, size = [], [], 0
    for role, text in messages:
        before, after = MARKS.get(role) or (f"[ROLE {quote(role, safe='')}] ", " [/ROLE]")
        text = escape(text)
        if role == learn:
            spans.append({"start": size + len(before), "end": size + len(before) + len(text)})
        parts += before, text, after
        size += len(before) + len(text) + len(after)
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) messages of a formatted conversation."""
    turns = []
    for found in _TURN.finditer(formatted):
        if found[4] is not None:
            turns.append((unquote(found[4]), unescape(found[5])))
        else:
            role, number = next((r, n) for r, n in (("user", 1), ("system", 2), ("assistant", 3)) if found[n] is not None)
            turns.append((role, unescape(found[number])))
    return turns


def format_conversations(log: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key``, ``formatted`` and ``loss_spans`` (what to learn) for every conversation of ``log``."""
    kind = log.schema[key].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, spans, size = [], [], [], 0
        kinds = None

        def made() -> pa.RecordBatch:
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return pa.RecordBatch.from_arrays([pa.array(keys, kinds), pa.array(texts, pa.string()), pa.array(spans, span)], [key, "formatted", "loss_spans"])

        def watched():
            nonlocal kinds
            for batch in batches:
                kinds = batch.column(0).type
                yield batch

        for conversation, events in groupby(rows(watched()), key=lambda row: row[0]):
            text, found = render(fold(event[1:] for event in events))
            keys.append(conversation)
            texts.append(text)
            spans.append(found)
            size += len(text)
            if size > 4_000_000:
                yield made()
                keys, texts, spans, size = [], [], [], 0
        if keys:
            yield made()

    dealt = log.select(key, *LOG_COLUMNS).repartition(key).sortWithinPartitions(key, *LOG_COLUMNS[:3], "text")
    return dealt.mapInArrow(run, f"{key} {kind}, formatted string, loss_spans array<struct<start:bigint,end:bigint>>")
