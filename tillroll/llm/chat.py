"""Rebuild conversations from their event logs and render them as training text.

A log holds what a chat service stored while messages were written: streamed
pieces of text, edits, regenerations.  The log is partitioned by conversation
and sorted by sequence; a task folds the events of one conversation after the
other into its final messages and renders them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Strings that steer common chat models; inside a message they must not act.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_RESTS = "|".join(re.escape(x[1:]) for x in CONTROL)
_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_RESTS}))")
_UNESCAPE = re.compile(rf"([<\[])\\(?=\\*(?:{_RESTS}))")
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)

FORMATTED = "conv_id long, n_turns long, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, escaped ones included."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return _UNESCAPE.sub(r"\1", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def fold(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """``(role, text)`` of the final messages from ``(kind, message_id, role, text)`` events in order.

    The first event of a message opens it, after the messages already open.
    ``delta`` appends to its text, ``edit`` replaces it, and ``regenerate``
    empties it and removes every message opened later.  Another kind changes nothing.
    """
    messages: dict = {}
    for kind, message_id, role, text in events:
        if message_id not in messages:
            messages[message_id] = (role or "", [])
        parts = messages[message_id][1]
        if kind == "delta":
            parts.append(text or "")
        elif kind == "edit":
            parts[:] = [text or ""]
        elif kind == "regenerate":
            parts.clear()
            if next(reversed(messages)) != message_id:
                later = list(messages)
                for key in later[later.index(message_id) + 1 :]:
                    del messages[key]
    return [(role, "".join(parts)) for role, parts in messages.values()]


def render(messages: list[tuple[str, str]], learnt_role: str = "assistant") -> tuple[str, list[dict]]:
    """The training text, and the spans (in characters) of the texts under the loss mask."""
    out, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == learnt_role:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out.append(f"{head}{body}{END}\n")
        at += len(out[-1])
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` messages of a rendered conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(events: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """``conv_id, n_turns, formatted, loss_spans``: one row per conversation of the log.

    ``events`` has ``conv_id, seq, kind, message_id, role, text``.  Equal
    sequence numbers are ordered by message, kind and text; nulls come first.
    Null texts and roles count as empty; rows with a null ``conv_id`` form one conversation.
    A task holds one conversation at a time.
    """
    columns = ["conv_id", "seq", "message_id", "kind", "text", "role"]
    ordered = events.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, log = None, []
        for batch in batches:
            for conv_id, _, message_id, kind, text, role in zip(*(c.to_pylist() for c in batch.columns)):
                if log and conv_id != current:
                    yield current, fold(log)
                    log = []
                current = conv_id
                log.append((kind, message_id, role, text))
        if log:
            yield current, fold(log)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for conv_id, messages in conversations(batches):
            text, spans = render(messages, learnt_role)
            rows.append({"conv_id": conv_id, "n_turns": len(messages), "formatted": text, "loss_spans": spans})
            size += len(text)
            if size > 8_000_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(span))])
    return ordered.withColumn("conv_id", F.col("conv_id").cast("long")).mapInArrow(run, FORMATTED)
