"""Formatting conversations with a chat template, and locating each turn in the result.

A template is a black box: a function from a list of messages to one string.
To find which characters belong to which turn, the first message is rendered,
then the first two, and so on; what each rendering adds to the one before is
that turn's span. A template that changes earlier output when a turn is added
(some drop earlier reasoning, for example) is detected because the new
rendering does not start with the old one; such a conversation is marked and
gets no spans, since a loss mask over rewritten history would be wrong.

Within a turn's span, the text itself is located by rendering the turn with two
different one-letter texts in its place: they agree up to where the text starts
and again from where it ends.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = dict[str, str]
Template = Callable[[list[Message]], str]

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

FORMATTED = (
    "conv_id long, formatted string, keeps_history boolean, "
    "turns array<struct<start: long, end: long, text_start: long, text_end: long, in_loss: boolean>>"
)


def escape(text: str) -> str:
    """Make control strings harmless: one more backslash between ``<`` and ``|``. Undone by :func:`unescape`."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(messages: list[Message]) -> str:
    """Each turn between control strings, its role on the first line; control strings in texts are escaped."""
    return "".join(f"{TURN_START}{_role_line(m['role'])}\n{escape(m['text'])}{TURN_END}\n" for m in messages)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def read_turn(rendered: str) -> Message:
    """Read one turn rendered by :func:`marked_turns` back into its role and text."""
    role, _, text = rendered.removeprefix(TURN_START).removesuffix(f"{TURN_END}\n").partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return {"role": role, "text": unescape(text)}


def turn_spans(messages: list[Message], template: Template) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """The rendered conversation and each turn's ``(start, end, text_start, text_end)``.

    The spans are None if the template rewrites history.
    """
    spans, before = [], ""
    for n, message in enumerate(messages, 1):
        rendered = template(messages[:n])
        if not rendered.startswith(before):
            return template(messages), None
        a, b = (template([*messages[: n - 1], {**message, "text": probe}]) for probe in "ab")
        text_start = len(os.path.commonprefix([a, b]))
        spans.append((len(before), len(rendered), text_start, len(rendered) - (len(a) - text_start - 1)))
        before = rendered
    return before, spans


def format_conversations(
    conversations: DataFrame, template: Template = marked_turns, loss_roles: tuple[str, ...] = ("assistant",)
) -> DataFrame:
    """One row per conversation: the formatted string and where its turns lie in it.

    ``conversations`` has ``conv_id, turn, role, text``. Turns are taken in the
    order of ``turn`` (NULL first; ties by role, then text). A NULL role or text
    is an empty one; repeated rows are repeated turns; rows without a
    conversation id are left out. ``in_loss`` marks the turns of ``loss_roles``:
    their text, from ``text_start`` to ``text_end``, is what a model learns to write.
    Offsets count code points. A conversation has to fit in a task's memory, as
    its formatted string does.
    """
    turn = F.struct(
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    whole = conversations.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    messages = whole.select(F.col("conv_id").cast("long"), F.transform("t", lambda t: F.struct(t["role"], t["text"])).alias("t"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow_schema()
        for batch in rows:
            made = []
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                turns = [dict(zip(("role", "text"), t.values())) for t in turns]
                formatted, spans = turn_spans(turns, template)
                marked = [(*span, t["role"] in loss_roles) for span, t in zip(spans or [], turns)]
                names = ("start", "end", "text_start", "text_end", "in_loss")
                made.append((conv_id, formatted, spans is not None, [dict(zip(names, m)) for m in marked]))
            if made:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*made), schema)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return messages.mapInArrow(batches, FORMATTED)


def _arrow_schema() -> pa.Schema:
    offsets = [(name, pa.int64()) for name in ("start", "end", "text_start", "text_end")]
    turns = pa.list_(pa.struct([*offsets, ("in_loss", pa.bool_())]))
    return pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("keeps_history", pa.bool_()), ("turns", turns)])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations with :func:`marked_turns`, read them back and return digests of what was read.

    ``turns_sha256`` covers each turn's role, a line feed, its text and a line feed;
    ``loss_chars`` and ``loss_sha256`` cover the texts under the loss mask, joined.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            made = []
            for conv_id, formatted, turns in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "formatted", "turns"))):
                read = [read_turn(formatted[t["start"] : t["end"]]) for t in turns]
                whole = "".join(f"{t['role']}\n{t['text']}\n" for t in read)
                loss = "".join(unescape(formatted[t["text_start"] : t["text_end"]]) for t in turns if t["in_loss"])
                sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
                made.append((conv_id, len(read), sha(whole), len(loss), sha(loss), len(formatted)))
            if made:
                names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*made))), names)

    return format_conversations(conversations).mapInArrow(
        batches,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
