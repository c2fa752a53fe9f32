"""Formatting of conversations by a chat template that is only called, never inspected.

The template renders a conversation up to each turn. What two successive outputs share is
history; the rest is the turn. A template that changes what it wrote before is found the same way.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = dict[str, str]
#: Stands for a turn's text to see where a template puts it. From the private use area.
PROBE = "\ue000"

_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
_TURN = re.compile(r"\[INST\](.*?)\n(.*?)\[/INST\]\n|<s>(.*?)</s>\n", re.DOTALL)


def escape(text: str) -> str:
    """Mark control strings of ``instruct_template`` in a text as ordinary text; ``unescape`` takes it back."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def instruct_template(turns: list[Turn]) -> str:
    """``<s>answer</s>`` for the assistant, ``[INST]role, line feed, text[/INST]`` for everyone else."""
    out = []
    for turn in turns:
        text = escape(turn["text"])
        role = escape(turn["role"].replace("%", "%25").replace("\n", "%0A"))
        out.append(f"<s>{text}</s>\n" if turn["role"] == "assistant" else f"[INST]{role}\n{text}[/INST]\n")
    return "".join(out)


def read_back(formatted: str) -> list[Turn]:
    """The turns in the output of ``instruct_template``."""
    turns = []
    for found in _TURN.finditer(formatted):
        role, text, answer = found.groups()
        if answer is None:
            role = unescape(role).replace("%0A", "\n").replace("%25", "%")
        turns.append({"role": "assistant", "text": unescape(answer)} if role is None else {"role": role, "text": unescape(text)})
    return turns


def format_turns(
    rows: DataFrame,
    template: Callable[[list[Turn]], str] = instruct_template,
    learn: str = "assistant",
    memory: int | None = None,
    conversation: str = "conv_id",
    order: str = "turn",
) -> DataFrame:
    """Render each turn after the ones before it (columns ``role`` and ``text``, null counts as empty).

    Returns one row per turn, in order within each conversation and partition: the conversation, ``position``
    (from 0), ``formatted`` (what the turn adds to the output), ``dropped`` (characters at the end of the earlier output
    that the template takes back, 0 for templates that only append) and ``loss_start`` and ``loss_length``: where in
    ``formatted`` the text of a turn by ``learn`` stands; null for other roles. The template sees all earlier turns, so the
    work for a turn grows with its conversation. ``memory`` bounds it to that many earlier turns. This is right only for a template that
    appends turn by turn: what it writes for a turn depends on no turn further back, and it never changes what it wrote. Turns with
    equal ``order`` go by role and text; a null order comes first, and rows without a conversation id form one.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, history, before = object(), 0, [], None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["id"] != current:
                    current, position, history, before = row["id"], 0, [], None
                turn = {"role": row["role"], "text": row["text"]}
                before = template(history) if before is None else before
                after = template([*history, turn])
                out.append((current, position, *_added(template, history, turn, learn, before, after)))
                history.append(turn)
                before = after
                if memory is not None and len(history) > memory:
                    history, before = history[len(history) - memory :], None
                position += 1
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, x, strict=True)) for x in out], schema=fields)

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    named = rows.select(F.col(conversation).cast("long").alias("id"), F.col(order).alias("at"), text("role"), text("text"))
    fields = pa.schema(
        [("id", pa.int64()), ("position", pa.int64()), ("formatted", pa.string()), ("dropped", pa.int64()), ("loss_start", pa.int64()), ("loss_length", pa.int64())]
    )
    schema = "id long, position long, formatted string, dropped long, loss_start long, loss_length long"
    turns = named.repartition("id").sortWithinPartitions("id", "at", "role", "text").mapInArrow(render, schema)
    return turns.withColumnRenamed("id", conversation)


def _added(
    template: Callable, history: list[Turn], turn: Turn, learn: str, before: str, after: str
) -> tuple[str, int, int | None, int | None]:
    """What a turn adds to the output ``before`` it, which makes it ``after``."""
    shared = len(before) if after.startswith(before) else len(commonprefix([before, after]))
    if turn["role"] != learn:
        return after[shared:], len(before) - shared, None, None
    probe = template([*history, turn | {"text": PROBE}])
    start = probe.rfind(PROBE)
    length = len(after) - len(probe) + 1
    if start < shared or length < 0 or after[:start] != probe[:start] or after[start + length :] != probe[start + 1 :]:
        raise ValueError("the template does not write the text of a turn in one place")
    return after[shared:], len(before) - shared, start - shared, length
