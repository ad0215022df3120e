"""Conversations rendered by a chat template, with the place of every turn in the result.

The template is a black box: a function from messages to text.  Prefixes of a
conversation that end one turn later each are rendered in turn; what a prefix
adds to the one before is that turn's span.  A template whose output for
earlier turns changes as turns are added rewrites history and has no spans.

Long conversations are rendered in windows, so that the work doesn't grow
with the square of their turns.  The windows' spans count only if, put
together, they are the whole rendering; else whole prefixes are compared.
"""

from __future__ import annotations

import os.path
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = tuple[str, str]
Template = Callable[[Sequence[Message]], str]

WINDOW = 32
_CONTROL = re.compile(r"(\\|### |</turn>)")
_ESCAPED = re.compile(r"\\(\\|### |</turn>)")
_END = re.compile(r"\\(?:\\|### |</turn>)|</turn>\n")
_ROLE = re.compile(r"### ((?:\\.|[^\\:])*): ", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before every control string of the template, and before backslashes."""
    return _CONTROL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def turn_template(messages: Sequence[Message]) -> str:
    """``### role: text</turn>`` and a line feed for every turn; texts can hold anything."""
    return "".join(f"### {re.sub(r'([\\:<\n])', r'\\\1', role)}: {escape(text)}</turn>\n" for role, text in messages)


def parsed_turns(formatted: str) -> list[Message]:
    """The messages from which ``turn_template`` made a text."""
    turns, start = [], 0
    for mark in _END.finditer(formatted):
        if mark[0][0] != "\\":
            head = _ROLE.match(formatted, start)
            turns.append((re.sub(r"\\(.)", r"\1", head[1], flags=re.DOTALL), unescape(formatted[head.end(): mark.start()])))
            start = mark.end()
    return turns


def _frame(template: Template, before: Sequence[Message], role: str, skip: int) -> tuple[int, int]:
    """Lengths of what the template puts before and after a turn's text."""
    one, two = (template([*before, (role, probe)])[skip:] for probe in "01")
    return len(os.path.commonprefix([one, two])), len(os.path.commonprefix([one[::-1], two[::-1]]))


def turn_spans(template: Template, messages: Sequence[Message], window: int = WINDOW) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """The rendering and, per turn, its start and end and those of its text there; None if history is rewritten."""
    whole, n = template(messages), len(messages)
    for width in dict.fromkeys((min(window, n), n)):
        at = len(template([]))
        pieces, spans = [whole[:at]], []
        for k in range(n):
            first = max(0, k - k % width - 1)
            if k % width == 0:
                before = template(messages[first:k])
            now = template(messages[first: k + 1])
            if not now.startswith(before):
                break
            piece = now[len(before):]
            head, tail = _frame(template, messages[first:k], messages[k][0], len(before))
            spans.append((at, at + len(piece), at + head, at + len(piece) - tail))
            pieces.append(piece)
            at, before = at + len(piece), now
        if len(spans) == n and "".join(pieces) == whole:
            return whole, spans
    return whole, None


def formatted_conversations(
    turns: DataFrame, template: Template = turn_template, key: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text", loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """One row per conversation: the key, n_turns, formatted, spans, rewrites_history.

    ``spans`` has per turn its role, start and end in ``formatted`` (in code
    points), text_start and text_end of what it says, and whether that bears
    loss.  It is null where the template rewrites history.

    Turns are in order of ``turn``, then of role and text; repeated rows are
    turns of their own.  Null roles and texts count as empty, rows without a
    key form one conversation, and an empty table gives no rows.  A
    conversation is one value of the result, so it must fit into a task.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(key).alias("_key")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    whole = whole.select("_key", "turns.role", "turns.text")
    span = "struct<role: string, start: long, end: long, text_start: long, text_end: long, loss: boolean>"
    schema = whole.selectExpr(
        "_key", "0L AS n_turns", "'' AS formatted", f"CAST(NULL AS array<{span}>) AS spans", "true AS rewrites_history").schema
    kind = pa.list_(pa.struct([("role", pa.string()), *((c, pa.int64()) for c in ("start", "end", "text_start", "text_end")), ("loss", pa.bool_())]))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            texts, spans, sizes = [], [], []
            for roles, said in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                formatted, found = turn_spans(template, list(zip(roles, said)))
                texts.append(formatted)
                sizes.append(len(roles))
                spans.append(None if found is None else [
                    {"role": r, "start": a, "end": b, "text_start": c, "text_end": d, "loss": r in loss_roles} for r, (a, b, c, d) in zip(roles, found)])
            yield pa.RecordBatch.from_arrays([
                batch.column("_key"), pa.array(sizes, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, kind), pa.array([s is None for s in spans]),
            ], [f.name for f in schema])

    return whole.mapInArrow(rendered, schema).withColumnRenamed("_key", key)
