"""Formatting conversations for training, with exact spans under any chat template.

A template is a black box from a list of turns to text. Each conversation is rendered turn
by turn: what one more turn adds to the output is that turn's span, and a template that
changes what it wrote before is found out, because its loss mask could not be trusted.
Rendering a turn with one-letter texts shows where its own text begins and ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TURN, TEXT, CLOSE = "<turn>", "<text>", "</turn>\n"
_CONTROL = re.compile("<(/?(?:turn|text)>)")
_TURNS = re.compile(f"{TURN}(.*?){TEXT}(.*?){CLOSE}", re.DOTALL)

Turn = dict[str, str]


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string and before every backslash."""
    return _CONTROL.sub(r"<\\\1", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def tagged_turns(turns: list[Turn]) -> str:
    """The default template: role and escaped text of every turn between control strings."""
    return "".join(f"{TURN}{escape(t['role'])}{TEXT}{escape(t['text'])}{CLOSE}" for t in turns)


def _text_span(template: Callable[[list[Turn]], str], before: list[Turn], turn: Turn, output: str) -> tuple[int, int] | None:
    """Where the turn's own text lies in ``output``, or None if the template frames it by its content."""
    a, b = (template([*before, turn | {"text": letter}]) for letter in "ab")
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if start is None:
        return None
    end = len(output) - (len(a) - start - 1)
    framed = end >= start and output[:start] == a[:start] and output[end:] == a[start + 1:]
    return (start, end) if framed else None


def render(turns: list[Turn], template: Callable[[list[Turn]], str], trained_role: str) -> dict:
    """The formatted conversation, its turns' spans, the spans under the loss mask, and whether
    the template rewrites history; then, or if a text can't be located, there are no spans."""
    output, spans, loss = "", [], []
    for i, turn in enumerate(turns):
        longer = template(turns[:i + 1])
        if not longer.startswith(output):
            return {"formatted": template(turns), "turns": None, "loss": None, "rewrites_history": True}
        if spans is not None:
            spans.append({"role": turn["role"], "start": len(output), "end": len(longer)})
        if turn["role"] == trained_role and loss is not None:
            found = _text_span(template, turns[:i], turn, longer)
            loss = None if found is None else [*loss, {"start": found[0], "end": found[1]}]
        output = longer
    return {"formatted": output, "turns": spans, "loss": loss, "rewrites_history": False}


def format_conversations(rows: DataFrame, template: Callable[[list[Turn]], str] = tagged_turns,
                         trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from rows ``(conv_id, turn, role, text)``: ``formatted``, the spans
    ``turns`` and ``loss`` in code points, and ``rewrites_history``.

    Turns go by number, those without one last, ties by role and text; repeated rows are turns of their own. Null
    roles and texts are empty. Conversations stream through sorted partitions, one at a
    time in memory; the work grows with the square of a conversation's turns.
    """
    span = "array<struct<{}start: bigint, end: bigint>>"
    columns = f"formatted string, turns {span.format('role: string, ')}, loss {span.format('')}, rewrites_history boolean"
    schema = StructType([rows.schema["conv_id"], *rows.sparkSession.createDataFrame([], columns).schema.fields])
    ordered = (rows.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
               .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text"))

    def run(batches):
        turns = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
        found = []
        for conv_id, own in groupby(turns, key=lambda row: row[0]):
            found.append({"conv_id": conv_id} | render([{"role": r, "text": t} for _, r, t in own], template, trained_role))
            if len(found) == 500:
                yield table(found)
                found = []
        if found:
            yield table(found)

    def table(found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(found, schema=to_arrow_schema(schema))

    return ordered.mapInArrow(run, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the default template's output says: ``n_turns``, ``turns_sha256`` over role and
    text of every turn, and length and digest of all text under the loss mask, unescaped."""
    columns = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    schema = StructType([formatted.schema["conv_id"], *formatted.sparkSession.createDataFrame([], columns).schema.fields])

    def run(batches):
        for batch in batches:
            rows = []
            for conv_id, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
                turns = [tuple(map(unescape, t)) for t in _TURNS.findall(text)]
                learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
                digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
                rows.append((conv_id, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt),
                             digest(learnt), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=schema.names)

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(run, schema)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations with the default template and read their turns and loss text back."""
    return read_back(format_conversations(rows))
