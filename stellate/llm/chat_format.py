"""Render chat turns as training text that parses back to exactly the same turns.

A turn becomes ``### role: text</turn>`` and a line break. Each rendered turn is
parsed again; where the parser does not give back the source, because the role
or text holds control strings, these are escaped with a backslash and the turn
is rendered anew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ORDER = ("conv_id", "turn", "role", "text")  # of the turns in a conversation
TRAINED_ROLE = "assistant"  # whose texts the loss covers
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_CONTROL = re.compile(r"\\|###|</turn>")


def escape(text: str, more: str = "") -> str:
    """Put a backslash before every backslash, turn mark and character of ``more``."""
    text = _CONTROL.sub(lambda m: "\\" + m[0], text)
    for char in more:
        text = text.replace(char, "\\" + char)
    return text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(rendered: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn; start and end bound the text as rendered."""
    turns, at = [], 0
    while at < len(rendered):
        found = _TURN.match(rendered, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(found[1]), unescape(found[2]), *found.span(2)))
        at = found.end()
    return turns


def _parses_to(rendered: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse(rendered)] == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """One turn, with conflicting content escaped only where the round trip needs it."""
    plain = f"### {role}: {text}</turn>\n"
    if "###" not in text and _parses_to(plain, role, text):
        return plain
    escaped = f"### {escape(role, ':')}: {escape(text)}</turn>\n"
    if not _parses_to(escaped, role, text):
        raise ValueError("a turn does not survive its round trip")
    return escaped


def format_turns(turns: DataFrame) -> DataFrame:
    """Each turn rendered: ``conv_id``, ``turn``, ``role``, ``text``, ``formatted``.

    A conversation's training text is the concatenation of ``formatted`` in the
    order of ``ORDER``. Null roles and texts count as empty. Turns that repeat a
    number are all kept, ordered by role, then text.
    """

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [render(r, t) for r, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], [*batch.schema.names, "formatted"])

    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(rendered, f"{kinds}, formatted string")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and summarise each conversation.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped assistant texts alone;
    ``formatted_chars`` is the length of the whole training text. Turns stream
    through their task in order, so even a conversation of very many turns
    needs memory for one batch only.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    columns = {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None  # conv_id, turns, hash of turns, loss characters, hash of loss, characters
        for batch in batches:
            id_type, done = batch.column(0).type, []
            for conv_id, rendered in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if now is None or now[0] != conv_id:
                    done += [now] if now else []
                    now = [conv_id, 0, sha256(), 0, sha256(), 0]
                for role, text, _, _ in parse(rendered):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                    if role == TRAINED_ROLE:
                        now[3] += len(text)
                        now[4].update(text.encode())
                now[5] += len(rendered)
            if done:
                yield as_batch(done, id_type)
        if now:
            yield as_batch([now], id_type)

    def as_batch(rows: list[list], id_type: pa.DataType) -> pa.RecordBatch:
        plain = zip(*([x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows))
        types = [id_type, *columns.values()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(plain, types)], ["conv_id", *columns])

    ordered = formatted.repartition("conv_id").sortWithinPartitions(*ORDER)
    return ordered.select("conv_id", "formatted").mapInArrow(
        digests,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
