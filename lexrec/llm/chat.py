r"""Conversations as training text, checked by reading the text back.

The template marks every turn and the text under the loss mask:

    [SYS] ... [/SYS]     [INST] ... [/INST]     [TURN name] ... [/TURN]     ...</s>

for system, user, any other role, and assistant. The grammar is regular, so that a
deterministic parser recovers the turns. Each turn is rendered, parsed again and
compared with its source; a turn that does not come back identical has its control
strings escaped (``</s>`` becomes ``<\/s>``, and one more backslash where there are
some already), which the parser undoes.

Turns are rendered one by one, so a conversation of any length is never gathered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("", "</s>")}
_OTHER_END = " [/TURN]"
_CONTROL = re.compile(r"(<|\[)(\\*)(/s>|/?INST\]|/?SYS\]|/TURN\]|TURN )")
_ESCAPED = re.compile(r"(<|\[)\\(\\*)(/s>|/?INST\]|/?SYS\]|/TURN\]|TURN )")
_OPENING = re.compile(r"\[SYS\] |\[INST\] |\[TURN ([^\]]*)\] ")


class Turn(NamedTuple):
    role: str
    text: str
    #: Where the text stands in what was parsed, as written there.
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """The text does not follow the template."""


def _written(role: str, text: str) -> str:
    start, end = _MARKS.get(role) or (f"[TURN {quote(role, safe='')}] ", _OTHER_END)
    return start + text + end


def parse(text: str) -> list[Turn]:
    """The turns of a rendered text, whole or a run of its turns."""
    turns, at = [], 0
    while at < len(text):
        opening = _OPENING.match(text, at)
        if not opening:
            role = "assistant"
        elif opening[1] is not None:
            role = unquote(opening[1])
        else:
            role = "system" if opening[0] == "[SYS] " else "user"
        start = opening.end() if opening else at
        mark = _MARKS.get(role, ("", _OTHER_END))[1]
        end = text.find(mark, start)
        if end < 0:
            raise ChatSyntaxError(f"turn at {at} has no {mark.strip()!r}")
        turns.append(Turn(role, _ESCAPED.sub(r"\1\2\3", text[start:end]), start, end))
        at = end + len(mark)
    return turns


def _comes_back(written: str, role: str, text: str) -> bool:
    try:
        return [t[:2] for t in parse(written)] == [(role, text)]
    except ChatSyntaxError:
        return False


def render_turn(role: str | None, text: str | None) -> str:
    """One turn by the template, escaped where it would not come back as it was. Null counts as empty."""
    role, text = role or "", text or ""
    written = _written(role, text)
    if not _comes_back(written, role, text):
        written = _written(role, _CONTROL.sub(r"\1\\\2\3", text))
        if not _comes_back(written, role, text):
            raise ChatSyntaxError(f"turn of {role!r} cannot be written")
    return written


def format_turns(turns: DataFrame, role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``turns`` with ``formatted``, ``loss_start`` and ``loss_end``.

    The formatted texts of a conversation, joined in order, are its training text.
    The loss mask covers the code points from ``loss_start`` to before ``loss_end``
    of the turn's formatted text: an assistant's text as written; both are null for
    other roles. Every row gives a row; null roles and texts count as empty.
    """

    def run(roles: pa.Array, texts: pa.Array) -> pa.Array:
        written, starts, ends = [], [], []
        for role, text in zip(roles.to_pylist(), texts.to_pylist()):
            written.append(render_turn(role, text))
            turn = parse(written[-1])[0]
            masked = turn.role == "assistant"
            starts.append(turn.start if masked else None)
            ends.append(turn.end if masked else None)
        return pa.StructArray.from_arrays(
            [pa.array(written, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
            ["formatted", "loss_start", "loss_end"],
        )

    formatted = F.arrow_udf(run, "struct<formatted:string,loss_start:long,loss_end:long>")
    own = [c for c in turns.columns if c not in ("formatted", "loss_start", "loss_end")]
    return turns.select(*own, formatted(role_col, text_col).alias("__written")).select(*own, "__written.*")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running digests of each conversation over its turns, which arrive together and in order."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, started = None, False
    turns = loss = None
    n_turns = loss_chars = formatted_chars = 0

    def row() -> tuple:
        return current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    def batch_of(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

    kind = None
    for batch in batches:
        done = []
        kind = batch.column(0).type
        for conv_id, formatted, loss_start, loss_end in zip(*(c.to_pylist() for c in batch.columns)):
            if not started or conv_id != current:
                if started:
                    done.append(row())
                current, started = conv_id, True
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = formatted_chars = 0
            formatted_chars += len(formatted)
            for turn in parse(formatted):
                n_turns += 1
                turns.update(f"{turn.role}\n{turn.text}\n".encode())
            if loss_start is not None:
                text = _ESCAPED.sub(r"\1\2\3", formatted[loss_start:loss_end])
                loss_chars += len(text)
                loss.update(text.encode())
        if done:
            yield batch_of(done, kind)
    if started:
        yield batch_of([row()], kind)


def digest_conversations(
    formatted: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn"
) -> DataFrame:
    """What the formatted turns of each conversation say when read back.

    ``conv_id, n_turns, turns_sha256`` (role and text of every turn, a newline after
    each), ``loss_chars, loss_sha256`` (all text under the loss mask, unescaped) and
    ``formatted_chars``. Turns count in the order of ``turn_col``, nulls first, ties by
    formatted text. A conversation's turns stream past one task, which keeps only the
    running digests. Null ids form one conversation.
    """
    id_type = formatted.schema[conv_col].dataType.simpleString()
    rows = formatted.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), "formatted", "loss_start", "loss_end")
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInArrow(
            _digests,
            f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
